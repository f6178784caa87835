"""Sequential patterns: what the same customers buy first and on later visits.

Steps are mined before sequences. Every item set that enough customers have in
one visit becomes a step with a number; sequences then grow by one step a
round. A customer's row keeps only where the sequence ends earliest, since any
later step that fits after a later end also fits after that one.

Between tasks go only these rows and each customer's steps, with numbers for
sequences and visits. Longer candidates, which are many more, are built and
counted where their customer is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.functions.patterns import min_count_value, pattern_string
from basketmine.operators.mining import mine
from basketmine.operators.patterns import BROADCAST_SETS, held_sets
from basketmine.session import written


def _if_few(table: DataFrame) -> DataFrame:
    """``table`` for a join that leaves the other side's rows where they are, unless it is too large for that."""
    return table.hint("broadcast") if table.count() <= BROADCAST_SETS else table


def _continued(ends: DataFrame, held: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every row of ``ends`` with each later step its customer holds, for the ``wanted`` pairs of sequence and step."""
    steps = _if_few(wanted.select("step").distinct())
    return ends.join(held.join(steps, "step", "left_semi"), "customer").where("last > end").join(_if_few(wanted), ["sequence", "step"])


def frequent_sequences(visits: DataFrame, min_support: float) -> DataFrame:
    """Sequences of two or more steps that a share of all customers hold: ``steps`` (pattern strings), ``support``.

    ``visits`` has one row per visit: ``customer``, ``at`` (orders a customer's
    visits, without ties) and ``items``. Each step is on a visit of its own.
    Customers without items count in the total.
    """
    visit = F.row_number().over(Window.partitionBy("customer").orderBy("at"))
    visits = written(visits.select("customer", visit.alias("visit"), "items"), "visits")
    m = min_count_value(visits.select("customer").distinct().count(), min_support)

    # What m customers hold is on at least m visits.
    sets = mine(visits, min_count=m, min_length=1).itemsets.select(F.col("items").alias("item_set"))
    sets = written(sets.withColumn("step", F.monotonically_increasing_id()), "steps")
    # Mined sets start with their rarest item.
    held = written(held_sets(visits, sets, F.element_at("item_set", 1)).groupBy("customer", "step").agg(
        F.max("visit").alias("last"), F.array_sort(F.collect_list("visit")).alias("visits")), "held-steps")
    shared = written(held.groupBy("step").agg(F.count("*").alias("support")).where(F.col("support") >= m).select("step"), "shared-steps")
    held = held.join(_if_few(shared), "step", "left_semi")

    ends = held.select("customer", F.col("step").alias("sequence"), F.element_at("visits", 1).alias("end"))
    names = shared.select(F.col("step").alias("sequence"), F.array("step").alias("shorter"))
    grown = ends.join(held, "customer").where("last > end")
    rounds = []
    while True:
        counts = grown.groupBy("sequence", "step").agg(F.count("*").alias("support")).where(F.col("support") >= m)
        found = written(counts.join(names, "sequence").select(
            "sequence", "step", "support", F.concat("shorter", F.array("step")).alias("longer"),
            F.monotonically_increasing_id().alias("number")), "sequences")
        rounds.append(found.select("longer", "support"))
        # Without its first step, a frequent sequence is one of this round's.
        tails = found.select(F.slice("longer", 1, F.size("longer") - 1).alias("tail"), "step")
        options = written(found.select(F.col("number").alias("sequence"), F.expr("slice(longer, 2, size(longer))").alias("tail")).join(
            tails, "tail").drop("tail"), "options")
        if options.isEmpty():
            break
        going_on = found.join(options.select(F.col("sequence").alias("number")), "number", "left_semi").select("sequence", "step", "number")
        ends = written(_continued(ends, held, going_on).select(
            "customer", F.col("number").alias("sequence"), F.expr("filter(visits, v -> v > end)[0]").alias("end")), "ends")
        names = found.select(F.col("number").alias("sequence"), F.col("longer").alias("shorter"))
        grown = _continued(ends, held, options)

    every = rounds[0]
    for part in rounds[1:]:
        every = every.union(part)
    named = every.select("longer", "support", F.posexplode("longer").alias("place", "step")).join(
        sets.select("step", pattern_string("item_set").alias("name")), "step")
    return named.groupBy("longer", "support").agg(F.array_sort(F.collect_list(F.struct("place", "name"))).alias("steps")).select(
        F.col("steps.name").alias("steps"), "support")
