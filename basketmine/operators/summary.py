"""A short summary of all baskets: the item sets that shorten their description most.

Writing a set of ``n`` items as one symbol in the ``c`` baskets that hold it,
and listing it once, saves ``(n - 1) * c - n`` items. The set that saves most
is taken first; its items are then covered in those baskets, which leaves less
to save for every set that shares an item with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.functions.patterns import pattern_string
from basketmine.operators.patterns import held_sets
from basketmine.session import discard, written


def covering_sets(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets a greedy cover of ``baskets[items]`` takes from ``sets[items]``, as ``pattern``, ``used`` and ``saved``.

    ``used`` counts the baskets where the set replaced its items, and ``saved``
    is what that shortened. Ordered by falling ``saved``, then ``pattern``, the
    rows are the steps of the greedy cover. ``items`` of a set should start
    with its rarest item; null and empty baskets have nothing to cover.

    Savings only ever fall, and only through sets that share an item. So a set
    that is ahead of all sets it shares an item with comes before them in the
    greedy order too, whatever happens elsewhere. Every round takes all such
    sets at once, which needs far fewer rounds than there are steps.
    """
    sets = sets.select(F.col("items").alias("item_set"))
    # Only items of some set matter. Baskets alike in those are one row.
    numbered = written(baskets.select(F.monotonically_increasing_id().alias("row"), "items"), "numbered-baskets")
    members = sets.select(F.explode("item_set").alias("item")).distinct()
    lines = numbered.select("row", F.explode("items").alias("item"))
    alike = written(lines.join(members, "item", "left_semi").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
                    .groupBy("items").agg(F.count("*").alias("copies"))
                    .withColumn("basket", F.monotonically_increasing_id()), "alike-baskets")
    discard(numbered)
    held = written(held_sets(alike, sets, F.element_at("item_set", 1)).select("basket", "copies", "item_set"), "held-sets")
    discard(alike)

    steps = None
    while True:
        n, place = F.size("item_set"), F.struct(-F.col("saved"), "pattern")
        gains = held.groupBy("item_set").agg(F.sum("copies").alias("used")).withColumn(
            "saved", (n - 1) * F.col("used") - n).where("saved >= 1")
        gains = written(gains.withColumn("pattern", pattern_string("item_set")), "set-savings")
        by_item = gains.select("item_set", place.alias("place"), F.explode("item_set").alias("item"))
        behind = by_item.join(by_item.groupBy("item").agg(F.min("place").alias("first")), "item").where("place > first")
        taken = written(gains.join(behind.select("item_set"), "item_set", "left_anti"), "taken-sets")
        rows = taken.select("pattern", "used", "saved")
        steps = rows if steps is None else steps.union(rows)
        if taken.isEmpty():
            discard(gains)
            discard(held)
            return steps
        # Sets taken in one round share no item, so a basket's covered items are at most its own.
        covered = held.join(taken.select("item_set"), "item_set").groupBy("basket").agg(
            F.flatten(F.collect_list("item_set")).alias("covered"))
        still = held.join(gains.select("item_set"), "item_set", "left_semi").join(covered, "basket", "left").where(
            F.col("covered").isNull() | ~F.arrays_overlap("item_set", "covered")).drop("covered")
        still = written(still, "held-sets")
        discard(held)
        discard(gains)
        held = still
