"""Item sets by the money they earn together, however rare they are.

A set can earn more than every part of it, or less, so sets cannot be pruned
by what they earn. They are pruned by what they could still earn: a set grows
only by items that come later in a fixed order, so the money of the set and of
all later items on the same baskets is the most that any larger set grown from
it can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.session import discard, written

#: Bounds are compared a little below the minimum, since sums of doubles depend on their order.
SLACK = 1 - 1e-9


def high_utility_itemsets(baskets: DataFrame, least: float, min_count: int, sold: str = "sold") -> DataFrame:
    """Sets of two or more items that earn at least ``least`` on the baskets holding all of them.

    ``sold`` is an array of (``item``, ``earned``), each item once and nothing
    earned below zero; null arrays are empty baskets. Returns ``items``,
    ``support`` (at least ``min_count`` baskets) and ``revenue``.

    Each round extends the rows (set, money so far, later items) by one item,
    counted with a partial aggregation first; only rows whose set can still
    reach ``least`` go on. Items whose baskets earn less than ``least`` in all
    are dropped before the first round.
    """
    rows = written(baskets.select(F.monotonically_increasing_id().alias("basket"), F.col(sold).alias("sold")), "sold-items")
    whole = F.aggregate("sold", F.lit(0.0), lambda total, s: total + s["earned"])
    lines = rows.select("basket", whole.alias("whole"), F.explode("sold").alias("s")).select("basket", "whole", "s.*")
    worth = lines.groupBy("item").agg(F.count("*").alias("n"), F.sum("whole").alias("worth"))
    # Items of poor baskets first: few sets then have many later items.
    items = written(worth.where((F.col("n") >= min_count) & (F.col("worth") >= least * SLACK)), "worthy-items")
    order = F.struct("worth", "item", "earned")
    held = lines.drop("whole").join(items, "item").groupBy("basket").agg(F.array_sort(F.collect_list(order)).alias("sold"))
    later = lambda at: F.aggregate(F.slice("sold", at + 2, F.size("sold")), F.lit(0.0), lambda total, s: total + s["earned"])
    # "rest" is what all later items of the basket earn.
    tail = F.transform("sold", lambda s, at: F.struct(s["item"].alias("item"), s["earned"].alias("earned"), later(at).alias("rest")))
    none = F.array().cast(T.ArrayType(held.schema["sold"].dataType.elementType["item"].dataType))
    tails = written(held.select(none.alias("items"), F.lit(0.0).alias("so_far"), tail.alias("tail")), "sold-tails")
    discard(rows)

    found, length = None, 0
    while True:
        grown = tails.select("items", "so_far", "tail", F.posexplode("tail").alias("p", "s")).select(
            F.concat("items", F.array("s.item")).alias("items"), (F.col("so_far") + F.col("s.earned")).alias("so_far"),
            F.col("s.rest").alias("rest"), F.slice("tail", F.col("p") + 2, F.size("tail")).alias("tail"))
        counted = grown.groupBy("items").agg(F.count("*").alias("support"), F.sum("so_far").alias("revenue"),
                                             F.sum(F.col("so_far") + F.col("rest")).alias("most"))
        sets = written(counted.where((F.col("support") >= min_count) & (F.col("most") >= least * SLACK)), "promising-sets")
        length += 1
        if length > 1:
            rich = sets.where(F.col("revenue") >= least).select("items", "support", "revenue")
            found = rich if found is None else found.union(rich)
        if length > 1 and sets.isEmpty():
            discard(tails)
            return found
        longer = written(grown.where(F.size("tail") > 0).join(sets.select("items"), "items", "left_semi"), "sold-tails")
        discard(tails)
        tails = longer
