"""Frequent item sets for every combination of some columns, subtotals and the total included.

Baskets are counted once, in the finest cells. Every other cell's counts are
sums of those, so the work on baskets doesn't grow with the number of
combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.functions.patterns import min_count_col
from basketmine.session import discard, written


def _choices(columns: list[str]) -> list[list[str]]:
    """Every choice of columns, none and all included."""
    return [[c for i, c in enumerate(columns) if choice >> i & 1] for choice in range(1 << len(columns))]


def _roll_up(counts: DataFrame, columns: list[str], *what: str) -> DataFrame:
    """The ``n`` of each ``cell`` added up for every combination of fixed columns: ``fixed_by``, ``part`` and ``n``.

    ``fixed_by`` names the fixed columns, joined by ``+``; the others are null in ``part``.
    """
    views = []
    for fixed in _choices(columns):
        part = [(F.col("cell")[c] if c in fixed else F.lit(None).cast(counts.schema["cell"].dataType[c].dataType)).alias(c) for c in columns]
        views.append(F.struct(F.lit("+".join(fixed)).alias("fixed_by"), F.struct(*part).alias("part")))
    wide = counts.select(*what, "n", F.explode(F.array(*views)).alias("view")).select(*what, "n", "view.*")
    return wide.groupBy("fixed_by", "part", *what).agg(F.sum("n").alias("n"))


def mine_cube(baskets: DataFrame, columns: list[str], items: str = "items", *, min_support: float, count_floor: int = 1) -> DataFrame:
    """Sets of two or more items on at least ``max(count_floor, floor(N * min_support))`` of the N baskets of a cell.

    A cell fixes any of ``columns`` or none; null is a value like others.
    Returns ``fixed_by``, the ``columns`` (null where not fixed), ``items``,
    ``support`` and ``min_count``. ``items`` must hold each item once; null
    lists are empty baskets, which count for N.

    A round extends each basket's sets by one later item. A set goes on in the
    baskets of a finest cell if any cell around it has the set often enough;
    cells where it is too rare lose some of its baskets, never gain any.
    """
    rows = written(baskets.select(F.struct(*columns).alias("cell"), F.monotonically_increasing_id().alias("basket"),
                                  F.col(items).alias("items")), "cube-baskets")
    sizes = _roll_up(rows.groupBy("cell").agg(F.count("*").alias("n")), columns)
    least = written(sizes.select("fixed_by", "part", min_count_col(F.col("n"), min_support, count_floor).alias("min_count")), "cube-cells")
    cell_of = F.struct(*(F.when(F.array_contains(F.split("fixed_by", r"\+"), c), F.col("cell")[c]).alias(c) for c in columns))

    def often(grown: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The frequent sets of all cells, and the sets worth growing in each finest cell."""
        counts = written(grown.groupBy("cell", "set").agg(F.count("*").alias("n")), "cube-counts")
        frequent = written(_roll_up(counts, columns, "set").join(least, ["fixed_by", "part"]).where(F.col("n") >= F.col("min_count")), "cube-sets")
        around = counts.select("cell", "set", F.explode(F.array(*(F.lit("+".join(c)) for c in _choices(columns)))).alias("fixed_by"))
        alive = around.select("cell", "set", "fixed_by", cell_of.alias("part")).join(
            frequent.select("fixed_by", "part", "set"), ["fixed_by", "part", "set"], "left_semi").select("cell", "set").distinct()
        return frequent, written(alive, "cube-alive")

    single = rows.select("cell", "basket", F.explode("items").alias("item"))
    _, alive = often(single.select("cell", F.array("item").alias("set")))
    kept = single.join(alive.select("cell", F.col("set")[0].alias("item")), ["cell", "item"], "left_semi")
    tails = written(kept.groupBy("cell", "basket").agg(F.array_sort(F.collect_list("item")).alias("tail")).select(
        "cell", F.array().cast(baskets.schema[items].dataType).alias("set"), "tail"), "cube-tails")
    discard(rows)

    def grow(tails: DataFrame) -> DataFrame:
        return tails.select("cell", "set", "tail", F.posexplode("tail").alias("p", "item")).select(
            "cell", F.concat("set", F.array("item")).alias("set"), F.slice("tail", F.col("p") + 2, F.size("tail")).alias("tail"))

    found, tails = None, grow(tails).where(F.size("tail") > 0)
    while True:
        grown = grow(tails)
        frequent, alive = often(grown)
        found = frequent if found is None else found.union(frequent)
        if alive.isEmpty():
            return found.select("fixed_by", *(F.col("part")[c].alias(c) for c in columns), F.col("set").alias("items"),
                                F.col("n").alias("support"), "min_count")
        tails = written(grown.where(F.size("tail") > 0).join(alive, ["cell", "set"], "left_semi"), "cube-tails")
