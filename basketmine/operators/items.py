"""Item-level tables: supports, thresholds, ranks, groups, and rank encoding.

These are the distributed miner's first steps. Counting is a partially
aggregated ``groupBy``; ranking is a range-partitioned sort (never a single
task); lookups against the frequent-item table use a broadcast join when its
counted size is small, and a shuffle join otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.functions.patterns import min_count_value
from basketmine.session import fresh_path


def transaction_count(baskets: DataFrame) -> int:
    return baskets.count()


def item_counts(baskets: DataFrame, items: str = "items", occurrences: bool = False) -> DataFrame:
    """``(item, support)``: transactions holding each item (repeats inside one count once).

    With ``occurrences=True`` an ``occurrences`` column also counts every
    occurrence, repeats included.
    """
    if not occurrences:
        exploded = baskets.select(F.explode(F.array_distinct(F.array_compact(items))).alias("item"))
        return exploded.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    # Per basket, each distinct item with its number of occurrences; then sum.
    per_basket = baskets.select(
        F.explode(
            F.transform(
                F.array_distinct(F.array_compact(items)),
                lambda x: F.struct(
                    x.alias("item"),
                    F.size(F.filter(items, lambda y: y == x)).alias("n"),
                ),
            )
        ).alias("e")
    )
    return per_basket.groupBy(F.col("e.item").alias("item")).agg(
        F.sum("e.n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("support")
    )


def support_thresholds(
    spark: SparkSession, n_transactions: int, fractions: list[float], floor_count: int = 1
) -> DataFrame:
    """One row per fraction: the transaction count and its rounded-down minimum count."""
    rows = [(float(f), int(n_transactions), min_count_value(n_transactions, f, floor_count))
            for f in fractions]
    return spark.createDataFrame(rows, "fraction double, n_transactions bigint, min_count bigint")


def frequent_items(
    baskets: DataFrame,
    items: str = "items",
    min_support: float | None = None,
    min_count: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """``(item, support)`` for the items held by at least the minimum count of transactions.

    With ``distinct=False`` repeats inside a transaction count too, and the
    result is ``(item, occurrences)``.
    """
    if (min_support is None) == (min_count is None):
        raise ValueError("give exactly one of min_support or min_count")
    if min_count is None:
        min_count = min_count_value(transaction_count(baskets), min_support)
    if not distinct:
        counts = baskets.select(F.explode(F.array_compact(items)).alias("item")).groupBy("item")
        return counts.agg(F.count("*").alias("occurrences")).where(F.col("occurrences") >= min_count)
    return item_counts(baskets, items).where(F.col("support") >= F.lit(int(min_count)))


def dense_index(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number rows 0..n-1 in ``order`` without gathering them in one task.

    A range-partitioned sort spreads the rows; each row's position is its
    partition's offset (a cumulative sum over one row per partition) plus
    its place inside the partition. The sorted rows are written once, so
    offsets and places come from the same partitions.
    """
    mask = (1 << 33) - 1
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(mask))
    )
    path = fresh_path(df.sparkSession, "sorted")
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.schema(ordered.schema).parquet(path)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_mid", "_pid", "_pos", "_off")
    )


def rank_items(frequent: DataFrame) -> DataFrame:
    """``(item, support, rank)``: rank 0 is the most frequent item, ties broken by item."""
    return dense_index(frequent, [F.desc("support"), F.asc("item")]).select(
        "item", "support", "rank"
    )


def assign_groups(ranks: DataFrame, num_groups: int) -> DataFrame:
    """Cut ranked items into contiguous groups of ``width = ceil(F / num_groups)``.

    Fewer than ``num_groups`` groups may result and the last may be narrower.
    """
    if num_groups < 1:
        raise ValueError("num_groups must be at least 1")
    n_items = ranks.count()
    width = max(1, math.ceil(n_items / num_groups))
    return ranks.withColumn("group_id", F.floor(F.col("rank") / F.lit(width)).cast("bigint")).withColumn(
        "width", F.lit(width).cast("bigint")
    )


def encode_baskets(baskets: DataFrame, ranks: DataFrame, items: str = "items",
                   keep: list[str] = ()) -> DataFrame:
    """Keep each basket's frequent items, distinct, ordered by rank (most frequent first).

    Adds ``ranks`` (array<bigint>) and replaces ``items`` by the matching
    item names. Baskets without a frequent item stay, with empty lists.
    """
    tagged = baskets.select(*keep, items).withColumn("_row", F.monotonically_increasing_id())
    exploded = tagged.select(
        "_row", *keep, F.explode_outer(F.array_distinct(F.array_compact(items))).alias("item")
    )
    side = ranks.select("item", "rank")
    entry = F.when(F.col("rank").isNotNull(), F.struct("rank", "item"))
    joined = exploded.join(side, "item", "left")
    grouped = joined.groupBy("_row", *keep).agg(F.array_sort(F.collect_list(entry)).alias("_ri"))
    return grouped.select(
        *keep,
        F.transform("_ri", lambda e: e["rank"]).alias("ranks"),
        F.transform("_ri", lambda e: e["item"]).alias("items"),
    )


def decode_baskets(encoded: DataFrame, ranks: DataFrame, ranks_col: str = "ranks",
                   keep: list[str] = ()) -> DataFrame:
    """Map rank lists back to item names, in list order; empty lists stay empty."""
    tagged = encoded.select(*keep, ranks_col).withColumn("_row", F.monotonically_increasing_id())
    exploded = tagged.select("_row", *keep, F.posexplode_outer(ranks_col).alias("pos", "rank"))
    side = ranks.select("rank", "item")
    joined = exploded.join(side, "rank", "left")
    entry = F.when(F.col("pos").isNotNull(), F.struct("pos", "item"))
    grouped = joined.groupBy("_row", *keep).agg(F.array_sort(F.collect_list(entry)).alias("_pi"))
    return grouped.select(*keep, F.transform("_pi", lambda e: e["item"]).alias("items"))
