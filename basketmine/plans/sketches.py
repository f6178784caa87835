"""Approximate answers with stated error bounds: counts, distinct counts, quantiles, samples.

Each job trades exactness for a summary of bounded size or a sample of the
input, and says which bound it keeps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.patterns import min_count_value, pattern_string
from basketmine.functions.tokens import split_tokens
from basketmine.operators.mining import mine
from basketmine.operators.sketches import cms_estimate, cms_width, count_min_sketch
from basketmine.plans.receipts import receipt_baskets, scans, scans_by_receipt, sold_item
from basketmine.plans.text_lines import lines_table
from basketmine.session import written

SKETCH_DEPTH = 10


def approx_item_counts(spark: SparkSession, folder: str, epsilon: float = 0.001,
                       depth: int = SKETCH_DEPTH) -> DataFrame:
    """Every token's line count from a count-min sketch: never under, at most ``epsilon * N`` over.

    The width is sized from the measured token mass so that each item's
    overshoot stays within ``epsilon * N`` except with probability ``8 ** -depth``.
    """
    tokens = lines_table(spark, folder).select(F.array_distinct(split_tokens("value")).alias("t"))
    sizes = tokens.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("t")).alias("mass")).first()
    n, mass = int(sizes["n"]), int(sizes["mass"] or 0)
    width = cms_width(mass, n, epsilon)
    occurrences = tokens.select(F.explode("t").alias("item"))
    sketch = count_min_sketch(occurrences, "item", width, depth)
    return cms_estimate(occurrences, "item", sketch, width, depth)


def approx_distinct_items_per_store(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct products sold per store by HyperLogLog++ (relative standard error ``rsd``).

    A 5% bound is five standard errors at the default setting.
    """
    return scans(spark, folder).groupBy("store_id").agg(
        F.approx_count_distinct(sold_item(), rsd).cast("bigint").alias("distinct_items")
    )


def approx_basket_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per-store 50th, 90th and 99th percentile of distinct products per receipt.

    ``percentile_approx`` keeps a mergeable summary per store, so a busy store
    is summarised in parallel; its rank error is at most ``1 / accuracy``.
    """
    rows = scans(spark, folder).select("txn_id", "store_id", sold_item().alias("item_id"))
    sizes = scans_by_receipt(rows).groupBy("txn_id").agg(
        F.min("store_id").alias("store_id"), F.countDistinct("item_id").alias("size")
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("store_id").agg(q.alias("q")).select(
        "store_id",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_pairs(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    """Product pairs on at least ``fraction`` of the receipts.

    Counting only pairs of items that are themselves heavy bounds the
    candidates by ``(sum of basket sizes / m) ** 2`` whatever the catalogue
    size; the counts reported are then exact.
    """
    baskets = receipt_baskets(scans(spark, folder))
    n = baskets.count()
    m = max(1, math.ceil(n * fraction))
    result = mine(baskets, min_count=m, max_length=2)
    return result.itemsets.select(F.array_min("items").alias("item_a"),
                                  F.array_max("items").alias("item_b"),
                                  F.col("support").alias("estimate"))


def sample_rate(min_count: int, rel_error: float = 0.15, margin: float = 0.8, z: float = 5.0) -> float:
    """Receipt sampling rate keeping estimates of supports above ``margin * m`` within ``rel_error``.

    A sampled count is binomial; its relative standard error at support ``s``
    is ``sqrt((1 - p) / (p * s))``. Requiring ``z`` of them to fit in
    ``rel_error`` at ``s = margin * m`` gives ``p``.
    """
    k = rel_error ** 2 * margin * min_count / z ** 2
    return min(1.0, 1.0 / (1.0 + k)) if k > 0 else 1.0


def sampled_frequent_itemsets(spark: SparkSession, folder: str, fraction: float = 0.01,
                              seed: int = 17) -> DataFrame:
    """Receipt patterns mined from a hash sample of receipts, supports scaled to the whole table.

    Whole receipts are kept or dropped by a hash of ``txn_id`` before any
    shuffle. A pattern is reported when its scaled estimate reaches the full
    table's minimum count, so the rate from :func:`sample_rate` keeps patterns
    above ``1.2 m`` in, those below ``0.8 m`` out, and estimates within 15%.
    """
    rows = scans(spark, folder)
    n = rows.select("txn_id").distinct().count()
    m = min_count_value(n, fraction)
    p = sample_rate(m)
    buckets = 1 << 20
    keep = F.pmod(F.xxhash64(F.lit(seed), "txn_id"), F.lit(buckets)) < F.lit(int(p * buckets))
    sampled = receipt_baskets(rows.where(keep) if p < 1.0 else rows)
    threshold = max(1, math.ceil(m * p - 1e-9))
    found = mine(sampled, min_count=threshold).itemsets
    return found.select(pattern_string("items").alias("pattern"),
                        F.round(F.col("support") / F.lit(p)).cast("bigint").alias("support"))


#: Registers of a customer sketch as a power of two: 16 KB at most, off by 0.8% on average.
CUSTOMER_REGISTERS = 14


def daily_customer_sketches(scan_rows: DataFrame) -> DataFrame:
    """One sketch of the loyalty customers for each store and day: its size is bounded, whatever the number of customers."""
    return scan_rows.groupBy("store_id", F.to_date("scanned_at").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(CUSTOMER_REGISTERS)).alias("customers"))


def customers_between(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimated distinct customers of each store over any range of days, from stored sketches alone."""
    return sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).groupBy("store_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


def rolling_customers(sketches: DataFrame, days: int) -> DataFrame:
    """For each sketch's store and day, the distinct customers of that day and the ``days - 1`` before it."""
    reach = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = sketches.select("store_id", "day", "customers", reach.alias("later")).select(
        "store_id", F.date_add("day", F.col("later")).alias("day"), "customers", (F.col("later") == 0).alias("own"))
    # Days without a sketch of their own are not asked for.
    return spread.groupBy("store_id", "day").agg(F.hll_union_agg("customers").alias("all"), F.max("own").alias("own")).where("own").select(
        "store_id", "day", F.hll_sketch_estimate("all").alias("customers"))


def rolling_store_customers(spark: SparkSession, folder: str, days: int = 28, out_path: str | None = None) -> DataFrame:
    """How many different loyalty customers each store reached in the ``days`` up to each day, within about 3%.

    The scans are read once, to write the daily sketches (to ``out_path`` if
    given); every figure comes from those.
    """
    sketches = written(daily_customer_sketches(scans(spark, folder)), "customer-sketches", out_path)
    return rolling_customers(sketches, days)
