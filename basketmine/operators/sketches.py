"""Fixed-size summaries for item counts, built and queried as Spark aggregations.

A count-min sketch is ``depth`` rows of ``width`` counters. Every item adds
one to a counter per row, chosen by a row-specific hash; an item's estimate
is the smallest of its counters, which never undercounts. The sketch is an
ordinary ``groupBy(row, cell).count()`` — partial aggregation makes each
partition's local sketch, merged in the shuffle — and stays ``width * depth``
rows however large the input, so broadcasting it is bounded by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def cms_cell(row: Column, item: Column, width: int) -> Column:
    return F.pmod(F.xxhash64(row, item), F.lit(width)).cast("bigint")


def count_min_sketch(items: DataFrame, item: str, width: int, depth: int) -> DataFrame:
    """``(row, cell, count)``: the sketch of the ``item`` column, one count per input row."""
    rows = items.select(F.col(item).alias("_item"), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return rows.groupBy("row", cms_cell(F.col("row"), F.col("_item"), width).alias("cell")).agg(
        F.count(F.lit(1)).alias("count")
    )


def cms_estimate(keys: DataFrame, item: str, sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """``(item, estimate)`` for every distinct value of ``keys[item]``."""
    probes = keys.select(F.col(item).alias("item")).distinct().select(
        "item", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    ).withColumn("cell", cms_cell(F.col("row"), F.col("item"), width))
    return probes.join(sketch, ["row", "cell"]).groupBy("item").agg(
        F.min("count").alias("estimate")
    )


def cms_width(total_mass: int, n_transactions: int, epsilon: float, slack: float = 8.0) -> int:
    """Counters per row so that one row overshoots by more than ``epsilon * N`` with probability ``1/slack``.

    A row's expected overshoot is ``total_mass / width`` (Markov); with
    ``depth`` rows all failing together the chance is ``slack ** -depth``.
    """
    if n_transactions <= 0 or total_mass <= 0:
        return 1
    return max(1, math.ceil(slack * total_mass / (epsilon * n_transactions)))
