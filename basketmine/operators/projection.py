"""Rank-ordered baskets cut into prefixes: group shards, tree nodes, pattern bases.

The inputs are baskets after :func:`basketmine.operators.items.encode_baskets`:
``ranks`` ascending (most frequent first) and ``items`` in the same order.
Everything here is array arithmetic inside one row plus, for counts, one
partially aggregated ``groupBy`` — a common prefix is summed map-side before
any shuffle, however many baskets share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_groups(encoded: DataFrame, width: int, keep: list[str] = ()) -> DataFrame:
    """For each group a basket touches, its prefix up to its last item of that group.

    Item of rank ``r`` is in group ``r div width``. Groups are contiguous rank
    ranges, so along a rank-ordered basket the group never decreases and a
    group's last item is where the next item's group differs.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    groups = F.transform("ranks", lambda r: F.floor(r / F.lit(width)).cast("bigint"))
    ends = F.filter(
        F.sequence(F.lit(0), F.size("ranks") - 1),
        lambda p: (p == F.size("ranks") - 1) | (F.element_at("_g", p + 2) != F.element_at("_g", p + 1)),
    )
    return (
        encoded.where(F.size("ranks") > 0)
        .select(*keep, "items", groups.alias("_g"), "ranks")
        .select(*keep, "items", "_g", F.explode(ends).alias("_p"))
        .select(
            F.element_at("_g", F.col("_p") + 1).alias("group_id"),
            *keep,
            F.slice("items", 1, F.col("_p") + 1).alias("items"),
        )
    )


def prefix_counts(encoded: DataFrame, items: str = "items") -> DataFrame:
    """``(prefix, support)``: baskets starting with each non-empty prefix (one row per tree node)."""
    prefixes = F.transform(F.sequence(F.lit(1), F.size(items)), lambda k: F.slice(items, 1, k))
    return (
        encoded.where(F.size(items) > 0)
        .select(F.explode(prefixes).alias("prefix"))
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def conditional_baskets(encoded: DataFrame, item, items: str = "items") -> DataFrame:
    """For baskets holding ``item``: the items before it, weighted by how many baskets give them.

    The empty prefix is kept, so the weights sum to the item's support.
    """
    pos = F.array_position(items, F.lit(item))
    return (
        encoded.where(pos > 0)
        .select(F.slice(items, 1, (pos - 1).cast("int")).alias("items"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
