"""Support of given item sets from bitmaps that say which baskets hold each item.

A stored index answers for any sets of its items, and for any of its keys,
without the baskets. It suits items that many baskets hold: a bitmap takes 4 KB
for each block of up to 32,768 baskets, however few of them hold the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.session import discard, written


def basket_bitmaps(baskets: DataFrame, only: DataFrame, keys: list[str] = (), path: str | None = None) -> DataFrame:
    """Write and return the index: ``bits`` for each item of ``only[item]``, block of ``baskets[items]`` and value of ``keys``.

    Null items, repeats inside a basket and null baskets set no bits.
    """
    # Baskets with equal keys get neighbouring numbers, so that few blocks hold several keys.
    together = baskets.select(*keys, "items").sortWithinPartitions(*keys) if keys else baskets.select("items")
    numbered = written(together.withColumn("at", F.monotonically_increasing_id()), "numbered-baskets")
    held = numbered.select(*keys, "at", F.explode("items").alias("item")).join(only.select("item").distinct(), "item", "left_semi")
    index = written(held.groupBy(*keys, F.bitmap_bucket_number("at").alias("block"), "item").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")), "basket-bitmaps", path)
    discard(numbered)
    return index


def bitmap_supports(index: DataFrame, sets: DataFrame, keys: list[str] = ()) -> DataFrame:
    """How many baskets hold each ``item_set`` of ``sets`` whole, for each value of ``keys``; none where no basket does.

    ``keys`` may be any of the keys that the index was written with. Items
    that the index lacks are in no basket.
    """
    stored = [c for c in index.columns if c not in ("block", "item", "bits")]
    wanted = sets.select(F.array_distinct("item_set").alias("item_set")).distinct()
    met = index.join(wanted.select("item_set", F.explode("item_set").alias("item")), "item")
    blocks = met.groupBy(*stored, "block", "item_set").agg(F.bitmap_and_agg("bits").alias("bits"), F.count("*").alias("n"))
    whole = blocks.where(F.col("n") == F.size("item_set")).groupBy(*keys, "item_set")
    return whole.agg(F.sum(F.bitmap_count("bits")).alias("support")).where("support > 0")
