"""Baskets from the order tables: brands, suppliers and parts bought together.

An order is a basket; its items are the distinct brands (through ``part``),
suppliers or parts of its line items. Every order with at least one line
counts as a transaction, even when none of its lines yields an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.patterns import pattern_string
from basketmine.operators.mining import mine
from basketmine.sources.tables import read_table


def order_baskets(lines: DataFrame, item: F.Column, keys: list[str] = ()) -> DataFrame:
    """One row per order: ``items`` = the distinct non-null values of ``item`` on its lines."""
    return lines.groupBy("l_orderkey", *keys).agg(F.collect_set(item).alias("items"))


def brand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    lineitem = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, folder, "part").select("p_partkey", "p_brand")
    lines = lineitem.join(part, lineitem.l_partkey == part.p_partkey, "left")
    return order_baskets(lines, F.col("p_brand"))


def brand_pairs_from_orders(spark: SparkSession, folder: str, fraction: float = 0.002) -> DataFrame:
    """Brand sets of two or more bought in at least ``fraction`` of the orders."""
    result = mine(brand_baskets(spark, folder), min_support=fraction)
    return result.itemsets.select(pattern_string("items").alias("pattern"), "support")


def brand_baskets_by_priority(spark: SparkSession, folder: str, fraction: float = 0.002) -> DataFrame:
    """Brand sets mined separately per order priority; unmatched orders form the null priority."""
    lineitem = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, folder, "part").select("p_partkey", "p_brand")
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_orderpriority")
    lines = lineitem.join(part, lineitem.l_partkey == part.p_partkey, "left").join(
        orders, lineitem.l_orderkey == orders.o_orderkey, "left"
    )
    baskets = lines.groupBy("l_orderkey").agg(
        F.collect_set("p_brand").alias("items"), F.min("o_orderpriority").alias("o_orderpriority")
    )
    result = mine(baskets, keys=["o_orderpriority"], min_support=fraction)
    return result.itemsets.select(
        "o_orderpriority", pattern_string("items").alias("pattern"), "support"
    )


def supplier_pairs_from_orders(spark: SparkSession, folder: str, fraction: float = 0.002) -> DataFrame:
    """Supplier sets used together in at least ``fraction`` of the orders."""
    lineitem = read_table(spark, folder, "lineitem")
    baskets = order_baskets(lineitem, F.col("l_suppkey").cast("string"))
    return mine(baskets, min_support=fraction).itemsets.select(
        pattern_string("items").alias("pattern"), "support"
    )


def part_pairs_from_orders(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """Part sets shared by at least ``min_count`` orders (an absolute count: the baskets are sparse)."""
    lineitem = read_table(spark, folder, "lineitem")
    baskets = order_baskets(lineitem, F.col("l_partkey").cast("string"))
    return mine(baskets, min_count=min_count).itemsets.select(
        pattern_string("items").alias("pattern"), "support"
    )


def event_type_sets_by_user_day(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    """Event types that occur together for one user on one calendar day."""
    events = read_table(spark, folder, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    )
    baskets = events.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.collect_set("event_type").alias("items")
    )
    return mine(baskets, min_support=fraction).itemsets.select(
        pattern_string("items").alias("pattern"), "support"
    )
