"""Jobs over web-shop search events: sessions as baskets of queries.

A session's basket is its distinct normalised queries (NFC, case folded,
trimmed, inner white space collapsed); empty or null queries add nothing but
the session still counts. Re-logged events (same ``event_id``) count once.
Frequent query sets are the classic query-recommendation use of the miner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.functions.names import normalize_name
from basketmine.operators.asof import with_latest
from basketmine.operators.mining import mine
from basketmine.plans.receipts import scans, sold_item
from basketmine.sources.tables import read_table

FRACTION = 0.01


def search_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_events")


def clean_events(events: DataFrame) -> DataFrame:
    """Events once each, with ``q`` the normalised query or null when nothing is left."""
    once = events.dropDuplicates(["event_id"])
    q = normalize_name(F.col("query"))
    return once.withColumn("q", F.when(F.length(q) > 0, q))


def session_baskets(events: DataFrame) -> DataFrame:
    """One row per session: ``items`` = its distinct normalised queries."""
    return clean_events(events).groupBy("session_id").agg(F.collect_set("q").alias("items"))


def session_query_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: user, start, distinct queries in first-seen order, event count."""
    events = clean_events(search_events(spark, folder))
    sessions = events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("started"),
        F.countDistinct("event_id").alias("n_events"),
    )
    first_seen = events.where(F.col("q").isNotNull()).groupBy("session_id", "q").agg(
        F.min("ts").alias("first_ts")
    )
    ordered = first_seen.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("first_ts", "q"))).alias("_qs")
    ).select("session_id", F.transform("_qs", lambda e: e["q"]).alias("queries"))
    return sessions.join(ordered, "session_id", "left").select(
        "session_id", "user_id", "started",
        F.coalesce("queries", F.array().cast("array<string>")).alias("queries"), "n_events",
    )


def related_queries_of(events: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Sets of two or more queries issued together in at least ``fraction`` of the sessions."""
    result = mine(session_baskets(events), min_support=fraction)
    return result.itemsets.select(F.array_sort("items").alias("queries"), "support")


def related_queries(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Sets of two or more queries issued together in at least ``fraction`` of the sessions."""
    return related_queries_of(search_events(spark, folder), fraction)


def next_query_suggestions(spark: SparkSession, folder: str, fraction: float = FRACTION,
                           k: int = 5) -> DataFrame:
    """For each frequent query, the ``k`` queries most often issued with it in a session."""
    result = mine(session_baskets(search_events(spark, folder)), min_support=fraction,
                  min_length=1, max_length=2)
    sets = result.itemsets
    singles = sets.where(F.col("length") == 1).select(
        F.element_at("items", 1).alias("query"), F.col("support").alias("q_support"))
    pairs = sets.where(F.col("length") == 2).select("items", F.col("support").alias("co"))
    both_ways = pairs.select(F.element_at("items", 1).alias("query"),
                             F.element_at("items", 2).alias("suggestion"), "co").unionByName(
        pairs.select(F.element_at("items", 2).alias("query"),
                     F.element_at("items", 1).alias("suggestion"), "co"))
    scored = both_ways.join(singles, "query").withColumn(
        "confidence", F.col("co") / F.col("q_support"))
    w = Window.partitionBy("query").orderBy(F.desc("confidence"), F.asc("suggestion"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "query", F.col("rank").cast("int"), "suggestion", "confidence")


def last_click_before_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Every product sold, with the last search click on that product before the sale (nulls if there was none).

    Shoppers and web visitors share no id, so any visitor's click counts.
    """
    sales = scans(spark, folder).where(sold_item().isNotNull()).select("txn_id", "line_no", "item_id", "scanned_at").dropDuplicates(
        ["txn_id", "line_no"])
    clicks = search_events(spark, folder).where("clicked_item_id IS NOT NULL").select(
        F.col("clicked_item_id").alias("item_id"), F.col("ts").alias("clicked_at"), "event_id", "query").dropDuplicates(["event_id"])
    return with_latest(sales, clicks, "item_id", "scanned_at", order=["clicked_at", "event_id"],
                       take=["event_id", "clicked_at", "query"])
