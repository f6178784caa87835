"""For each row, the latest fact about its key up to its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def with_latest(rows: DataFrame, facts: DataFrame, key: str, at: str, order: list[str], take: list[str]) -> DataFrame:
    """``rows`` with the ``take`` columns of the latest of ``facts`` with the same ``key``, null if there is none.

    ``at`` is the time of a row; ``order`` gives the time of a fact first, then
    what breaks ties (the largest counts). A fact of the row's own time counts.
    Times are dates or timestamps. Rows with a null key or time find nothing.

    Rows and facts are sorted together by key and day, not by key alone, so a
    key with a large share of all rows is spread over its days. What was known
    before a day begins comes from one row for each key and day.
    """
    fact = F.struct(*order, *(c for c in take if c not in order))
    known = facts.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull()).select(
        F.col(key).alias("key"), F.to_date(order[0]).alias("day"), F.col(order[0]).alias("at"), fact.alias("fact"))
    asked = rows.select(F.col(key).alias("key"), F.to_date(at).alias("day"), F.col(at).alias("at"), F.struct("*").alias("row"))

    none = F.lit(None).cast(known.schema["fact"].dataType)
    days = known.select("key", "day", "fact").union(asked.select("key", "day", none)).groupBy("key", "day").agg(
        F.max("fact").alias("fact"), F.count("*").alias("n"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("key", "day", F.lit(None).cast(known.schema["at"].dataType).alias("at"),
                         F.max("fact").over(earlier).alias("fact")).where("fact IS NOT NULL")

    no_row = F.lit(None).cast(asked.schema["row"].dataType)
    together = before.union(known).select("key", "day", "at", "fact", no_row.alias("row")).union(
        asked.select("key", "day", "at", none, "row"))
    # Null times are those from before the day; among equal times, facts come before rows.
    so_far = Window.partitionBy("key", "day").orderBy(F.asc_nulls_first("at"), F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = together.withColumn("latest", F.max("fact").over(so_far)).where("row IS NOT NULL")
    usable = F.col("key").isNotNull() & F.col("at").isNotNull()
    return found.select("row.*", *(F.when(usable, F.col("latest")[c]).alias(c) for c in take))
