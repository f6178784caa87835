"""Query baskets per visitor and visit, built while search events arrive.

A visit ends once its visitor has been quiet for half an hour, whatever the
web shop's own sessions say. Between batches only the events of visits that may
still go on are kept, in a small table of their own; everything else about
finished visits is forgotten once they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.functions.names import normalize_name
from basketmine.plans.maintenance import BatchLog
from basketmine.session import discard, fresh_path, written
from basketmine.streaming.jobs import run_stream, table_stream

QUIET_MINUTES = 30
EVENTS = "visitor string, ts timestamp_ntz, event_id bigint, q string"
VISITS = "visitor string, started timestamp_ntz, ended timestamp_ntz, queries array<string>, n_events bigint"


def visitor_events(events: DataFrame) -> DataFrame:
    """Each event's ``visitor`` (signed-in user, else session), time, id and normalised query ``q`` (null if empty)."""
    visitor = F.coalesce(F.concat(F.lit("u"), F.col("user_id").cast("string")), F.concat(F.lit("s"), "session_id"))
    q = normalize_name(F.col("query"))
    return events.select(visitor.alias("visitor"), "ts", "event_id", q.alias("q")).withColumn(
        "q", F.when(F.length("q") > 0, F.col("q")))


def with_visit_start(events: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Add ``started``, the time of the first event of the visit that each event belongs to."""
    in_order = Window.partitionBy("visitor").orderBy("ts")
    before = F.lag("ts").over(in_order)
    new = before.isNull() | (F.col("ts") > before + F.make_dt_interval(mins=F.lit(quiet_minutes)))
    return events.withColumn("start", F.when(new, F.col("ts"))).withColumn("started", F.max("start").over(in_order)).drop("start")


def visit_baskets(events: DataFrame) -> DataFrame:
    """One row per visit, from events with their ``started``: its end, distinct queries in first-asked order, distinct events."""
    visits = events.groupBy("visitor", "started").agg(F.max("ts").alias("ended"), F.countDistinct("event_id").alias("n_events"))
    asked = events.where("q IS NOT NULL").groupBy("visitor", "started", "q").agg(F.min("ts").alias("at"))
    queries = asked.groupBy("visitor", "started").agg(F.array_sort(F.collect_list(F.struct("at", "q"))).alias("asked"))
    return visits.join(queries, ["visitor", "started"], "left").select(
        "visitor", "started", "ended", F.coalesce(F.col("asked.q"), F.array().cast("array<string>")).alias("queries"), "n_events")


def stream_visit_baskets(spark: SparkSession, folder: str, state_dir: str | None = None, files_per_batch: int | None = None,
                         quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Every visit of the search event stream with its query basket, those still open included.

    Events are expected in order of time from batch to batch. A batch stores
    the visits that ended over ``quiet_minutes`` before its newest event in a
    folder named by the batch, so a batch repeated after a stop replaces its own
    visits. It hands the events of the other visits to the next batch. A run with
    an earlier ``state_dir`` goes on where that one stopped.
    """
    state_dir = (state_dir or fresh_path(spark, "visit-stream")).rstrip("/")
    handed_on = BatchLog(spark, f"{state_dir}/open")
    tables: list[DataFrame] = []

    def open_events() -> DataFrame:
        latest = handed_on.latest()
        return spark.read.schema(EVENTS).parquet(latest["path"]) if latest else spark.createDataFrame([], EVENTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in handed_on.applied():
            return
        events = written(with_visit_start(visitor_events(batch).union(open_events()), quiet_minutes), "visit-events")
        newest = F.lit(events.agg(F.max("ts")).first()[0]).cast("timestamp_ntz")
        visits = written(visit_baskets(events), "visits")
        over = F.col("ended") + F.make_dt_interval(mins=F.lit(quiet_minutes)) < newest
        visits.where(over).write.mode("overwrite").parquet(f"{state_dir}/visits/batch={batch_id}")
        going_on = visits.where(~over).select("visitor", "started")
        path = handed_on.new_version_path()
        tables.append(written(events.join(going_on, ["visitor", "started"], "left_semi").select(
            "visitor", "ts", "event_id", "q"), "open", path))
        handed_on.record(str(batch_id), path, batch_id + 1)
        # Nothing reads the batch's tables or the events handed on before it any more.
        for table in (events, visits, *tables[:-1]):
            discard(table)
        del tables[:-1]

    run_stream(table_stream(spark, folder, "search_events", files_per_batch), handle, f"{state_dir}/checkpoint")
    still_open = visit_baskets(with_visit_start(open_events(), quiet_minutes))
    if handed_on.latest() is None:
        return still_open
    return spark.read.schema(VISITS).parquet(f"{state_dir}/visits").select(still_open.columns).union(still_open)
