"""Structured Streaming jobs over arriving scans, search events and transaction files.

Scans and search events are stored once per identity (``(txn_id, line_no)``
for scans, ``event_id`` for search events) by Spark's own streaming
deduplication and file sink, whose checkpoint covers the files read, the keys
seen and the rows written. A restarted stream therefore neither loses nor
double-counts a row. The keys seen are kept in RocksDB, on the executors' disks,
in more parts the more rows there are when the stream first starts.

Results are plain Spark queries over the stored rows, so they are exact
whenever they are read, and equal the batch answer once the stream has
caught up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.functions.patterns import pattern_string
from basketmine.operators.mining import mine
from basketmine.plans.maintenance import BasketTable, BatchLog, receipt_partials
from basketmine.plans.receipts import scans_by_receipt, sold_item
from basketmine.plans.search import related_queries_of
from basketmine.plans.text_lines import line_baskets
from basketmine.session import fresh_path
from basketmine.sources.tables import read_table, table_path

SCAN_KEY = ["txn_id", "line_no"]

#: So many keys one task of a stream should remember.
KEYS_PER_TASK = 2_000_000


def delay_micros():
    """Arrival delay of a scan in microseconds, independent of the session time zone."""
    return F.expr("timestampdiff(MICROSECOND, scanned_at, arrived_at)")


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: one file, or a folder that more files may arrive in."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern the path may name a file or a folder; a plain path must be a folder.
    return reader.parquet(table_path(folder, name).removesuffix("t") + "[t]")


@contextmanager
def many_keys(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Streams started inside remember up to ``n_rows`` keys in tasks of bounded size, and on disk instead of in memory.

    A stream keeps the settings of its first start in its checkpoint. If it
    grows far beyond that, fewer files per batch keep its tasks short.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // KEYS_PER_TASK + 1)
    state = "spark.sql.streaming.stateStore"
    settings = {"spark.sql.shuffle.partitions": str(parts),
                f"{state}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                f"{state}.rocksdb.boundedMemoryUsage": "true", f"{state}.rocksdb.trackTotalNumberOfRows": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def distinct_rows(stream: DataFrame, key: list[str], state_dir: str, n_rows: int) -> DataFrame:
    """Store the stream's rows once per key, processing everything available now, and return all stored rows.

    Keys are remembered in the stream's state and files are committed with it,
    so a stop at any point neither loses nor repeats a row. ``n_rows`` is about
    how many rows the stream has.
    """
    path = f"{state_dir}/rows"
    with many_keys(stream.sparkSession, n_rows):
        query = (stream.dropDuplicates(key).writeStream.format("parquet").option("path", path)
                 .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_scans(spark: SparkSession, folder: str, state_dir: str | None, files_per_batch: int | None) -> DataFrame:
    state_dir = (state_dir or fresh_path(spark, "scan-stream")).rstrip("/")
    stream = table_stream(spark, folder, "receipt_items", files_per_batch)
    return distinct_rows(stream, SCAN_KEY, state_dir, read_table(spark, folder, "receipt_items").count())


def stream_item_counts(spark: SparkSession, folder: str, state_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Per product: receipts holding it on a sold scan, and units over its distinct scans."""
    rows = stored_scans(spark, folder, state_dir, files_per_batch)
    sold = scans_by_receipt(rows.where((F.col("qty") > 0) & F.col("item_id").isNotNull()).select("txn_id", "item_id", "qty"))
    return sold.groupBy("item_id").agg(
        F.countDistinct("txn_id").alias("receipts"), F.sum("qty").cast("bigint").alias("units")
    )


def stream_late_scan_report(spark: SparkSession, folder: str, state_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Per arrival day: distinct scans, how many were over 1 and 48 hours late, and the worst delay."""
    rows = stored_scans(spark, folder, state_dir, files_per_batch)
    delay = delay_micros() / F.lit(3_600_000_000.0)
    return rows.withColumn("delay_h", delay).groupBy(
        F.to_date("arrived_at").alias("arrival_day")
    ).agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(F.col("delay_h") > 1, 1)).alias("late_1h"),
        F.count(F.when(F.col("delay_h") > 48, 1)).alias("late_48h"),
        F.max("delay_h").alias("max_delay_hours"),
    )


def stream_hourly_top_items(spark: SparkSession, folder: str, k: int = 5, state_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """For every hour, the ``k`` products on the most receipts (ties to the smaller id)."""
    rows = stored_scans(spark, folder, state_dir, files_per_batch)
    sold = scans_by_receipt(rows.where((F.col("qty") > 0) & F.col("item_id").isNotNull()).select("txn_id", "item_id", "scanned_at"))
    # Taking off minutes and seconds leaves the wall-clock hour alone, whatever the session's time zone.
    hour = F.expr("scanned_at - make_dt_interval(0, 0, minute(scanned_at), extract(SECOND FROM scanned_at))")
    counts = sold.groupBy(hour.alias("hour"), "item_id").agg(
        F.countDistinct("txn_id").alias("receipts"))
    w = Window.partitionBy("hour").orderBy(F.desc("receipts"), F.asc("item_id"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "hour", F.col("rank").cast("int"), "item_id", "receipts")


def stream_basket_upsert(spark: SparkSession, folder: str, state_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Upsert every micro-batch of scans into the basket table by ``txn_id``."""
    state_dir = (state_dir or fresh_path(spark, "basket-stream")).rstrip("/")
    table = BasketTable(spark, f"{state_dir}/table")
    stream = table_stream(spark, folder, "receipt_items", files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.store(receipt_partials(batch, F.lit(str(batch_id))))

    run_stream(stream, handle, f"{state_dir}/checkpoint")
    return table.current()


LATENESS_HOURS = 48


def stream_daily_frequent_pairs(spark: SparkSession, folder: str, fraction: float = 0.01,
                                state_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Each scan day's frequent product pairs; scans arriving over 48 hours late are ignored.

    A day is final once the newest arrival is past the day's end plus the
    lateness bound (and one more day for receipts crossing midnight). Final
    days are mined once and stored, one partition each, so a repeated write
    replaces its own rows. Days still open are mined for the result only and
    again on the next run.
    """
    state_dir = (state_dir or fresh_path(spark, "daily-pairs")).rstrip("/")
    on_time = delay_micros() <= F.lit(LATENESS_HOURS * 3_600_000_000)
    stream = table_stream(spark, folder, "receipt_items", files_per_batch).where(on_time)
    kept = distinct_rows(stream, SCAN_KEY, f"{state_dir}/scans", read_table(spark, folder, "receipt_items").count())
    final = BatchLog(spark, f"{state_dir}/days")
    out_path = f"{state_dir}/pairs"

    receipts = kept.groupBy("txn_id").agg(F.to_date(F.min("scanned_at")).alias("day"), F.collect_set(sold_item()).alias("items"))
    newest = kept.agg(F.max("arrived_at").alias("m")).first()["m"]
    days = sorted(r["day"] for r in receipts.select("day").distinct().collect())
    closed = [d for d in days if dt.datetime.combine(d, dt.time()) + dt.timedelta(days=2, hours=LATENESS_HOURS) <= newest]

    def pairs(of: list[dt.date]) -> DataFrame:
        found = mine(receipts.where(F.col("day").isin(of)), keys=["day"], min_support=fraction, max_length=2).itemsets
        return found.select("day", pattern_string("items").alias("pattern"), "support")

    due = [d for d in closed if d.isoformat() not in final.days()]
    if due:
        pairs(due).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out_path)
        final.record(",".join(d.isoformat() for d in due), out_path, 0)
    result = spark.createDataFrame([], "day date, pattern string, support bigint")
    if closed:
        stored = spark.read.schema("pattern string, support bigint, day date").parquet(out_path)
        result = stored.select("day", "pattern", "support")
    open_days = [d for d in days if d not in closed]
    return result.union(pairs(open_days)) if open_days else result


def stream_related_queries(spark: SparkSession, folder: str, fraction: float = 0.01,
                           state_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Frequent query sets over the search event stream, events counted once by ``event_id``."""
    state_dir = (state_dir or fresh_path(spark, "search-stream")).rstrip("/")
    stream = table_stream(spark, folder, "search_events", files_per_batch)
    n_events = read_table(spark, folder, "search_events").count()
    return related_queries_of(distinct_rows(stream, ["event_id"], state_dir, n_events), fraction)


def text_file_stream(spark: SparkSession, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir)


def mine_text_file_stream(spark: SparkSession, input_dir: str, fraction: float = 0.01,
                          state_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Watch ``input_dir`` for transaction files and keep the pattern result current.

    Each new file is read exactly once (the stream checkpoint lists what was
    read); its lines are stored in a folder of their batch, and after every
    batch the patterns over all lines so far are rewritten to a new folder.
    """
    state_dir = (state_dir or fresh_path(spark, "text-stream")).rstrip("/")
    lines_path = f"{state_dir}/lines"
    outputs = BatchLog(spark, f"{state_dir}/patterns")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = str(batch_id)
        if tag in outputs.applied():
            return
        # A batch repeated after a stop overwrites its own folder, so its lines count once.
        batch.select("value").write.mode("overwrite").parquet(f"{lines_path}/batch={batch_id}")
        lines = spark.read.schema("value string").parquet(lines_path)
        found = mine(line_baskets(lines), min_support=fraction).itemsets
        path = outputs.new_version_path()
        found.select(pattern_string("items").alias("pattern"), "support").write.mode(
            "errorifexists").parquet(path)
        outputs.record(tag, path, batch_id + 1)

    run_stream(text_file_stream(spark, input_dir, files_per_batch), handle, f"{state_dir}/checkpoint")
    latest = outputs.latest()
    if latest is None:
        return spark.createDataFrame([], "pattern string, support bigint")
    return spark.read.parquet(latest["path"])
