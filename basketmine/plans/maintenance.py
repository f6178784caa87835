"""Keeping the stored basket table and its patterns current as scans keep arriving.

Scans arrive in daily batches (by UTC date of ``arrived_at``), and a batch
may add lines to receipts stored earlier: late receipts, second halves of
split uploads, re-sent copies. Each receipt's summary is a merge of partial
summaries (min, max, set unions). The table therefore keeps one partition of
partial summaries per batch and merges them by receipt when it is read. A batch
writes its own partition only, and writing it again replaces it.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from basketmine.functions.patterns import min_count_value, pattern_string
from basketmine.operators.mining import mine
from basketmine.operators.patterns import held_sets
from basketmine.plans.receipts import scans, sold_item
from basketmine.session import fresh_path, written

LOG_SCHEMA = "batch string, path string, meta string"


class BatchLog:
    """Append-only record of applied batches and the table version each one produced.

    The log is read once per run and then kept in step with what this run appends.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._entries: list[dict] | None = None

    def entries(self) -> list[dict]:
        if self._entries is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/_log").collect()
                self._entries = [r.asDict() for r in rows]
            except AnalysisException:
                self._entries = []
        return self._entries

    def applied(self) -> set[str]:
        return {e["batch"] for e in self.entries()}

    def days(self) -> set[str]:
        """Every day of every applied batch; a batch of several days is named by all of them.

        An entry without a path takes its days back.
        """
        found: set[str] = set()
        for entry in sorted(self.entries(), key=lambda e: json.loads(e["meta"]).get("seq", 0)):
            days = set(entry["batch"].split(","))
            found = found | days if entry["path"] else found - days
        return found

    def latest(self) -> dict | None:
        entries = self.entries()
        if not entries:
            return None
        return max(entries, key=lambda e: json.loads(e["meta"]).get("seq", 0))

    def record(self, batch: str, path: str, seq: int) -> None:
        entry = (batch, path, json.dumps({"seq": seq}))
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/_log")
        self.entries().append(dict(zip(("batch", "path", "meta"), entry)))

    def new_version_path(self) -> str:
        return f"{self.folder}/version-{uuid.uuid4().hex}"


PARTIAL_SCHEMA = ("txn_id bigint, store_id bigint, customer_id bigint, first_scan timestamp_ntz, items array<bigint>, "
                  "lines array<int>, last_arrival timestamp_ntz, batch string")
PATTERN_SCHEMA = "pattern string, support bigint, n_items int, day string"
#: The batch of scans without an arrival time.
UNDATED = "undated"
#: Patterns of waiting days are mined together while the minimum count stays within this multiple of the lowest.
COUNT_GROWTH = 2


def receipt_partials(rows: DataFrame, batch: Column) -> DataFrame:
    """One partial summary per batch and receipt of ``rows``."""
    return rows.groupBy(batch.alias("batch"), "txn_id").agg(
        F.min("store_id").alias("store_id"),
        F.min("customer_id").alias("customer_id"),
        F.min("scanned_at").alias("first_scan"),
        F.collect_set(sold_item()).alias("items"),
        F.collect_set("line_no").alias("lines"),
        F.max("arrived_at").alias("last_arrival"),
    )


def arrival_day() -> Column:
    return F.coalesce(F.to_date("arrived_at").cast("string"), F.lit(UNDATED))


def contents(partials: DataFrame) -> dict[str, int]:
    """A fingerprint of each batch's partial summaries."""
    row = F.xxhash64("txn_id", "store_id", "customer_id", "first_scan", F.array_sort("items"), F.array_sort("lines"), "last_arrival")
    return {r["batch"]: r["found"] for r in partials.groupBy("batch").agg(F.sum(row.cast("decimal(38,0)")).alias("found")).collect()}


class BasketTable:
    """The stored basket table: a folder with one partition of partial summaries per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def partials(self) -> DataFrame:
        try:
            return self.spark.read.schema(PARTIAL_SCHEMA).parquet(self.folder)
        except AnalysisException:  # Nothing is stored yet.
            return self.spark.createDataFrame([], PARTIAL_SCHEMA)

    def batches(self) -> list[str]:
        return sorted(r["batch"] for r in self.partials().select("batch").distinct().collect())

    def store(self, partials: DataFrame) -> None:
        """Write the partitions of the batches in ``partials``, each replaced as a whole."""
        (partials.hint("rebalance", "batch").write.partitionBy("batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.folder))

    def waiting_days(self, rows: DataFrame) -> list[str]:
        """The arrival days of ``rows`` that are not stored yet or have other scans than when they were stored.

        Only the newest stored day and the scans without an arrival time can still have grown.
        """
        stored = self.batches()
        grown = [*[d for d in stored if d != UNDATED][-1:], *(d for d in stored if d == UNDATED)]
        waiting = {r["day"] for r in rows.select(arrival_day().alias("day")).distinct().collect()} - set(stored)
        if grown:
            now = contents(receipt_partials(rows.where(arrival_day().isin(grown)), arrival_day()))
            before = contents(self.partials().where(F.col("batch").isin(grown)))
            waiting |= {day for day in now if now[day] != before[day]}
        return sorted(waiting)

    def add_days(self, rows: DataFrame, days: list[str]) -> None:
        """Store these arrival days of ``rows``; scans without an arrival time are a batch of their own."""
        if days:
            self.store(receipt_partials(rows.where(arrival_day().isin(days)), arrival_day()))

    def current(self) -> DataFrame:
        """One row per receipt, merged from all batches."""
        union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
        return self.partials().groupBy("txn_id").agg(
            F.min("store_id").alias("store_id"), F.min("customer_id").alias("customer_id"),
            F.min("first_scan").alias("first_scan"), union("items").alias("items"),
            F.size(union("lines")).alias("n_lines"), F.max("last_arrival").alias("last_arrival"))


def upsert_basket_table(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the arrival days that ``table_dir`` lacks or has only in part into the basket table; return the whole table."""
    table = BasketTable(spark, table_dir or fresh_path(spark, "basket-table"))
    rows = scans(spark, folder)
    table.add_days(rows, table.waiting_days(rows))
    return table.current()


def minimum_counts(partials: DataFrame, fraction: float, early_floor: int) -> dict[str, int]:
    """The minimum count after each batch, from the receipts known by then.

    After all but the last it is at least ``early_floor``, since among a few
    receipts every subset would be frequent.
    """
    new = {r["batch"]: r["count"] for r in partials.groupBy("txn_id").agg(F.min("batch").alias("batch")).groupBy("batch").count().collect()}
    days = sorted(r["batch"] for r in partials.select("batch").distinct().collect())
    totals = accumulate(new.get(day, 0) for day in days)
    return {day: min_count_value(n, fraction, 1 if day == days[-1] else early_floor) for day, n in zip(days, totals)}


def patterns_after_days(partials: DataFrame, least: dict[str, int]) -> DataFrame:
    """The patterns after each day in ``least``, which gives their minimum counts, from one mining run.

    A receipt holds a set from the day on which the last of its items arrived.
    """
    receipts = written(partials.where(F.col("batch") <= max(least)).groupBy("txn_id").agg(
        F.collect_list(F.struct("batch", "items")).alias("parts")).select(
        "parts", F.array_distinct(F.flatten("parts.items")).alias("items")), "dated-baskets")
    sets = mine(receipts, min_count=min(least.values())).itemsets.select(F.col("items").alias("item_set"))
    arrival = lambda item: F.array_min(F.filter("parts", lambda p: F.array_contains(p["items"], item))["batch"])
    since = F.greatest(F.array_max(F.transform("item_set", arrival)), F.lit(min(least)))
    # Mined sets start with their rarest item.
    gained = held_sets(receipts, sets, F.element_at("item_set", 1)).groupBy("item_set", since.alias("since")).count()
    days = F.array(*(F.struct(F.lit(day).alias("day"), F.lit(m).alias("least")) for day, m in least.items()))
    return (gained.withColumn("d", F.explode(F.filter(days, lambda d: d["day"] >= F.col("since"))))
            .groupBy("item_set", "d").agg(F.sum("count").alias("support")).where("support >= d.least")
            .select(pattern_string("item_set").alias("pattern"), "support", F.size("item_set").alias("n_items"), "d.day"))


def incremental_pattern_refresh(spark: SparkSession, folder: str, fraction: float = 0.01, state_dir: str | None = None,
                                early_floor: int = 10) -> DataFrame:
    """Add newly arrived days to the basket table and write the patterns after each; return the latest patterns.

    The latest patterns equal a full run over all scans. Days that wait
    together share mining runs. A stopped run goes on after the last days whose
    patterns are in the log.
    """
    state = state_dir or fresh_path(spark, "pattern-refresh")
    table, log = BasketTable(spark, f"{state}/baskets"), BatchLog(spark, f"{state}/patterns")
    rows = scans(spark, folder)
    waiting = table.waiting_days(rows)
    # Patterns after a day count all scans until then. Taken back first, so that a stopped run leaves no old ones in the log.
    old = sorted(day for day in log.days() if waiting and day >= waiting[0])
    if old:
        log.record(",".join(old), "", len(log.entries()) + 1)
    table.add_days(rows, waiting)
    partials = table.partials()
    least = minimum_counts(partials, fraction, early_floor)
    runs: list[dict[str, int]] = []
    for day in sorted(least.keys() - log.days()):
        if not runs or max(least[day], *runs[-1].values()) > COUNT_GROWTH * min(least[day], *runs[-1].values()):
            runs.append({})
        runs[-1][day] = least[day]
    for run in runs:
        path = log.new_version_path()
        patterns_after_days(partials, run).write.partitionBy("day").parquet(path)
        log.record(",".join(run), path, len(log.entries()) + 1)
    if not least:
        return spark.createDataFrame([], PATTERN_SCHEMA).drop("day")
    return spark.read.schema(PATTERN_SCHEMA).parquet(log.latest()["path"]).where(F.col("day") == max(least)).drop("day")
