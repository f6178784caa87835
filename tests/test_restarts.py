"""Restarted and repeated runs: no batch applied twice, no row counted twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketmine.plans import maintenance, receipts, text_lines
from basketmine.session import fresh_path
from basketmine.streaming import jobs as streaming

from table_access import data_dir


def _rows(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def scan_parts(spark):
    """The scans up to and after the middle of March, as they would arrive."""
    scans = receipts.scans(spark, data_dir("sf0.001"))
    early = scans.arrived_at < "2026-03-15"
    return scans.where(early), scans.where(~early)


def test_table_folders_are_streamed_and_later_files_picked_up(spark, scan_parts):
    folder, state = fresh_path(spark, "arriving"), fresh_path(spark, "arriving-state")
    whole = data_dir("sf0.001")
    for part in scan_parts:
        part.repartition(3).write.mode("append").parquet(f"{folder}/receipt_items.parquet")
        got = _rows(streaming.stream_item_counts(spark, folder, state_dir=state, files_per_batch=2))
        assert got == _rows(streaming.stream_item_counts(spark, folder))
    assert got == _rows(streaming.stream_item_counts(spark, whole))


def test_open_days_are_counted_again_after_more_scans(spark, scan_parts):
    folder, state = fresh_path(spark, "days"), fresh_path(spark, "days-state")
    for part in scan_parts:
        part.repartition(2).write.mode("append").parquet(f"{folder}/receipt_items.parquet")
        got = _rows(streaming.stream_daily_frequent_pairs(spark, folder, fraction=0.5, state_dir=state))
    assert got == _rows(streaming.stream_daily_frequent_pairs(spark, folder, fraction=0.5))


def test_text_stream_stopped_before_its_log_entry_counts_lines_once(spark, monkeypatch):
    folder, state = fresh_path(spark, "text"), fresh_path(spark, "text-state")
    spark.createDataFrame([("a b",), ("a b c",), ("c",)], "value string").coalesce(1).write.text(folder)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(maintenance.BatchLog, "record", stop)
        with pytest.raises(Exception):
            streaming.mine_text_file_stream(spark, folder, 0.5, state_dir=state)
    assert _rows(streaming.mine_text_file_stream(spark, folder, 0.5, state_dir=state)) == [
        ("a b", 2), ("a b c", 1), ("a c", 1), ("b c", 1)]


def test_later_days_are_merged_into_the_basket_table_and_stored_ones_left(spark, scan_parts):
    folder, table_dir = fresh_path(spark, "upsert"), fresh_path(spark, "upsert-table")
    files = lambda: set(spark.read.parquet(table_dir).inputFiles())
    before = set()
    for part in scan_parts:
        part.write.mode("append").parquet(f"{folder}/receipt_items.parquet")
        got = _rows(maintenance.upsert_basket_table(spark, folder, table_dir=table_dir))
        assert got == _rows(receipts.basket_table(receipts.scans(spark, folder)))
        assert before < files()
        before = files()
    assert _rows(maintenance.upsert_basket_table(spark, folder, table_dir=table_dir)) == got and files() == before


def test_patterns_after_every_day_equal_a_full_run(spark, scan_parts):
    folder, state = fresh_path(spark, "refresh"), fresh_path(spark, "refresh-state")
    for part in scan_parts:
        part.write.mode("append").parquet(f"{folder}/receipt_items.parquet")
        got = _rows(maintenance.incremental_pattern_refresh(spark, folder, 0.02, state_dir=state))
        assert got and got == _rows(receipts.mine_receipt_baskets(spark, folder, 0.02))
    log = maintenance.BatchLog(spark, f"{state}/patterns")
    assert len(log.days()) == sum(len(e["batch"].split(",")) for e in log.entries())
    day = "2026-05-02"
    path = next(e["path"] for e in log.entries() if day in e["batch"])
    known = receipts.receipt_baskets(receipts.scans(spark, folder).where(f"date(arrived_at) <= '{day}'"))
    expected = receipts.mine(known, min_count=max(10, known.count() // 50)).itemsets
    written = spark.read.parquet(path).where(f"day = '{day}'").select("pattern", "support")
    assert _rows(written) == _rows(expected.select(receipts.pattern_string("items"), "support")) != []


def test_scans_that_arrive_later_on_a_stored_day_are_added(spark, scan_parts):
    folder, table_dir, state = (fresh_path(spark, name) for name in ("same-day", "same-day-table", "same-day-state"))
    day = scan_parts[0].where("date(arrived_at) >= '2026-03-14'").withColumn(
        "arrived_at", F.when(F.col("txn_id") % 5 > 0, F.col("arrived_at")))
    for part in (day.where("txn_id % 2 = 0"), day.where("txn_id % 2 = 1")):
        part.write.mode("append").parquet(f"{folder}/receipt_items.parquet")
        got = _rows(maintenance.upsert_basket_table(spark, folder, table_dir=table_dir))
        assert got == _rows(receipts.basket_table(receipts.scans(spark, folder)))
        patterns = _rows(maintenance.incremental_pattern_refresh(spark, folder, 0.1, state_dir=state))
        assert patterns == _rows(receipts.mine_receipt_baskets(spark, folder, 0.1))


def test_text_folder_is_split_at_the_chosen_delimiter(spark):
    path, out = fresh_path(spark, "folder"), fresh_path(spark, "folder-out")
    lines = ["f,a,,c", "a, c", "a;c", "", "c,a"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    found = text_lines.mine_text_folder(spark, path, r"[,;]\s*", 0.5, out)
    assert _rows(found) == [("a c", 4)]
    assert [r.value for r in spark.read.text(out).collect()] == ["(a c,4)"]
    with pytest.raises(Exception, match="exist"):
        text_lines.mine_text_folder(spark, path, ",", 0.5, out)
