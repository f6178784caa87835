"""Jobs over whole receipts use more tasks, not larger ones, when there are more scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketmine.plans import merchandising, receipts, sketches
from basketmine.session import fresh_path, written
from basketmine.streaming import jobs as streaming


@pytest.fixture
def folder(spark, monkeypatch):
    """200 receipts of 5 lines, every tenth one sent twice, where a task may hold 50 rows."""
    monkeypatch.setattr(receipts, "ROWS_PER_TASK", 50)
    once = spark.range(1000).select(
        F.expr("id div 5").alias("txn_id"), F.expr("int(id % 5)").alias("line_no"), F.lit(1001).cast("bigint").alias("store_id"),
        F.lit(7).cast("bigint").alias("customer_id"), F.expr("id % 5 + 1").alias("item_id"), F.lit(1).alias("qty"),
        F.lit(2.0).alias("unit_price"), F.expr("timestamp_ntz'2026-01-05 10:00:00'").alias("scanned_at"),
        F.expr("timestamp_ntz'2026-01-05 11:00:00'").alias("arrived_at"))
    path = fresh_path(spark, "many-scans")
    once.union(once.where("txn_id % 10 = 0")).write.parquet(f"{path}/receipt_items.parquet")
    return path


def test_copies_are_removed_in_tasks_of_bounded_size(spark, folder):
    found = receipts.deduplicate_receipt_scans(spark, folder)
    assert found.count() == found.select("txn_id", "line_no").distinct().count() == 1000
    assert len(found.inputFiles()) > 16


def test_basket_sizes_are_counted_after_dealing_out_receipts(spark, folder):
    found = sketches.approx_basket_size_quantiles(spark, folder)
    assert [tuple(r) for r in found.collect()] == [(1001, 5, 5, 5)]
    dealt, read = found._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "Aggregate" in dealt and "Aggregate" not in read


def test_revenue_by_receipt_is_summed_in_tasks_of_bounded_size(spark, folder, monkeypatch):
    tables = {}
    monkeypatch.setattr(merchandising, "written", lambda df, label: tables.setdefault(label, written(df, label)))
    found = merchandising.high_revenue_itemsets(spark, folder, share=0.9).collect()
    assert [tuple(r) for r in found] == [("1 2 3 4 5", 200, 2000.0)]
    assert len(tables["receipt-revenue"].inputFiles()) > 16


def test_streams_remember_keys_in_tasks_of_bounded_size(spark, folder, monkeypatch):
    monkeypatch.setattr(streaming, "KEYS_PER_TASK", 50)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = streaming.stored_scans(spark, folder, None, None)
    assert rows.count() == 1000 and len(rows.inputFiles()) > 16
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
