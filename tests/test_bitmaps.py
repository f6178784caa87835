"""Supports from bitmaps against plain counting."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from basketmine.operators.bitmaps import basket_bitmaps, bitmap_supports
from basketmine.plans import merchandising, receipts
from basketmine.session import fresh_path

from table_access import data_dir, duck


def test_supports_over_several_blocks_and_odd_baskets(spark):
    # One partition of 70,000 baskets fills two blocks and part of a third.
    many = spark.range(0, 70_000, 1, 1).select((F.col("id") % 2).alias("side"), F.expr(
        "filter(array(1, 2, 3, 3, null), i -> i is null or id % (i + 1) = 0)").alias("items"))
    baskets = many.union(spark.createDataFrame([(None, [1, 2]), (0, None), (1, [])], "side bigint, items array<int>"))
    index = basket_bitmaps(baskets, spark.createDataFrame([(1,), (2,), (3,), (3,)], "item int"), ["side"])
    sets = spark.createDataFrame([([1, 2],), ([2],), ([1, 2, 3],), ([1, 9],), ([2, 2],)], "item_set array<int>")
    held = lambda s, side: sum(all(i % (x + 1) == 0 for x in s) for i in range(70_000) if i % 2 == side)
    expected = {(side, s): held(s, side) for side in (0, 1) for s in ((1, 2), (2,), (1, 2, 3))} | {(None, (1, 2)): 1, (None, (2,)): 1}
    assert {(r.side, tuple(r.item_set)): r.support for r in bitmap_supports(index, sets, ["side"]).collect()} == {
        k: n for k, n in expected.items() if n}
    totals = Counter()
    for (_, s), n in expected.items():
        totals[s] += n
    assert {tuple(r.item_set): r.support for r in bitmap_supports(index, sets).collect()} == totals


def test_monthly_supports_of_receipts(spark):
    folder, path = data_dir("sf0.001"), fresh_path(spark, "bitmaps")
    baskets = duck(folder, """SELECT strftime(min(scanned_at), '%Y-%m'), coalesce(list(DISTINCT item_id) FILTER (WHERE qty > 0 AND item_id IS NOT NULL), [])
                              FROM receipt_items GROUP BY txn_id""")
    mined = {r.pattern: r.support for r in receipts.mine_receipt_baskets(spark, folder).collect()}
    expected = Counter((month, p) for p in mined for month, items in baskets if set(map(int, p.split())) <= set(items))
    got = {(r.month, r.pattern): r.support for r in merchandising.pattern_support_from_bitmaps(spark, folder, out_path=path).collect()}
    assert got == expected and len({m for m, _ in got}) > 1
    pattern, support = next(iter(mined.items()))
    one = spark.createDataFrame([(list(map(int, pattern.split())),)], "item_set array<bigint>")
    assert bitmap_supports(spark.read.parquet(path), one).first()["support"] == support
