"""The miner against hand-checked answers, edge cases and a brute-force count."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketmine.functions.patterns import min_count_value, pattern_string
from basketmine.operators import patterns as P
from basketmine.operators.mining import TableStore, mine
from basketmine.session import fresh_path, written

EXAMPLE = ["f c a d g i m p", "a b c f l m o", "b f h j o", "b c k s p", "a f c e l p m n"]


def baskets_of(spark, lines, schema="items array<string>"):
    return spark.createDataFrame([(None if l is None else l.split(),) for l in lines], schema)


def patterns(result):
    return sorted((r.p, r.support) for r in
                  result.itemsets.select(pattern_string("items").alias("p"), "support").collect())


def brute(baskets, m, min_len=2):
    counts = Counter()
    for b in baskets:
        items = sorted(set(x for x in (b or []) if x is not None))
        for k in range(min_len, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return sorted((" ".join(sorted(c)), n) for c, n in counts.items() if n >= m)


def test_example_at_count_three(spark):
    got = patterns(mine(baskets_of(spark, EXAMPLE), min_count=3))
    assert got == sorted((p, 3) for p in [
        "a c", "a f", "a m", "c f", "c m", "c p", "f m", "a c f", "a c m", "a f m", "c f m",
        "a c f m"])


@pytest.mark.parametrize("m,expected", [(1, 608), (2, 46), (3, 12), (4, 0)])
def test_example_pattern_counts(spark, m, expected):
    assert mine(baskets_of(spark, EXAMPLE), min_count=m).itemsets.count() == expected


def test_single_items_included_on_request(spark):
    assert mine(baskets_of(spark, EXAMPLE), min_count=3, min_length=1).itemsets.count() == 18


def test_support_fraction_rounds_down(spark):
    result = mine(baskets_of(spark, EXAMPLE), min_support=0.5)
    assert result.thresholds.first()["min_count"] == 2
    assert result.itemsets.count() == 46
    assert min_count_value(100, 0.29) == 28
    assert mine(baskets_of(spark, EXAMPLE), min_support=0.0).itemsets.count() == 608
    assert mine(baskets_of(spark, EXAMPLE), min_count=6).itemsets.count() == 0


def test_threshold_exactly_reached(spark):
    lines = ["a b"] * 7 + ["z"] * 93
    assert patterns(mine(baskets_of(spark, lines), min_count=7)) == [("a b", 7)]


def test_blank_and_null_baskets_count(spark):
    # Four transactions: one basket and three empty ones, so half of them is two.
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,), ([],)], "items array<string>")
    result = mine(df, min_support=0.5)
    assert result.thresholds.first()["n_transactions"] == 4
    assert result.itemsets.count() == 0


def test_repeats_and_nulls_inside_a_basket_count_once(spark):
    df = spark.createDataFrame([(["a", "a", "b", None],), (["a", "b", "b"],)], "items array<string>")
    assert patterns(mine(df, min_count=2)) == [("a b", 2)]


def test_empty_input_gives_typed_empty_result(spark):
    df = spark.createDataFrame([], "items array<string>")
    result = mine(df, min_support=0.1)
    assert result.itemsets.count() == 0
    assert result.itemsets.columns == ["items", "support", "length"]
    with pytest.raises(ValueError):
        mine(df)


def test_patterns_sort_as_strings(spark):
    df = spark.createDataFrame([([13, 3],), ([3, 13],)], "items array<bigint>")
    assert patterns(mine(df, min_count=2)) == [("13 3", 2)]


def test_merge_takes_the_highest_shard_support(spark):
    shards = spark.createDataFrame(
        [(1, ["1", "2"], 3), (2, ["2", "1"], 2), (2, ["1", "3"], 2), (2, ["2", "3"], 2),
         (2, ["1", "2", "3"], 2)],
        "group_id long, items array<string>, support long")
    merged = sorted((" ".join(r["items"]), r["support"]) for r in P.merge_patterns(shards).collect())
    assert merged == [("1 2", 3), ("1 2 3", 2), ("1 3", 2), ("2 3", 2)]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abcdefg"), max_size=6), min_size=1, max_size=25),
    st.integers(min_value=1, max_value=4),
)
def test_matches_brute_force(spark, baskets, m):
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    assert patterns(mine(df, min_count=m)) == brute(baskets, m)


def test_keyed_mining_matches_brute_force_per_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(200):
        key = rng.choice(["x", "y", None])
        rows.append((key, [rng.choice("abcdefgh") for _ in range(rng.randint(0, 6))]))
    df = spark.createDataFrame(rows, "k string, items array<string>")
    result = mine(df, keys=["k"], min_support=0.1, count_floor=2)
    got = sorted((r.k or "", r.p, r.support) for r in
                 result.itemsets.select("k", pattern_string("items").alias("p"), "support").collect())
    expected = []
    for key in ["x", "y", None]:
        group = [b for k, b in rows if k == key]
        m = min_count_value(len(group), 0.1, 2)
        expected += [(key or "", p, n) for p, n in brute(group, m)]
    assert got == sorted(expected)


def test_a_stopped_run_resumes_with_the_same_answer(spark):
    rng = random.Random(3)
    rows = [([rng.choice("abcdef") for _ in range(rng.randint(1, 6))],) for _ in range(120)]
    df = spark.createDataFrame(rows, "items array<string>")
    folder = fresh_path(spark, "resume-test")
    # A first run that stops after pairs, then a full run over the same folder.
    mine(df, min_count=8, max_length=2, store=TableStore(spark, folder, resumable=True)).itemsets.count()
    resumed = mine(df, min_count=8, store=TableStore(spark, folder, resumable=True))
    assert patterns(resumed) == brute([r[0] for r in rows], 8)


def test_maximal_and_closed_sets(spark):
    result = mine(baskets_of(spark, EXAMPLE), min_count=3, min_length=1).itemsets
    maximal = sorted(" ".join(sorted(r["items"])) for r in P.maximal_itemsets(result).collect()
                     if len(r["items"]) >= 2)
    assert maximal == ["a c f m", "c p"]
    closed = sorted(" ".join(sorted(r["items"])) for r in P.closed_itemsets(result).collect())
    assert closed == ["a c f m", "b", "c", "c p", "f"]


def test_baskets_are_never_broadcast_to_the_sets_they_hold(spark):
    baskets = written(spark.createDataFrame([(1, [1, 2, 3]), (2, [2, 3]), (3, [3])], "basket bigint, items array<bigint>"), "baskets")
    # By its estimated size, this plan is far larger than the baskets' files.
    sets = spark.range(10_000_000).where("id < 2").groupBy(F.array(F.col("id") + 1, F.lit(3)).alias("item_set")).count()
    held = P.held_sets(baskets, sets, F.element_at("item_set", 1))
    assert "BuildLeft" not in held._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.basket, r.item_set) for r in held.collect()) == [(1, [1, 3]), (1, [2, 3]), (2, [2, 3])]


def test_equal_baskets_are_extended_once(spark):
    store = TableStore(spark, resumable=True)
    got = patterns(mine(baskets_of(spark, ["a b c d"] * 40 + ["a b c"] * 2), min_count=2, store=store))
    assert got == brute([x.split() for x in ["a b c d"] * 40 + ["a b c"] * 2], 2)
    name = next(n for n in store.finished() if n.endswith("rows_2"))
    assert store.load(name).count() <= 8
