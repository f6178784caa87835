"""Jobs without reference SQL against plain Python versions of what they promise."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketmine.functions.names import normalize_text
from basketmine.functions.significance import log10_tail
from basketmine.operators.asof import with_latest
from basketmine.operators.cube import mine_cube
from basketmine.operators.utility import high_utility_itemsets
from basketmine.plans import merchandising, sketches
from basketmine.session import fresh_path
from basketmine.streaming import visits

from table_access import data_dir, duck


def test_chance_equals_exact_fractions():
    for n, a, b, ab in [(40, 10, 12, 6), (40, 40, 3, 3), (1000, 30, 30, 1), (1000, 30, 30, 30), (100_000, 400, 900, 60), (5, 1, 1, 1)]:
        exact = sum(Fraction(math.comb(a, x) * math.comb(n - a, b - x), math.comb(n, b)) for x in range(ab, min(a, b) + 1))
        log = (math.log10(exact.numerator) - math.log10(exact.denominator)) if exact < 1 else 0.0
        assert log10_tail([n], [a], [b], [ab])[0] == pytest.approx(log, abs=1e-8)
    assert -1e7 < log10_tail([10 ** 9], [10 ** 6], [10 ** 6], [10 ** 6])[0] < -1e6


def test_significant_pairs_equal_a_plain_test(spark):
    folder = data_dir("sf0.001")
    baskets = [set(i) for i, in duck(folder, """SELECT coalesce(list(DISTINCT item_id) FILTER (WHERE qty > 0 AND item_id IS NOT NULL), [])
                                                FROM receipt_items GROUP BY txn_id""")]
    single = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    n, tests = len(baskets), len(single) * (len(single) - 1) / 2
    logs = log10_tail([n] * len(pairs), [single[a] for a, _ in pairs], [single[b] for _, b in pairs], list(pairs.values()))
    expected = {p: log for p, log in zip(pairs, logs) if log + math.log10(tests) <= math.log10(0.05)}
    got = {(r.item_a, r.item_b): r for r in merchandising.significant_pairs(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 50
    assert all((r.support_a, r.support_b, r.support_ab) == (single[p[0]], single[p[1]], pairs[p]) for p, r in got.items())
    assert all(r.log10_p == pytest.approx(expected[p]) for p, r in got.items())


def test_rolling_customers_stay_close_and_need_only_the_sketches(spark):
    folder = data_dir("sf0.01")
    path = fresh_path(spark, "daily-customers")
    got = {(r.store_id, r.day): r.customers for r in sketches.rolling_store_customers(spark, folder, out_path=path).collect()}
    by_day = defaultdict(set)
    for store, day, customer in duck(folder, "SELECT DISTINCT store_id, scanned_at::DATE, customer_id FROM receipt_items"):
        by_day[store, day].add(customer)
    assert got.keys() == by_day.keys()
    for store, day in by_day:
        reached = set().union(*(by_day.get((store, day - dt.timedelta(days=d)), set()) for d in range(28))) - {None}
        assert abs(got[store, day] - len(reached)) <= max(1, 0.05 * len(reached))
    march = {r.store_id: r.customers for r in sketches.customers_between(spark.read.parquet(path), "2026-03-01", "2026-03-31").collect()}
    for store, customers in march.items():
        exact = len(set().union(*(c for (s, d), c in by_day.items() if s == store and d.month == 3)) - {None})
        assert abs(customers - exact) <= max(1, 0.05 * exact)


def test_latest_facts_with_nulls_ties_and_repeats(spark):
    t = lambda day, hour: dt.datetime(2026, 1, day, hour)
    facts = [(1, t(1, 5), 10, "a"), (1, t(1, 5), 11, "b"), (1, t(4, 9), 12, None), (None, t(1, 1), 13, "c"), (1, None, 14, "d"), (2, t(9, 1), 15, "e")]
    rows = [(1, t(1, 4), "x"), (1, t(1, 5), "x"), (1, t(1, 5), "x"), (1, t(3, 0), "x"), (1, t(4, 9), "x"), (2, t(3, 3), "x"), (None, t(5, 5), "x"), (1, None, "x")]
    left = spark.createDataFrame(rows, "item int, at timestamp_ntz, fact string")
    right = spark.createDataFrame(facts, "item int, clicked timestamp_ntz, id int, query string")
    got = with_latest(left, right, "item", "at", ["clicked", "id"], ["id", "query"]).collect()
    expected = [(1, t(1, 4), "x", None, None), (1, t(1, 5), "x", 11, "b"), (1, t(1, 5), "x", 11, "b"), (1, t(3, 0), "x", 11, "b"),
                (1, t(4, 9), "x", 12, None), (2, t(3, 3), "x", None, None), (None, t(5, 5), "x", None, None), (1, None, "x", None, None)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert with_latest(left.limit(0), right, "item", "at", ["clicked", "id"], ["query"]).count() == 0


def test_rare_sets_that_earn_much_are_found(spark):
    # Ten baskets hold a cheap pair, two a dear one.
    sold = [([(1, 1.0), (2, 1.0)],)] * 10 + [([(3, 50.0), (4, 0.0), (5, 1.0)],)] * 2 + [([],), (None,), ([(3, 9.0)],)]
    baskets = spark.createDataFrame(sold, "sold array<struct<item: bigint, earned: double>>")
    found = lambda least, count: {(tuple(sorted(r["items"])), r.support, r.revenue) for r in high_utility_itemsets(baskets, least, count).collect()}
    assert found(21.0, 2) == {((3, 4), 2, 100.0), ((3, 5), 2, 102.0), ((3, 4, 5), 2, 102.0)}
    assert found(20.0, 3) == {((1, 2), 10, 20.0)}
    assert found(1e9, 1) == set()


def test_cube_cells_have_their_own_minimum(spark):
    rows = [("n", 1, [1, 2, 3])] * 4 + [("n", 2, [1, 2])] * 3 + [(None, 1, [2, 3])] * 2 + [("s", 2, []), ("s", 2, None), ("s", 1, [3])]
    cells = spark.createDataFrame(rows, "region string, month int, items array<bigint>")
    got = {(r.fixed_by, r.region, r.month, tuple(r["items"]), r.support, r.min_count)
           for r in mine_cube(cells, ["region", "month"], min_support=0.5, count_floor=2).collect()}
    expected = set()
    for fixed in ([], ["region"], ["month"], ["region", "month"]):
        parts = defaultdict(list)
        for region, month, items in rows:
            parts[region if "region" in fixed else None, month if "month" in fixed else None].append(items or [])
        for (region, month), baskets in parts.items():
            least = max(2, len(baskets) // 2)
            counts = Counter(s for b in baskets for size in (2, 3) for s in combinations(b, size))
            expected |= {("+".join(fixed), region, month, s, n, least) for s, n in counts.items() if n >= least}
    assert got == expected


def _plain_visits(events):
    by_visitor, out = defaultdict(list), set()
    for event_id, session, user, ts, query in events:
        by_visitor[f"u{user}" if user is not None else f"s{session}"].append((ts, event_id, query))
    for visitor, mine in by_visitor.items():
        mine.sort(key=lambda e: e[0])
        starts = [i for i, e in enumerate(mine) if not i or e[0] - mine[i - 1][0] > dt.timedelta(minutes=30)]
        for first, end in zip(starts, [*starts[1:], len(mine)]):
            visit = mine[first:end]
            asked = sorted((ts, normalize_text(q)) for ts, _, q in visit if q and normalize_text(q))
            out.add((visitor, visit[0][0], visit[-1][0], tuple(dict.fromkeys(q for _, q in asked)), len({e[1] for e in visit})))
    return out


def test_visits_equal_the_batch_answer_however_the_stream_is_cut(spark):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/search_events.parquet")
    expected = _plain_visits(duck(data_dir("sf0.001"), "SELECT event_id, session_id, user_id, ts, query FROM search_events"))
    as_set = lambda df: {(r.visitor, r.started, r.ended, tuple(r.queries), r.n_events) for r in df.collect()}
    assert as_set(visits.stream_visit_baskets(spark, data_dir("sf0.001"))) == expected

    folder, state = fresh_path(spark, "event-files"), fresh_path(spark, "visit-state")
    cuts = [events.approxQuantile("second", [q], 0)[0] for events in [events.withColumn("second", F.unix_seconds(F.col("ts").cast("timestamp")))]
            for q in (0.3, 0.6)]
    second = F.unix_seconds(F.col("ts").cast("timestamp"))
    for part in (second <= cuts[0], (second > cuts[0]) & (second <= cuts[1]), second > cuts[1]):
        # Each run goes on where the last one stopped.
        events.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/search_events.parquet")
        got = visits.stream_visit_baskets(spark, folder, state_dir=state, files_per_batch=1)
        assert got.count() == len(as_set(got))
    assert as_set(got) == expected
    latest = visits.BatchLog(spark, f"{state}/open").latest()["path"]
    newest = events.agg(F.max("ts")).first()[0]
    still_open = sum(v[4] for v in expected if newest - v[2] <= dt.timedelta(minutes=30))
    assert spark.read.parquet(latest).select("event_id").distinct().count() == still_open < events.count() / 10
