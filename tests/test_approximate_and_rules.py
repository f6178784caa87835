"""Approximate jobs keep their stated bounds; rule-based jobs match a brute-force reading."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from basketmine.plans import receipts, search, sketches

from table_access import data_dir, duck

RECEIPT_BASKETS = """
SELECT txn_id, min(store_id) AS store_id, min(scanned_at) AS first_scan,
       coalesce(list(DISTINCT item_id) FILTER (WHERE qty > 0 AND item_id IS NOT NULL), []) AS items
FROM receipt_items GROUP BY txn_id
"""


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_item_count_estimates_never_under_and_stay_close(spark, folder):
    exact = dict(duck(folder, """
        SELECT item, count(*) FROM (SELECT DISTINCT rid, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS item
        FROM (SELECT row_number() OVER () AS rid, value FROM txn_lines)) GROUP BY item"""))
    n = duck(folder, "SELECT count(*) FROM txn_lines")[0][0]
    got = {r.item: r.estimate for r in sketches.approx_item_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(exact[i] <= got[i] <= exact[i] + 0.001 * n for i in exact)


def test_distinct_items_per_store_within_five_percent(spark, folder):
    exact = dict(duck(folder, """SELECT store_id, count(DISTINCT item_id) FILTER (WHERE qty > 0)
                                 FROM receipt_items GROUP BY store_id"""))
    got = {r.store_id: r.distinct_items for r in sketches.approx_distinct_items_per_store(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_basket_size_quantiles_within_rank_bound(spark, folder):
    sizes = defaultdict(list)
    for store, size in duck(folder, """SELECT min(store_id), count(DISTINCT item_id) FILTER (WHERE qty > 0)
                                       FROM receipt_items GROUP BY txn_id"""):
        sizes[store].append(size)
    for row in sketches.approx_basket_size_quantiles(spark, folder).collect():
        values = sorted(sizes[row.store_id])
        n = len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _exact_receipt_patterns(folder, m):
    """Exact supports of every receipt pattern held by at least ``m // 2`` receipts."""
    from basketmine.plans.oracles import RECEIPT_ITEMS, RECEIPT_TX, levelwise_sql, pattern_of
    sql = f"SELECT {pattern_of('items')}, support FROM ({levelwise_sql(RECEIPT_TX, RECEIPT_ITEMS, min_count=max(1, m // 2))})"
    return dict(duck(folder, sql))


def test_sampled_itemsets_keep_their_bounds(spark, folder):
    n = duck(folder, "SELECT count(DISTINCT txn_id) FROM receipt_items")[0][0]
    m = max(1, math.floor(n * 0.01))
    exact = _exact_receipt_patterns(folder, m)
    got = {r.pattern: r.support for r in sketches.sampled_frequent_itemsets(spark, folder).collect()}
    assert all(p in got for p, s in exact.items() if s >= 1.2 * m)
    assert all(exact.get(p, 0) >= 0.8 * m for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.15 * exact[p] for p in got if p in exact)


def test_heavy_hitter_pairs_are_exact(spark, folder):
    n = duck(folder, "SELECT count(DISTINCT txn_id) FROM receipt_items")[0][0]
    pairs = duck(folder, """
        WITH i AS (SELECT DISTINCT txn_id, item_id FROM receipt_items WHERE qty > 0 AND item_id IS NOT NULL)
        SELECT a.item_id, b.item_id, count(*) FROM i a JOIN i b ON a.txn_id = b.txn_id AND a.item_id < b.item_id
        GROUP BY 1, 2""")
    exact = {(a, b): c for a, b, c in pairs}
    got = {(r.item_a, r.item_b): r.estimate for r in sketches.heavy_hitter_pairs(spark, folder).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.01 * n)
    assert all(exact[k] >= 0.009 * n and exact[k] <= got[k] <= exact[k] + 0.001 * n for k in got)


def test_recommendations_match_a_brute_force_reading(spark, folder):
    rules = [(frozenset(int(x) for x in r.antecedent.split()), int(r.consequent), r.confidence)
             for r in receipts.receipt_rules(
                 receipts.receipt_baskets(receipts.scans(spark, folder)).where("first_scan < '2026-05-01'"),
                 0.01, 0.3).selectExpr("array_join(transform(antecedent, x -> cast(x as string)), ' ') AS antecedent",
                                       "consequent", "confidence").collect()]
    baskets = {t: set(items) for t, _, first, items in duck(folder, RECEIPT_BASKETS)
               if str(first) >= "2026-05-01" and len(set(items)) >= 2}
    expected = {}
    for t, basket in baskets.items():
        scores = {}
        for ante, cons, conf in rules:
            if ante <= basket and cons not in basket:
                scores[cons] = max(scores.get(cons, 0.0), conf)
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for rank, (item, score) in enumerate(ranked, start=1):
            expected[(t, rank)] = (item, round(score, 12))
    got = {(r.txn_id, r.rank): (r.item_id, round(r.score, 12))
           for r in receipts.recommend_items_from_rules(spark, folder).collect()}
    assert got == expected


def test_query_suggestions_match_a_brute_force_reading(spark, folder):
    from basketmine.functions.names import normalize_text
    events = duck(folder, "SELECT DISTINCT event_id, session_id, query FROM search_events")
    sessions = defaultdict(set)
    for _, session, query in events:
        q = normalize_text(query) if query is not None else None
        sessions[session]
        if q:
            sessions[session].add(q)
    n = len(sessions)
    m = max(1, math.floor(n * 0.01))
    single, co = defaultdict(int), defaultdict(int)
    for qs in sessions.values():
        for q in qs:
            single[q] += 1
            for r in qs:
                if r != q:
                    co[(q, r)] += 1
    expected = {}
    for q in (q for q, c in single.items() if c >= m):
        cands = sorted(((co[(q, r)] / single[q], r) for (a, r) in co if a == q and co[(q, r)] >= m),
                       key=lambda x: (-x[0], x[1]))[:5]
        for rank, (conf, r) in enumerate(cands, start=1):
            expected[(q, rank)] = (r, round(conf, 12))
    got = {(r.query, r.rank): (r.suggestion, round(r.confidence, 12))
           for r in search.next_query_suggestions(spark, folder).collect()}
    assert got == expected
