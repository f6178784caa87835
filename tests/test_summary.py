"""The short summary of baskets against a greedy cover that takes one set after another."""

from __future__ import annotations

import random

from basketmine.operators.mining import mine
from basketmine.operators.summary import covering_sets
from basketmine.plans import merchandising, receipts

from table_access import data_dir, duck


def plain_cover(baskets: list[set], sets: list[tuple]) -> list[tuple]:
    """(pattern, used, saved) of every step; each step looks at every set and basket again."""
    rest, steps = [set(b) for b in baskets], []
    while True:
        options = []
        for s in sets:
            used = sum(set(s) <= r for r in rest)
            options.append((-((len(s) - 1) * used - len(s)), " ".join(sorted(map(str, s))), used, set(s)))
        loss, pattern, used, best = min(options, key=lambda o: o[:2], default=(0, "", 0, set()))
        if loss >= 0:
            return steps
        rest = [r - best if best <= r else r for r in rest]
        steps.append((pattern, used, -loss))


def test_rounds_take_the_sets_of_a_greedy_cover(spark):
    rng = random.Random(5)
    drawn = [[i for i in range(8, 15) if rng.random() < (0.6 if i % 4 else 0.25)] for _ in range(90)]
    baskets = spark.createDataFrame([(b,) for b in [*drawn, None, [], [8, None, 8]]], "items array<int>")
    sets = mine(baskets, min_count=12).itemsets
    expected = plain_cover([set(b) for b in drawn] + [{8}], [tuple(r["items"]) for r in sets.collect()])
    got = [tuple(r) for r in covering_sets(baskets, sets).collect()]
    assert sorted(got, key=lambda r: (-r[2], r[0])) == expected and len(expected) > 5
    assert covering_sets(baskets, sets.limit(0)).count() == covering_sets(baskets.limit(0), sets).count() == 0


def test_summary_of_receipts(spark):
    folder = data_dir("sf0.001")
    baskets = [set(i) for i, in duck(folder, """SELECT coalesce(list(DISTINCT item_id) FILTER (WHERE qty > 0 AND item_id IS NOT NULL), [])
                                                FROM receipt_items GROUP BY txn_id""")]
    patterns = receipts.mine_receipt_baskets(spark, folder).collect()
    steps = plain_cover(baskets, [tuple(map(int, r.pattern.split())) for r in patterns])
    length, expected = sum(map(len, baskets)), []
    for n, (pattern, used, saved) in enumerate(steps, 1):
        length -= saved
        expected.append((n, pattern, used, length))
    assert sorted(tuple(r) for r in merchandising.basket_summary_patterns(spark, folder).collect()) == expected
