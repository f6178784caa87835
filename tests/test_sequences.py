"""Customer sequences against a search through every possible sequence."""

from __future__ import annotations

from itertools import combinations, product

from basketmine.operators import sequences
from basketmine.operators.sequences import frequent_sequences
from basketmine.session import written


def test_sequences_match_every_possible_one(spark):
    visits = [("ann", 1, [1, 2]), ("ann", 2, [1, 3]), ("ann", 3, [2]), ("bob", 1, [1, 2, 3]), ("bob", 5, [3, 1]),
              ("cy", 1, [2]), ("cy", 2, [1, 2]), ("cy", 3, []), ("cy", 4, [3, 1, None]), ("di", 1, None), ("ed", 1, [1, 3])]
    found = frequent_sequences(spark.createDataFrame(visits, "customer string, at int, items array<int>"), 0.4).collect()

    histories: dict[str, list[set]] = {}
    for who, _, items in sorted(visits, key=lambda v: v[:2]):
        histories.setdefault(who, []).append({i for i in items or [] if i})
    sets = [set(c) for n in (1, 2, 3) for c in combinations((1, 2, 3), n)]
    holds = lambda history, steps: any(all(s <= v for s, v in zip(steps, chosen)) for chosen in combinations(history, len(steps)))
    expected = {}
    for steps in (s for n in (2, 3, 4) for s in product(sets, repeat=n)):
        support = sum(holds(h, steps) for h in histories.values())
        if support >= 2:
            expected[tuple(" ".join(map(str, sorted(s))) for s in steps)] = support
    assert len(found) == len(expected) and {tuple(r.steps): r.support for r in found} == expected


def test_no_visits_give_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], "customer string, at int, items array<int>"), 0.1).count() == 0


def test_customers_rows_carry_numbers_instead_of_whole_sequences(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(sequences, "written", lambda df, label: tables.setdefault(label, []).append(written(df, label)) or tables[label][-1])
    visits = [(who, at, [1]) for who in "ab" for at in ("2026-01-05", "2026-01-06", "2026-01-07")]
    found = frequent_sequences(spark.createDataFrame(visits, "customer string, at string, items array<int>"), 1.0).collect()
    assert {(tuple(r.steps), r.support) for r in found} == {(("1", "1"), 2), (("1", "1", "1"), 2)}
    assert {tuple(ends.dtypes) for ends in tables["ends"]} == {(("customer", "string"), ("sequence", "bigint"), ("end", "int"))}
