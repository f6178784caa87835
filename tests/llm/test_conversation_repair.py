"""Repaired conversations against a plain search for the cheapest edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from basketmine.llm import conversation_repair, queries

SPACE = " \t\n\x0b\x0c\r"


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        said = (text or "").strip(SPACE)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _cheapest(rows, faults):
    """The cheapest edits, then the least letters: all ways are tried in that order."""
    heap, done = [(0, "", 0, "")], {}
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if done.setdefault((at, roles[-1:]), (cost, audit)) < (cost, audit):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        ways = [(3, "I", at, r) for r in "ua"]
        if at < len(rows):
            late = 3 if faults[at] == "truncated" else 0
            ways.append((4, "D", at + 1, ""))
            if faults[at] not in ("blank", "duplicate"):
                ways += [(late, "K", at + 1, (rows[at][1] or "?")[:1])] + [(3 + late, "R", at + 1, r) for r in "ua"]
        for more, edit, to, role in ways:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(heap, (cost + more, audit + edit, to, roles + role))


def _plain(rows):
    """The report on one conversation: rows of (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = _faults(rows)
    cost, audit, roles = _cheapest(rows, faults)
    left, lines, placed = iter(rows), [], iter(roles)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            letter = next(placed)
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[letter]}:{text}")
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("chunk", [3, 1 << 16])
def test_repairs_equal_a_plain_search(spark, monkeypatch, chunk):
    random.seed(chunk)
    pick = lambda: (random.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]),
                    random.choice(["One.", "Two?", "Three", "Four!", "Five", " \t", "", "Six. ", "Seven.\x0b", "é", "Nine.", "Ten"]))
    rows = []
    for conv in range(60):
        for turn in range(random.randint(1, 9) if conv else 120):
            role, text = pick()
            # Long conversations only stay interesting if their texts differ.
            text = text and text + (f" {turn}" + random.choice([".", ""]) if not conv else "")
            rows += [(conv, random.choice([turn, turn, turn + 1, None]), role, text)] * random.choice([1, 1, 1, 2])
    repair = conversation_repair.repair
    monkeypatch.setattr(conversation_repair, "repair", lambda turns: repair(turns, chunk=chunk))
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(7)
    lost = spark.createDataFrame([(99,)], "conv_id bigint")
    got = {r[0]: tuple(r[1:]) for r in queries.repair_conversations(df, df.select("conv_id").union(lost)).collect()}
    by_conv = defaultdict(list)
    for conv, *row in rows:
        by_conv[conv].append(tuple(row))
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got.keys() == by_conv.keys()
    for conv, mine in by_conv.items():
        assert got[conv] == _plain(mine), conv


def test_nulls_and_empty_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, edit string"
    rows = [(1, None, None, None, "x"), (1, 0, None, "Hi.", "x"), (None, 1, "user", "Well?", "x"), (2, 1, "user", "a" * 500_000 + ".", "x")]
    found = conversation_repair.repair(spark.createDataFrame(rows, schema)).collect()
    edits = {c: "".join(r.edit for r in sorted(found, key=lambda r: (r.at, r.place)) if r.conversation == c) for c in (None, 1, 2)}
    assert edits == {None: "KI", 1: "DD", 2: "KI"}
    assert conversation_repair.repair(spark.createDataFrame([], schema)).count() == 0
