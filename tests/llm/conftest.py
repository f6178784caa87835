"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Invented documents: plain, repeated, null, blank and very long ones, with columns that operators add."""
    words = ["red", "green", "blue", "stone", "river", "cloud", "paper", "seven"]
    text = lambda n, k: " ".join(words[(i * k + i // 7) % 8] for i in range(n))
    rows = [(i, text(20 + i, i % 5 + 1), "en" if i % 3 else None, f"s{i % 3}" if i % 7 else None, i) for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "en", "s1", 0), (62, " \t ", "en", "s1", 3), (63, text(60_000, 3), "en", "s2", 9),
             (None, "red green blue", "en", "s0", 1), (64, rows[5][1], "en", "s0", 1), rows[7], rows[7]]
    df = spark.createDataFrame(rows, DOCUMENTS)
    clashing = ("shard", "slot", "copies", "target", "secrets", "score", "lang_pred", "dropped_lines", "fp", "id", "key")
    return df.selectExpr("*", *(f"'old' as {c}" for c in clashing))
