"""Language identification: multinomial naive Bayes over hashed character n-grams.

A model is a matrix of log-probabilities, one row per language and one column
per hash bucket. It is learned from a bounded sample of labelled rows and
broadcast; whole texts are then scored in batches of characters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the character n-grams (a power of two).
BUCKETS = 1 << 16
#: Labelled rows a model learns from, about; larger tables are sampled by key.
SAMPLE_ROWS = 20_000
#: Characters scored at once, which bounds memory however long a text is.
BATCH_CHARS = 1 << 20
#: Added to every count, so that unseen n-grams don't rule a language out.
SMOOTHING = 0.1
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(len(table)):
        if (c := chr(i)).isalpha():
            table[i] = ord(low) if len(low := c.lower()) == 1 else i
    return table


def to_letters(text: str) -> np.ndarray:
    return letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def gram_buckets(chars: np.ndarray) -> Iterator[np.ndarray]:
    """Hash bucket of the one-, two- and three-letter run that starts at each place but the last two.

    Everything that isn't a letter reads as 0; runs without any letter fall into bucket 0.
    """
    a, b, c = chars[:-2], chars[1:-1], chars[2:]
    gram = np.zeros(len(a), np.uint32)
    for part, factor in ((a, 0x9E3779B1), (b, 0x85EBCA77), (c, 0xC2B2AE3D)):
        gram = gram + part * np.uint32(factor)
        yield (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def pieces(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of letters: the row of each piece, where it starts, and all letters joined.

    Two zeros stand before each piece and at the end. Long texts are cut into
    pieces that overlap by the two letters a run may reach over.
    """
    rows, parts, held = [], [], 0
    pad = np.zeros(2, np.uint32)

    def batch():
        starts = np.cumsum([0, *(len(p) for p in parts[:-1])])
        return np.array(rows), starts, np.concatenate([*parts, pad])

    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), BATCH_CHARS):
            before = to_letters(text[max(0, at - 2):at]) if at else pad
            parts.append(np.concatenate([before, to_letters(text[at:at + BATCH_CHARS])]))
            rows.append(row)
            held += len(parts[-1])
            if held >= BATCH_CHARS:
                yield batch()
                rows, parts, held = [], [], 0
    if parts:
        yield batch()


@dataclass
class Model:
    """``log_probability`` has a row per language; bucket 0, runs without letters, says nothing."""
    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray

    def score(self, texts: pd.Series) -> pd.DataFrame:
        """Most probable language of each text and its probability."""
        total, has_letter = np.tile(self.prior, (len(texts), 1)), np.zeros(len(texts), bool)
        for rows, starts, chars in pieces(texts):
            has_letter[rows[np.maximum.reduceat(chars[:-2], starts) > 0]] = True
            for grams in gram_buckets(chars):
                for i, column in enumerate(self.log_probability):
                    np.add.at(total[:, i], rows, np.add.reduceat(column[grams], starts))
        best = total.argmax(axis=1)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        names = np.array([*self.languages, UNKNOWN], object)
        return pd.DataFrame({"lang_pred": names[np.where(has_letter, best, len(self.languages))],
                             "score": np.where(has_letter, 1 / odds.sum(axis=1), 0.0)})


def learn(df: DataFrame, *, text: str, label: str, key: str, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn a model from the rows of ``df`` that have a text and a label.

    Larger tables are thinned by a hash of ``key`` to about ``sample_rows``
    rows, spread over the labels so that rare ones keep all they have. Without
    any labelled row the model knows no language and finds ``und`` everywhere.
    """
    df = df.select(F.col(text).alias("text"), F.col(label).alias("label"), F.col(key).alias("key")).where(
        "text is not null and label is not null")
    rows = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    if not rows:
        return Model([], np.zeros(1), np.zeros((1, BUCKETS)))
    each = sample_rows / len(rows)
    share = F.coalesce(*(F.when(F.col("label") == name, F.lit(each / n)) for name, n in rows.items() if n > each), F.lit(1.0))
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "key"), 11) / F.lit(float(1 << 53))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, part in batch.groupby("label"):
                counts = seen.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, _, chars in pieces(part["text"]):
                    for grams in gram_buckets(chars):
                        counts += np.bincount(grams, minlength=BUCKETS)
        for name, counts in seen.items():
            full = np.flatnonzero(counts)
            yield pd.DataFrame({"label": name, "bucket": full, "n": counts[full]})

    found = (df.where(place < share).mapInPandas(count, "label string, bucket int, n bigint")
             .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(rows)
    counts = np.zeros((len(languages), BUCKETS))
    at = {name: i for i, name in enumerate(languages)}
    counts[[at[x] for x in found["label"].to_pylist()], found["bucket"].to_numpy()] = found["n"].to_numpy()
    counts[:, 0] = 0
    smooth = counts + SMOOTHING
    log_probability = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    log_probability[:, 0] = 0
    weight = np.array([rows[x] for x in languages], float)
    return Model(languages, np.log(weight / weight.sum()), log_probability)


def identify(df: DataFrame, model: Model, text: str) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole text alone.

    A null text, or one without a letter, is ``und`` with score 0. Existing
    columns of the two names are replaced; other columns and repeated rows stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.score(texts)

    df = df.drop("lang_pred", "score")
    found: Column = guess(F.col(text)).alias("_found")
    return df.select("*", found).select(*df.columns, "_found.lang_pred", "_found.score")
