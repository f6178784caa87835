"""Mixing sources to target weights by capped water-filling.

Targets are shares of a word budget. No source is repeated more than
``max_epochs`` times: what a capped source can't take is shared among the
others by weight until no target is above its cap. Documents are then repeated
whole times, and a seeded part of them once more, so that each source's words
meet its target.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.session import written

#: Documents fall into this many seeded buckets, which are taken whole.
BUCKETS = 4096


def water_fill(sizes: list[int], weights: list[float], total: float, max_epochs: float) -> list[float]:
    """Target of each source: proportional to weight, at most ``max_epochs`` times its size."""
    targets, open_sources, left = [0.0] * len(sizes), list(range(len(sizes))), total
    while open_sources:
        level = left / sum(weights[i] for i in open_sources)
        capped = [i for i in open_sources if weights[i] * level > max_epochs * sizes[i]]
        if not capped:
            for i in open_sources:
                targets[i] = weights[i] * level
            break
        for i in capped:
            targets[i] = float(max_epochs * sizes[i])
        open_sources = [i for i in open_sources if i not in set(capped)]
        left = max(0.0, total - sum(targets))
    return targets


def by_code_point(source: str | None) -> tuple[bool, str]:
    """Sort key: sources by code point, null last."""
    return source is None, source or ""


def fill_gap(words: list[int], gap: float) -> str:
    """Which heaps to take so that their words sum to nearly ``gap``: one character, 0 or 1, for each.

    Heaps are taken in order whenever they fit; one more may then overshoot if
    that ends nearer.
    """
    taken = [False] * len(words)
    for i, n in enumerate(words):
        if 0 < n <= gap:
            taken[i], gap = True, gap - n
    last = min((i for i, n in enumerate(words) if n and not taken[i]), key=lambda i: words[i], default=None)
    if last is not None and words[last] - gap < gap:
        taken[last] = True
    return "".join("01"[t] for t in taken)


def mix_sources(df: DataFrame, *, source: str, key: str, size: str, weights: list[float],
                budget: float, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix repeats the row).

    ``weights`` repeat over the sources in code-point order, null last.
    ``budget`` is the mix's size as a share of all sizes. The summary of one
    row per source passes through the driver; rows don't.

    Copies depend on ``key``, ``seed`` and the table alone, so reruns agree.
    Null sources form one source, null sizes count as 0, rows with equal keys
    get equal copies, and a source without words has target 0 and no copies
    beyond those of an empty share. Existing columns with the three names are
    replaced.
    """
    df = df.drop("source_size", "target", "copies")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BUCKETS)).cast("int")
    heaps = (df.groupBy(F.col(source).alias("_source"), bucket.alias("_bucket"))
             .agg(F.sum(F.coalesce(F.col(size), F.lit(0))).cast("bigint").alias("_words")))
    heaps = written(heaps, "mix-heaps")
    totals = heaps.groupBy("_source").agg(F.sum("_words").alias("size")).collect()
    totals = sorted(((r["_source"], r["size"]) for r in totals), key=lambda r: by_code_point(r[0]))
    sizes = [n for _, n in totals]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                         budget * sum(sizes), max_epochs)
    plan = []
    for (name, n), target in zip(totals, targets):
        whole = min(int(target // n), int(max_epochs)) if n else 0
        plan.append({"_of": name, "source_size": n, "target": target, "_whole": whole, "_more": target - whole * n})
    goals = df.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(plan)),
        "array<struct<_of:string,source_size:bigint,target:double,_whole:int,_more:double>>")))

    def once_more(heap: pd.DataFrame) -> pd.DataFrame:
        words = np.zeros(BUCKETS, np.int64)
        words[heap["_bucket"]] = heap["_words"]
        first = heap.iloc[:1]
        return first[["_of", "source_size", "target", "_whole"]].assign(_bits=fill_gap(words.tolist(), first["_more"].iloc[0]))

    # One row per source from here on, like the summary above: small enough to broadcast.
    goals = (heaps.join(F.broadcast(goals), F.col("_source").eqNullSafe(F.col("_of"))).groupBy("_source")
             .applyInPandas(once_more, "_of string, source_size bigint, target double, _whole int, _bits string"))
    return (df.join(F.broadcast(goals), F.col(source).eqNullSafe(F.col("_of")))
            .withColumn("copies", F.col("_whole") + F.substr("_bits", bucket + 1, F.lit(1)).cast("int"))
            .select(*df.columns, "source_size", "target", "copies"))
