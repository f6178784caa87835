"""Compress vectors to short codes: one codebook per part of the vector, fitted by k-means on integers.

Most parts stay with their codebook entry from one round to the next, so
comparing each with every entry again is mostly wasted. Each part therefore
keeps what the last comparison showed (Drake and Hamerly's adaptive bounds):

* the ``listed`` entries closest to it after its own, nearest first, each with
  a lower bound on its distance that also holds for all entries after it;
* one outer bound for the entries that are not listed.

When entries move, bounds fall by as much. Only entries whose bound has fallen
to the part's distance from its own entry are compared again, in exact integer
arithmetic; all entries are, once the outer bound has fallen that far. So the
codes equal those of a plain comparison with every entry, ties included.

How many entries to list is set anew for each part after each round, from how
far down the lists the comparisons went.

A round reads the table of vectors and writes it with its new codes and
bounds; each task adds one row with its sums for the codebooks. No row is
shuffled but those sums, and copies of one vector are rows like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.session import discard, written

ADDED = ("code", "error")
#: Widening of float distances, far above their rounding error.
SLACK = 1e-6


def assign(x: np.ndarray, book: np.ndarray, code: np.ndarray | None, near: np.ndarray, bound: np.ndarray,
           moved: np.ndarray, listed: int) -> tuple[np.ndarray, ...]:
    """Give each row of ``x`` its nearest entry of ``book``; ties go to the lower index.

    ``code`` holds the last entries (null: none yet), ``near`` the listed ones,
    ``bound`` their lower bounds and, last, the outer bound, ``moved`` how far
    each entry has moved since. Returns code, squared distance, near, bound for
    ``listed`` entries, and how many listed entries each row compared
    (one more than are listed: all entries).
    """
    n, entries = len(x), len(book)
    squared = lambda rows, of: ((x[rows] - book[of]) ** 2).sum(axis=1)
    # Each bound also holds for the entries after its own.
    holding = lambda b: np.minimum.accumulate(b[:, ::-1], axis=1)[:, ::-1].copy()
    if code is None:
        depth = np.full(n, near.shape[1] + 1)
        code, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
        near, bound = np.zeros((n, listed), np.int64), np.zeros((n, listed + 1))
    else:
        # Listing fewer entries than before: the bound of the first one left out holds for all after it.
        near, bound = near[:, :listed].astype(np.int64), bound[:, :listed + 1].astype(np.float64)
        bound[:, :-1] -= moved[near]
        bound[:, -1] -= moved.max()
        bound = holding(bound)
        error = squared(slice(None), code)
        depth = (bound <= (np.sqrt(error) * (1 + SLACK))[:, None]).sum(axis=1)

        some = np.flatnonzero((depth > 0) & (depth <= listed))
        if len(some):
            last = np.iinfo(np.int64).max
            ids = np.column_stack([code[some], near[some]])
            keys = np.full(ids.shape, last)
            keys[:, 0] = error[some] * entries + code[some]
            for place in range(depth[some].max()):
                rows = np.flatnonzero(depth[some] > place)
                of = ids[rows, place + 1]
                keys[rows, place + 1] = squared(some[rows], of) * entries + of
            order = np.argsort(keys, axis=1, kind="stable")
            keys, ids = np.take_along_axis(keys, order, 1), np.take_along_axis(ids, order, 1)
            code[some], error[some], near[some] = ids[:, 0], keys[:, 0] // entries, ids[:, 1:]
            exact = keys[:, 1:] != last
            bound[some, :-1] = np.where(exact, np.sqrt(keys[:, 1:] // entries), bound[some, :-1])
            bound[some] = holding(bound[some])

    full = np.flatnonzero(depth > listed)
    if len(full):
        keys = np.column_stack([squared(full, j) * entries + j for j in range(entries)])
        keys.sort(axis=1)
        code[full], error[full] = keys[:, 0] % entries, keys[:, 0] // entries
        near[full] = keys[:, 1:listed + 1] % entries
        rest = np.sqrt(keys[:, 1:listed + 2] // entries)
        bound[full] = np.inf
        bound[full, :rest.shape[1]] = rest
    return code, error, near, bound, depth


def _round(books: np.ndarray, moved: np.ndarray, before: list[int] | None, listed: list[int]) -> Callable:
    """The function that assigns all parts in a task's batches, for ``mapInArrow``."""
    parts, entries, width = books.shape

    def unpack(column: pa.ChunkedArray, kind: str, rows: int) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)

    def pack(values: np.ndarray, kind: str) -> pa.Array:
        raw = np.ascontiguousarray(values, dtype=kind)
        return pa.array([row.tobytes() for row in raw], pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        depths = np.zeros((parts, entries + 1), np.int64)
        schema = None
        for batch in batches:
            schema, n = batch.schema, batch.num_rows
            if n == 0:
                continue
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, parts, width)
            old = None if before is None else unpack(batch["codes"], "u1", n).astype(np.int64)
            nears = None if before is None else unpack(batch["nears"], "u1", n)
            bounds = None if before is None else unpack(batch["bounds"], "<f4", n)
            out, at, total = [], 0, np.zeros(n, np.int64)
            for p in range(parts):
                was = 0 if before is None else before[p]
                near = np.zeros((n, listed[p])) if before is None else nears[:, at:at + was]
                bound = None if before is None else bounds[:, at + p:at + p + was + 1]
                code, error, near, bound, depth = assign(
                    x[:, p], books[p], None if old is None else old[:, p].copy(), near, bound, moved[p], listed[p])
                at += was
                total += error
                # Rounded down, a stored bound stays below the distance.
                out.append((code, near, np.nextafter(bound.astype("<f4"), np.float32(-np.inf))))
                depths[p] += np.bincount(depth, minlength=entries + 1)
                for entry in np.unique(code):
                    held = x[code == entry, p]
                    sums[p, entry, :width] += held.sum(axis=0)
                    sums[p, entry, width] += len(held)
            columns = {"codes": pack(np.column_stack([c for c, _, _ in out]), "u1"),
                       "nears": pack(np.column_stack([near for _, near, _ in out]), "u1"),
                       "bounds": pack(np.column_stack([b for _, _, b in out]), "<f4"), "error": pa.array(total)}
            yield pa.RecordBatch.from_arrays([columns.get(f.name, batch[f.name]) for f in schema], schema=schema)
        if schema is not None and sums[..., width].any():
            totals = [np.concatenate([sums.ravel(), depths.ravel()]).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(totals if f.name == "totals" else [None], f.type) for f in schema],
                                             schema=schema)

    return run


def _totals(state: DataFrame) -> np.ndarray:
    """The tasks' sums added up: as many numbers as the codebooks and depth counts hold, whatever the input."""
    rows = state.where("totals IS NOT NULL").select(F.posexplode("totals").alias("at", "value"))
    return np.array([r.total for r in rows.groupBy("at").agg(F.sum("value").alias("total")).orderBy("at").collect()], np.int64)


def _best_length(depths: np.ndarray, listed: int) -> int:
    """How many entries to list: each costs every row a little, each row that runs past them a whole comparison."""
    entries, rows = len(depths) - 1, int(depths.sum())
    cost = lambda length: length * rows + entries * int(depths[length + 1:].sum())
    return min(range(1, listed + 1), key=cost) if listed > 1 else listed


def encode(vectors: DataFrame, vector: str, order: list[str], parts: int = 8, entries: int = 16,
           rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with their ``code`` and squared ``error``, and the codebooks (part, entry, component).

    ``vector`` is an array of integers, cut into ``parts`` equal parts. A
    codebook starts as that part of the first ``entries`` rows by ``order``
    (then by the vector); ``rounds`` times all parts go to their nearest entry
    and entries become the rounded-down means of their parts. Entries that no
    part has stay as they are. ``code`` is an array of entry indexes.

    Null vectors, and those holding null, are left out. Repeated rows are coded
    one by one. Fewer rows than ``entries`` give smaller codebooks; an empty
    table gives an empty result and codebooks without entries. Other columns
    pass through; ``code`` and ``error`` are replaced. Vectors must have one
    length, a multiple of ``parts``, and components small enough for exact
    64-bit distances (over 10 million for vectors of 64 components), else the
    job fails with a message that says so.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    kept = vectors.where(F.forall(vector, lambda v: v.isNotNull()))
    rest = [c for c in vectors.columns if c not in ADDED]
    empty = lambda kind: F.lit(None).cast(kind)
    first = [tuple(r[0]) for r in kept.orderBy(*(F.col(c).asc_nulls_last() for c in order), vector).limit(entries).select(vector).collect()]
    if not first:
        return kept.select(*rest, empty("array<int>").alias("code"), empty("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    size, k = len(first[0]), len(first)
    if any(len(v) != size for v in first):
        raise ValueError(f"vectors must have {size} components like the first")
    if size == 0 or size % parts:
        raise ValueError(f"vectors of {size} components do not cut into {parts} equal parts")
    width = size // parts
    largest = int((2 ** 62 // (width * k)) ** 0.5) // 2
    fits = (F.size(vector) == size) & F.forall(vector, lambda v: F.abs(v) <= largest)
    checked = F.when(fits, F.col(vector).cast("array<bigint>")).otherwise(
        F.raise_error(F.lit(f"vectors must have {size} components of at most {largest}")).cast("array<bigint>"))
    state = kept.select(F.struct(*rest).alias("row"), checked.alias("x"), *(empty("binary").alias(c) for c in ("codes", "nears", "bounds")),
                        empty("bigint").alias("error"), empty("array<bigint>").alias("totals"))

    # The rows that hold sums have no vector.
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in state.schema])
    books = np.array(first, np.int64).reshape(k, parts, width).transpose(1, 0, 2).copy()
    moved, before, listed = np.zeros((parts, k)), None, [min(k - 1, max(1, k // 2))] * parts
    for turn in range(rounds + 1):
        done = written(state.mapInArrow(_round(books, moved, before, listed), schema), "vector-codes")
        if turn:
            discard(held)
        held = done
        state = done.where("totals IS NULL")
        if turn == rounds:
            break
        totals = _totals(done)
        cut = parts * k * (width + 1)
        sums, depths = totals[:cut].reshape(parts, k, width + 1), totals[cut:].reshape(parts, k + 1)
        count = sums[..., width:]
        means = np.where(count > 0, sums[..., :width] // np.maximum(count, 1), books)
        moved = np.sqrt(((means - books) ** 2).sum(axis=2)) * (1 + SLACK)
        before, books = listed, means
        if turn:
            listed = [_best_length(depths[p], before[p]) for p in range(parts)]
    codes = F.transform(F.sequence(F.lit(1), F.lit(parts)), lambda p: F.conv(F.hex(F.substring("codes", p, F.lit(1))), 16, 10).cast("int"))
    return state.select("row.*", codes.alias("code"), "error"), books
