"""Frequent-itemset mining as rounds of Spark DataFrame operations.

The miner answers: which sets of items occur together in at least ``m``
transactions, and in exactly how many? It works on a table of baskets (one
row per transaction, an array of items) and optionally mines each value of a
key column separately, each key with its own minimum count.

How a run proceeds
------------------
1. **Counts.** One aggregation over the exploded baskets gives every item's
   support per key; a null marker appended to every basket counts the
   transactions in the same pass (``N``, empty baskets included).
2. **Frequent items and codes.** Items reaching the key's minimum count get a
   numeric code ordered by rising support, so itemsets grow from rare items
   towards common ones, which keeps the number of candidates low.
3. **Encoding.** Each basket keeps only its frequent items, as a sorted array
   of their ``bigint`` codes: baskets are exploded, hash-joined to the
   frequent items and regrouped, and the encoded table is written once. The
   frequent-item count is bounded by ``sum(|basket|) / m``; the join
   broadcasts that side only when its counted size allows. Codes turn back
   into items the same way once, at the end.
4. **Rounds.** A round turns each row ``(itemset, tail)``, where the tail
   holds the basket's frequent items after the itemset's last one, into one
   candidate per tail element. Candidates are counted with a partial (map-side)
   aggregation, so a hot itemset never gathers its rows in one task. Rows whose
   itemset is frequent survive through a semi-join; the frequent side is
   broadcast only when its counted size allows it. Every round is written as a
   table, which cuts the lineage and lets a stopped run resume. Equal rows are
   merged into one that carries their number ``n``: with few frequent items
   most baskets look alike, so later rounds grow with the different tails.

Identical itemsets come from one prefix only (items are added in code order),
so the sum of ``n`` over the candidate rows is the exact support.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from basketmine.functions.patterns import min_count_col, min_count_value
from basketmine.session import fresh_path

#: Added to the codes of items that no itemset may start with; other codes stay below it.
NO_START = 1 << 61


class TableStore:
    """Cuts lineage by writing DataFrames as Parquet tables under one folder.

    With ``resumable=True`` every finished table is recorded in an append-only
    log inside the folder, so a later run with the same folder can pick up
    the finished rounds instead of recomputing them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, resumable: bool = False):
        self.spark = spark
        self.folder = (folder or fresh_path(spark, "basketmine-work")).rstrip("/")
        self.resumable = resumable
        self._done: dict[str, str] | None = None

    def _log_path(self) -> str:
        return f"{self.folder}/_log"

    def finished(self) -> dict[str, str]:
        """Names of the tables recorded as finished, mapped to their folders."""
        if not self.resumable:
            return {}
        if self._done is None:
            try:
                log = self.spark.read.schema("name string, path string, meta string").parquet(
                    self._log_path()
                )
                self._done = {r["name"]: r["path"] for r in log.collect()}
            except AnalysisException:
                self._done = {}
        return self._done

    def meta(self, name: str) -> dict:
        if not self.resumable:
            return {}
        try:
            log = self.spark.read.schema("name string, path string, meta string").parquet(
                self._log_path()
            )
            rows = log.where(F.col("name") == name).collect()
        except AnalysisException:
            return {}
        return json.loads(rows[0]["meta"]) if rows and rows[0]["meta"] else {}

    def load(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.finished().get(name)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def persist(self, df: DataFrame, name: str, meta: dict | None = None) -> DataFrame:
        """Write ``df`` once and return a DataFrame reading the written table."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        if self.resumable:
            entry = self.spark.createDataFrame(
                [(name, path, json.dumps(meta or {}))], "name string, path string, meta string"
            )
            entry.coalesce(1).write.mode("append").parquet(self._log_path())
            self.finished()[name] = path
        return self.spark.read.schema(df.schema).parquet(path)


@dataclass
class MiningResult:
    """Frequent itemsets plus the per-key thresholds and frequent items behind them."""

    itemsets: DataFrame
    thresholds: DataFrame
    items: DataFrame


def _validate(min_support, min_count, min_length, max_length):
    if (min_support is None) == (min_count is None):
        raise ValueError("give exactly one of min_support or min_count")
    if min_support is not None and min_support < 0:
        raise ValueError("min_support must not be negative")
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    if max_length is not None and max_length < min_length:
        raise ValueError("max_length must be at least min_length")


def _extend(rows: DataFrame, keyed: bool) -> DataFrame:
    """One candidate per tail element: the itemset plus that element, and the rest of the tail."""
    kc = ["_k"] if keyed else []
    exploded = rows.select(*kc, "n", "codes", "tail", F.posexplode("tail").alias("p", "x"))
    return exploded.select(
        *kc,
        "n",
        F.concat("codes", F.array("x")).alias("codes"),
        F.slice("tail", F.col("p") + 2, F.size("tail") - F.col("p") - 1).alias("tail"),
    )


def mine(
    baskets: DataFrame,
    items: str = "items",
    keys: list[str] | tuple[str, ...] = (),
    *,
    min_support: float | None = None,
    min_count: int | None = None,
    count_floor: int = 1,
    min_length: int = 2,
    max_length: int | None = None,
    starts: DataFrame | None = None,
    apart: DataFrame | None = None,
    store: TableStore | None = None,
) -> MiningResult:
    """Mine every frequent itemset of ``baskets[items]``, per value of ``keys``.

    ``min_support`` is a fraction of each key's transactions (rounded down,
    at least ``count_floor``); ``min_count`` is an absolute count. A null list
    is an empty basket and still counts; null elements and repeats inside a
    basket are ignored. The result has the key columns, ``items`` (the set,
    in the miner's order of rising item support), ``support`` and ``length``.

    ``starts``, a table of the key columns and ``item`` without repeats, limits
    the sets of two or more items to those that hold one of its items; these
    then stand first in ``items``.

    ``apart``, a table of ``item`` and ``other``, names items that no set may
    hold together, such as a product and its own category. Sets with both are
    never built, so they cost nothing.
    """
    _validate(min_support, min_count, min_length, max_length)
    spark = baskets.sparkSession
    keys = list(keys)
    keyed = bool(keys)
    kc = ["_k"] if keyed else []
    store = store or TableStore(spark)
    item_type = baskets.schema[items].dataType.elementType
    empty_items = F.array().cast(T.ArrayType(item_type))

    # Written with its ids: a basket keeps its id even if an executor is lost and its rows are read again.
    clean = store.load("baskets") or store.persist(baskets.select(
        *([F.struct(*keys).alias("_k")] if keyed else []),
        F.array_distinct(F.array_compact(F.coalesce(F.col(items), empty_items))).alias("_items"),
        F.monotonically_increasing_id().alias("_bid"),
    ), "baskets")

    # Item supports and, through the null marker, the transaction count per key.
    counts = store.load("counts")
    if counts is None:
        marked = clean.select(
            *kc,
            F.explode(F.concat("_items", F.array(F.lit(None).cast(item_type)))).alias("item"),
        )
        counts = marked.groupBy(*kc, "item").agg(F.count(F.lit(1)).alias("support"))
        counts = store.persist(counts, "counts")

    n_rows = counts.where(F.col("item").isNull()).select(
        *kc, F.col("support").alias("n_transactions")
    )
    if min_count is not None:
        thr_col = F.lit(int(min_count)).cast("bigint")
    else:
        thr_col = min_count_col(F.col("n_transactions"), min_support, count_floor)
    thresholds = n_rows.withColumn("min_count", thr_col)

    if keyed:
        thr_side = thresholds.select("_k", "min_count")

        def keep_frequent(df: DataFrame) -> DataFrame:
            return (
                df.join(thr_side, "_k")
                .where(F.col("support") >= F.col("min_count"))
                .drop("min_count")
            )

    else:
        first = thresholds.collect()
        n_total = first[0]["n_transactions"] if first else 0
        m = (
            int(min_count)
            if min_count is not None
            else min_count_value(n_total, min_support, count_floor)
        )
        thresholds = spark.createDataFrame(
            [(int(n_total), int(m))], "n_transactions bigint, min_count bigint"
        )

        def keep_frequent(df: DataFrame) -> DataFrame:
            return df.where(F.col("support") >= F.lit(m))

    # Codes follow rising support within a key; the range-partitioned sort keeps it distributed.
    coded = store.load("items")
    if coded is None:
        coded = keep_frequent(counts.where(F.col("item").isNotNull())).orderBy(
            *kc, "support", "item").withColumn("code", F.monotonically_increasing_id())
        if starts is not None:
            first = starts.select(*([F.struct(*keys).alias("_k")] if keyed else []), "item", F.lit(0).alias("_late"))
            late = F.coalesce("_late", F.lit(NO_START))
            coded = coded.join(first, [*kc, "item"], "left").withColumn("code", F.col("code") + late).drop("_late")
        coded = store.persist(coded, "items")
    n_frequent = coded.count()
    barred = None
    if apart is not None:
        barred = store.load("barred") or store.persist(_barred(apart, coded, kc), "barred")

    results: list[DataFrame] = []
    if min_length <= 1:
        results.append(
            coded.select(*kc, F.array("item").alias("items"), "support",
                         F.lit(1).alias("length"))
        )
    if (max_length is None or max_length >= 2) and n_frequent > 0:
        rounds = _rounds(clean, coded, keyed, keep_frequent, max_length, store, barred)
        if rounds:
            longer = rounds[0]
            for r in rounds[1:]:
                longer = longer.unionByName(r)
            results.append(_decode(longer, coded, keyed))

    if results:
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
    else:
        out = spark.createDataFrame(
            [],
            T.StructType(
                ([T.StructField("_k", clean.schema["_k"].dataType)] if keyed else [])
                + [
                    T.StructField("items", T.ArrayType(item_type)),
                    T.StructField("support", T.LongType()),
                    T.StructField("length", T.IntegerType()),
                ]
            ),
        )
    out = out.where(F.col("length") >= min_length)

    def expose(df: DataFrame) -> DataFrame:
        if not keyed:
            return df
        rest = [c for c in df.columns if c != "_k"]
        return df.select(*[F.col("_k")[k].alias(k) for k in keys], *rest)

    itemsets = out.select(*kc, "items", "support", F.col("length").cast("int"))
    return MiningResult(
        itemsets=expose(itemsets),
        thresholds=expose(thresholds),
        items=expose(coded.select(*kc, "item", "support", "code")),
    )


def _encode(clean, coded, keyed, store):
    """Baskets as sorted arrays of the codes of their frequent items (two or more), equal ones counted in ``n``."""
    kc = ["_k"] if keyed else []
    side = coded.select(*kc, "item", "code")
    exploded = clean.select(
        *kc, "_bid", F.explode("_items").alias("item")
    )
    encoded = (
        exploded.join(side, [*kc, "item"])
        .groupBy(*kc, "_bid")
        .agg(F.array_sort(F.collect_list("code")).alias("_e"))
        .where(F.size("_e") >= 2)
        .groupBy(*kc, "_e")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return store.persist(encoded, "merged_baskets")


def _decode(found: DataFrame, coded: DataFrame, keyed: bool) -> DataFrame:
    """Replace each itemset's codes by its items, keeping the code order."""
    kc = ["_k"] if keyed else []
    side = coded.select(F.col("code").alias("x"), "item")
    exploded = found.select(*kc, "codes", "support", "length",
                            F.posexplode("codes").alias("p", "x"))
    return (
        exploded.join(side, "x")
        .groupBy(*kc, "codes", "support", "length")
        .agg(F.array_sort(F.collect_list(F.struct("p", "item"))).alias("_pi"))
        .select(*kc, F.transform("_pi", lambda e: e["item"]).alias("items"), "support", "length")
    )


def _barred(apart: DataFrame, coded: DataFrame, kc: list[str]) -> DataFrame:
    """For each code ``x``, the higher codes that may not join it in a set."""
    pairs = apart.select("item", "other").union(apart.select("other", "item"))
    one = coded.select(*kc, "item", F.col("code").alias("x"))
    two = coded.select(*kc, F.col("item").alias("other"), F.col("code").alias("y"))
    return pairs.join(one, "item").join(two, [*kc, "other"]).where("y > x").groupBy("x").agg(F.collect_set("y").alias("barred"))


def _without_barred(rows: DataFrame, barred: DataFrame | None) -> DataFrame:
    """Take the items that may not join the newest item of each row's set out of its tail."""
    if barred is None:
        return rows
    tail = F.when(F.col("barred").isNull(), F.col("tail")).otherwise(F.array_except("tail", "barred"))
    return rows.join(barred, F.element_at("codes", -1) == F.col("x"), "left").withColumn("tail", tail).drop("x", "barred")


def _rounds(clean, coded, keyed, keep_frequent, max_length, store, barred=None):
    """Run the counting rounds; returns the frequent code sets of length 2 and up."""
    kc = ["_k"] if keyed else []

    def level1() -> DataFrame:
        encoded = store.load("merged_baskets") or _encode(clean, coded, keyed, store)
        singles = encoded.select(*kc, "n", "_e", F.posexplode("_e").alias("p", "x")).where(
            F.col("x") < NO_START).select(
            *kc,
            "n",
            F.array("x").alias("codes"),
            F.slice("_e", F.col("p") + 2, F.size("_e") - F.col("p") - 1).alias("tail"),
        )
        return _without_barred(singles, barred).where(F.size("tail") > 0)

    def extend(rows: DataFrame) -> DataFrame:
        return _without_barred(_extend(rows, keyed), barred)

    def survivors(cand: DataFrame, freq: DataFrame, length: int) -> DataFrame:
        side = freq.select(*kc, "codes")
        kept = cand.where(F.size("tail") > 0).join(side, [*kc, "codes"], "left_semi")
        return store.persist(kept.groupBy(*kc, "codes", "tail").agg(F.sum("n").alias("n")), f"merged_rows_{length}")

    def more_possible(n_freq: int, length: int) -> bool:
        # A frequent set one item longer needs length + 1 frequent subsets of this length.
        return n_freq >= length + 1 and (max_length is None or length < max_length)

    results = []
    length = 1
    rows = None
    # Resume after the last finished round when the store holds one.
    while store.load(f"frequent_{length + 1}") is not None:
        freq = store.load(f"frequent_{length + 1}")
        length += 1
        n_freq = freq.count()
        if n_freq == 0:
            return results
        results.append(freq)
        nxt = store.load(f"merged_rows_{length}")
        if nxt is None:
            if not more_possible(n_freq, length):
                return results
            # The earlier run stopped before writing this round's rows: rebuild them.
            nxt = survivors(extend(rows if rows is not None else level1()), freq, length)
        rows = nxt
    if rows is None:
        rows = level1()

    while max_length is None or length < max_length:
        cand = extend(rows)
        counted = cand.groupBy(*kc, "codes").agg(F.sum("n").alias("support"))
        freq = store.persist(
            keep_frequent(counted).select(*kc, "codes", "support",
                                          F.lit(length + 1).alias("length")),
            f"frequent_{length + 1}",
        )
        n_freq = freq.count()
        length += 1
        if n_freq == 0:
            break
        results.append(freq)
        if not more_possible(n_freq, length):
            break
        # An empty set of surviving rows ends the next round at its count.
        rows = survivors(cand, freq, length)
    return results


def frequent_itemsets(baskets: DataFrame, items: str = "items", keys=(), **kwargs) -> DataFrame:
    """Every frequent itemset with its exact support; see :func:`mine` for the arguments."""
    return mine(baskets, items, keys, **kwargs).itemsets
