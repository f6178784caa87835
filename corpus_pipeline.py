"""The corpus pipeline: from raw documents to shards of training data.

Stages run in order. Each takes ``(spark, docs, folder)`` and returns a
DataFrame, which ``run`` writes to shared storage and rereads for the next one,
so a stop costs one stage at most. All stages but the last return the columns
of ``documents``.

Rows with a null or repeated doc_id are documents like any other. Null and
blank texts have no language and go in the first stage. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm import decontamination, language, mixing, ring, simhash
from basketmine.llm.queries import word_count
from basketmine.session import written
from basketmine.sources.tables import read_table

SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a known language; every row with a recognised language stays."""
    model = language.learn(docs, text="text", label="lang", key="doc_id")
    found = language.identify(docs, model, "text")
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own in every row, since doc_id may be null or repeated.

    The numbers are written with the rows, or a row read again after a lost executor could get another one.
    """
    return written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest doc_id, null last, and one of several rows with that doc_id."""
    rows = with_row(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(order.alias("_order"), "text"), key="_order", text="text", shingle_words=3, max_bits=3)
    copies = groups.where("_order._row <> component_id._row").select("_order._row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = with_row(docs)
    leaks = decontamination.find_leaks(rows, read_table(spark, folder, "benchmark"), key="_row")
    return rows.join(written(leaks.select("_row").distinct(), "leaks"), "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources weighing 5, 2, 1 in turn share 150% of all words."""
    mixed = mixing.mix_sources(docs.withColumn("_size", word_count("text")), source="source", key="doc_id",
                               size="_size", weights=[5, 2, 1], budget=1.5)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its shard and its place inside the shard; shard sizes differ by one row at most."""
    return ring.shard_rows(docs, "doc_id", SHARDS, tie_break=("source", "n_chars"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "corpus-stage")
    return STAGES[-1][1](spark, docs, folder)
