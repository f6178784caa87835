"""Jobs over the corpus tables: each takes ``(spark, folder)`` and returns the whole result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm import (conversation_repair, decontamination, language, line_templates, mixing, ring, secret_scan, simhash,
                            url_reputation, vector_codes, vector_search, wrappers)
from basketmine.sources.tables import read_table

#: A word is a run of other characters than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Put all documents into ``shards`` shards whose row counts differ by one at most."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).alias("text_crc32"))
    placed = ring.shard_rows(docs, "doc_id", shards, tie_break=("size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix documents to 150% of their words: sources weigh 5, 2, 1 in turn and repeat twice at most."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mixing.mix_sources(docs, source="source", key="doc_id", size="size", weights=[5, 2, 1], budget=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints of three-word shingles link at three bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), key="doc_id", text="text",
                                    shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document by a model that a quarter of the documents is held out from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    model = language.learn(docs.where(~held_out), text="text", label="lang", key="doc_id")
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model, "text")
    return found.select("doc_id", "held_out", "lang_pred", "score")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def scan_documents_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of each kind in every document and list where they are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = secret_scan.RULES + secret_scan.KEY_RULES
    base = range(len(secret_scan.RULES))
    found = secret_scan.find_secrets(docs, key="doc_id", text="text", rules=rules).select("doc_id", "secrets")
    count = lambda i: F.size(F.filter("secrets", lambda s: s["rule"] == i)).cast("bigint").alias(f"n_{rules[i].kind}")
    names = F.array(*(F.lit(r.kind) for r in rules))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rule"]], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, base), F.sha2(listed(F.filter("secrets", lambda s: s["rule"] < len(base))), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one, by integer inner product."""
    # Rounding would turn a non-finite component into a number, so those rows go first.
    raw = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(raw).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    found = vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, key="vec_id", vector="vector", k=20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = wrappers.extract_main_text(read_table(spark, folder, "pages"), url="url", page="html")
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def drop_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, key="doc_id", text="text")


#: Addresses decided without looking at the host's reputation.
URL_RULES = {"net/": url_reputation.BLOCK, "example.net/en/": url_reputation.ALLOW,
             "example.com/de/": url_reputation.BLOCK, "org/fr/": url_reputation.ALLOW}


def judge_pages(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Allow or block every page's address by :data:`URL_RULES`, else by how the host's labelled pages turned out."""
    judged = url_reputation.judge_urls(pages.select("page_id", "url"), outcomes, rules=URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "good_share", "highest_share")


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code every embedding in eight hex pairs, with its squared error and that of all rows of its label."""
    # Rounding would turn a non-finite component into a number, so those rows go first.
    raw = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(raw).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096)).alias("vector"))
    coded, books = vector_codes.encode(vectors, "vector", order=["vec_id"], parts=8, entries=16, rounds=6)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _repair_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up each conversation from its turns in order, holding one batch of them at a time."""
    now, report, done = None, None, []

    def finish() -> None:
        gaps = report["last_turn"] - report["first_turn"] + 1 - report["turns"] if report["turns"] else 0
        found = [report[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
        done.append((now, gaps, *found, "".join(report["audit"]), report["sha"].hexdigest()))

    for batch in batches:
        for r in batch.itertuples(index=False):
            if report is None or r.conversation != now:
                if report is not None:
                    finish()
                now = r.conversation
                report = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns", "first_turn", "last_turn"), 0)
                report |= {"audit": [], "sha": hashlib.sha256(), "role": None, "joint": b""}
            report["audit"].append(r.edit)
            report["cost"] += r.cost
            if r.edit != conversation_repair.INSERT:
                if r.fault:
                    report[r.fault] += 1
                report["illegal"] += report["role"] is not None and report["role"] + r.old_role[:1] not in ("su", "ua", "au")
                report["role"] = r.old_role[:1]
                if r.turn is not None and (not report["turns"] or int(r.turn) != report["last_turn"]):
                    report["last_turn"] = int(r.turn)
                    report["first_turn"] = report["first_turn"] if report["turns"] else int(r.turn)
                    report["turns"] += 1
            if r.edit != conversation_repair.DELETE:
                report["sha"].update(report["joint"] + f"{r.role}:{r.text}".encode())
                report["joint"] = b"\n"
        yield pd.DataFrame(done, columns=REPAIR_COLUMNS)
        done.clear()
    if report is not None:
        finish()
        yield pd.DataFrame(done, columns=REPAIR_COLUMNS)


REPAIR_COLUMNS = ["found_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of the ``conversations``, the cheapest edits that mend it, and the SHA-256 of the result.

    A digest depends on everything before it, so the turns of one conversation
    pass through one task in order; it holds one batch at a time.
    """
    # As text, numbers stay exact beside nulls.
    repaired = conversation_repair.repair(turns).withColumns({c: F.col(c).cast("string") for c in ("conversation", "turn")})
    ordered = repaired.repartition("conversation").sortWithinPartitions("conversation", "at", "place")
    found = ordered.mapInPandas(_repair_digests, "found_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                                 "illegal bigint, cost bigint, audit string, repaired_sha256 string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in REPAIR_COLUMNS[1:7]]
    return conversations.select("conv_id").distinct().join(found, F.col("conv_id").cast("string").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
