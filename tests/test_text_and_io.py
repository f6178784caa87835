"""Tokenising, id parsing and the text sinks, on rows the tests build."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from basketmine.functions.names import normalize_list, normalize_text
from basketmine.functions.tokens import split_tokens, split_tokens_keep_empty
from basketmine.operators import baskets as B
from basketmine.operators import items as I
from basketmine.operators import projection as J
from basketmine.session import fresh_path
from basketmine.sources.text import read_pattern_lines, read_transactions, write_patterns

LINES = ["a b", " a b", "a  b", "a b  ", "", "  ", "a\tb c"]


def test_split_drops_empty_tokens_and_keeps_tabs(spark):
    df = spark.createDataFrame([(l,) for l in LINES], "value string")
    got = [r[0] for r in df.select(split_tokens("value")).collect()]
    assert got == [["a", "b"]] * 4 + [[], [], ["a\tb", "c"]]


def test_split_like_the_jvm_keeps_leading_and_inner_empties(spark):
    df = spark.createDataFrame([(l,) for l in LINES], "value string")
    got = [r[0] for r in df.select(split_tokens_keep_empty("value")).collect()]
    assert got == [["a", "b"], ["", "a", "b"], ["a", "", "b"], ["a", "b"], [""], [], ["a\tb", "c"]]


def test_item_ids_parse_ascii_digits_only(spark):
    # Made-up tokens covering each kind of bad id.
    tokens = ["007", "7", "12a7", "N/A", "1e5", "3.0", "+7", "７", "٧",
              "9223372036854775807", "9223372036854775808", "0000000000000000000001"]
    df = spark.createDataFrame([(tokens,)], "items array<string>")
    row = B.parse_item_ids(df).first()
    assert row["ids"] == [7, 7, 9223372036854775807, 1]
    assert row["n_dropped"] == 8
    assert df.select(B.bad_tokens("items")).first()[0] == [
        "12a7", "N/A", "1e5", "3.0", "+7", "７", "٧", "9223372036854775808"]


def test_strict_parsing_fails_the_job(spark):
    df = spark.createDataFrame([(["1", "x"],)], "items array<string>")
    with pytest.raises(PySparkException):
        B.parse_item_ids(df, strict=True).collect()


def test_dedupe_keeps_first_occurrence_order(spark):
    df = spark.createDataFrame([(1, ["b", None, "a", "b", "B"]), (2, None)], "tid long, items array<string>")
    got = {r.tid: (r["items"], r.n_removed) for r in B.dedupe_items(df).collect()}
    assert got == {1: (["b", "a", "B"], 2), 2: ([], 0)}


def test_normalisation_is_idempotent_and_ignores_variants():
    variants = ["Crème Fraîche", " CRÈME  FRAÎCHE ", "crème fraîche"]
    assert len({normalize_text(v) for v in variants}) == 1
    assert normalize_list(variants + [None, "  "]) == ["crème fraîche"]
    assert normalize_text("Straße") == "strasse"
    once = normalize_text(variants[1])
    assert normalize_text(once) == once


def test_ranks_groups_encoding_and_prefixes(spark):
    lines = ["f c a d g i m p", "a b c f l m o", "b f h j o", "b c k s p", "a f c e l p m n"]
    baskets = spark.createDataFrame([(i, l.split()) for i, l in enumerate(lines)], "tid long, items array<string>")
    ranks = I.rank_items(I.frequent_items(baskets, min_count=3))
    assert [(r.item, r.support, r.rank) for r in ranks.orderBy("rank").collect()] == [
        ("c", 4, 0), ("f", 4, 1), ("a", 3, 2), ("b", 3, 3), ("m", 3, 4), ("p", 3, 5)]
    groups = I.assign_groups(ranks, 3)
    assert sorted((r.item, r.group_id) for r in groups.collect()) == [
        ("a", 1), ("b", 1), ("c", 0), ("f", 0), ("m", 2), ("p", 2)]
    encoded = I.encode_baskets(baskets, ranks, keep=["tid"])
    assert {r.tid: " ".join(r["items"]) for r in encoded.collect()} == {
        0: "c f a m p", 1: "c f a b m", 2: "f b", 3: "c b p", 4: "c f a m p"}
    decoded = I.decode_baskets(encoded, ranks, keep=["tid"])
    assert {r.tid: r["items"] for r in decoded.collect()} == {r.tid: r["items"] for r in encoded.collect()}
    shards = J.project_groups(encoded, 2, keep=["tid"])
    assert sorted((r.group_id, r.tid, " ".join(r["items"])) for r in shards.collect()) == sorted([
        (0, 0, "c f"), (1, 0, "c f a"), (2, 0, "c f a m p"),
        (0, 1, "c f"), (1, 1, "c f a b"), (2, 1, "c f a b m"),
        (0, 2, "f"), (1, 2, "f b"),
        (0, 3, "c"), (1, 3, "c b"), (2, 3, "c b p"),
        (0, 4, "c f"), (1, 4, "c f a"), (2, 4, "c f a m p")])
    prefixes = {" ".join(r.prefix): r.support for r in J.prefix_counts(encoded).collect()}
    assert prefixes == {"c": 4, "c f": 3, "c f a": 3, "c f a m": 2, "c f a m p": 2, "c f a b": 1,
                        "c f a b m": 1, "c b": 1, "c b p": 1, "f": 1, "f b": 1}
    cond = {" ".join(r["items"]): r.weight for r in J.conditional_baskets(encoded, "p").collect()}
    assert cond == {"c f a m": 2, "c b": 1}


def test_pattern_files_round_trip_and_refuse_to_overwrite(spark):
    patterns = spark.createDataFrame([("a c", 3), ("b", 12)], "pattern string, support long")
    plain = fresh_path(spark, "plain")
    write_patterns(patterns, plain, style="plain")
    local = plain.removeprefix("file:")
    raw = b"".join(open(os.path.join(local, f), "rb").read() for f in sorted(os.listdir(local))
                   if f.startswith("part-"))
    assert sorted(raw.split(b"\r\n")[:-1]) == [b"a c 3", b"b 12"]
    assert sorted(r.line for r in read_pattern_lines(spark, plain, "plain").collect()) == ["a c 3", "b 12"]
    tup = fresh_path(spark, "tuple")
    write_patterns(patterns, tup, style="tuple")
    assert sorted(r.line for r in read_pattern_lines(spark, tup, "tuple").collect()) == ["(a c,3)", "(b,12)"]
    with pytest.raises(Exception):
        write_patterns(patterns, tup, style="tuple")


def test_reading_keeps_blank_lines_and_honours_partitions(spark, tmp_path):
    path = tmp_path / "tx.dat"
    path.write_text("a b\n\n  \nc\n")
    lines = read_transactions(spark, str(path), min_partitions=3)
    assert lines.rdd.getNumPartitions() >= 3
    assert sorted(r.value for r in lines.collect()) == ["", "  ", "a b", "c"]
