"""Jobs over raw transaction text lines (the ``txn_lines`` table).

Every row of ``txn_lines`` is one transaction, blank and repeated rows
included. Its items are the ``value`` split at each single space with empty
tokens dropped; tokens compare as exact strings (``01`` and ``1`` differ) and
a token repeated inside a line counts once. The main job mines every set of
two or more items held by at least ``max(1, floor(N * fraction))`` lines.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.functions.patterns import min_count_value, pattern_string
from basketmine.functions.tokens import is_item_id, split_tokens, split_tokens_keep_empty, to_item_id
from basketmine.operators import baskets as B
from basketmine.operators import items as I
from basketmine.operators import patterns as P
from basketmine.operators import projection as J
from basketmine.operators.mining import TableStore, mine
from basketmine.session import fresh_path
from basketmine.sources.tables import read_table
from basketmine.sources.text import read_pattern_lines, read_transactions, write_patterns


FRACTION = 0.01
NUM_GROUPS = 16


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_lines")


def line_baskets(lines: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One basket per line: its tokens (empty ones dropped), repeats still present."""
    return lines.select(*keep, split_tokens("value").alias("items"))


# --- tokens and ids ---------------------------------------------------------


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's tokens in order, empty tokens dropped, nothing trimmed."""
    return lines_table(spark, folder).select(
        "file_name", "line_no", split_tokens("value").alias("items")
    )


def tokenize_lines_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's tokens as the JVM's regular-expression split gives them."""
    return lines_table(spark, folder).select(
        "file_name", "line_no", split_tokens_keep_empty("value").alias("items")
    )


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with its 0-based position among the line's tokens."""
    return B.explode_items(
        line_baskets(lines_table(spark, folder), ["file_name", "line_no"]),
        keep=["file_name", "line_no"],
    ).select("file_name", "line_no", F.col("pos").cast("int"), "item")


def parse_item_ids(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Each line's tokens as 64-bit ids; bad tokens dropped and counted (or fatal if strict)."""
    parsed = B.parse_item_ids(
        line_baskets(lines_table(spark, folder), ["file_name", "line_no"]), strict=strict
    )
    return parsed.select("file_name", "line_no", "ids", "n_dropped")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines holding a token that is not a 64-bit id, with those tokens in line order."""
    return (
        lines.select("file_name", "line_no", "value", B.bad_tokens(split_tokens("value")).alias("bad_tokens"))
        .where(F.size("bad_tokens") > 0)
    )


def quarantine_bad_lines(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write every line with a bad token to a quarantine table and return that table."""
    path = out_path or fresh_path(spark, "quarantine")
    bad_lines(lines_table(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- item tables ---------------------------------------------------------------


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines holding each token at least once."""
    return I.item_counts(line_baskets(lines_table(spark, folder)))


def item_occurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of every token, repeats inside a line included, next to its support."""
    return I.item_counts(line_baskets(lines_table(spark, folder)), occurrences=True).select(
        "item", "occurrences", "support"
    )


def frequent_items(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    return I.frequent_items(line_baskets(lines_table(spark, folder)), min_support=fraction)


def ranked_items(spark: SparkSession, folder: str, fraction: float = FRACTION,
                 store: TableStore | None = None) -> DataFrame:
    """Frequent tokens ranked from 0 by falling support (ties by token), written once."""
    store = store or TableStore(spark)
    return store.persist(I.rank_items(frequent_items(spark, folder, fraction)), "ranks")


def rank_items(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    return ranked_items(spark, folder, fraction)


def assign_item_groups(spark: SparkSession, folder: str, fraction: float = FRACTION,
                       num_groups: int = NUM_GROUPS) -> DataFrame:
    """Ranked frequent tokens cut into contiguous groups of equal width."""
    groups = I.assign_groups(ranked_items(spark, folder, fraction), num_groups)
    return groups.select("item", "rank", "group_id", "width")


def encoded_lines(spark: SparkSession, folder: str, fraction: float = FRACTION,
                  store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """``(encoded lines, ranks)``: every line's frequent tokens in rank order."""
    store = store or TableStore(spark)
    ranks = ranked_items(spark, folder, fraction, store)
    encoded = I.encode_baskets(
        line_baskets(lines_table(spark, folder), ["file_name", "line_no"]),
        ranks,
        keep=["file_name", "line_no"],
    )
    return encoded, ranks


def encode_baskets(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    encoded, _ = encoded_lines(spark, folder, fraction)
    return encoded.select("file_name", "line_no", "ranks", "items")


def decode_baskets(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Rank lists of the encoded lines mapped back to tokens."""
    store = TableStore(spark)
    encoded, ranks = encoded_lines(spark, folder, fraction, store)
    encoded = store.persist(encoded.select("file_name", "line_no", "ranks"), "encoded")
    return I.decode_baskets(encoded, ranks, keep=["file_name", "line_no"]).select(
        "file_name", "line_no", "items"
    )


def group_shards(spark: SparkSession, folder: str, fraction: float = FRACTION,
                 num_groups: int = NUM_GROUPS, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """``(shards, groups)``: each line's prefix per touched item group, and the group of each item."""
    if num_groups < 1:
        raise ValueError("num_groups must be at least 1")
    store = store or TableStore(spark)
    encoded, ranks = encoded_lines(spark, folder, fraction, store)
    width = max(1, math.ceil(ranks.count() / num_groups))
    groups = ranks.select(F.floor(F.col("rank") / F.lit(width)).cast("bigint").alias("group_id"), "item")
    return J.project_groups(encoded, width, keep=["file_name", "line_no"]), groups


def project_group_shards(spark: SparkSession, folder: str, fraction: float = FRACTION,
                         num_groups: int = NUM_GROUPS) -> DataFrame:
    shards, _ = group_shards(spark, folder, fraction, num_groups)
    return shards.select("group_id", "file_name", "line_no", "items")


def prefix_counts(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Lines sharing each rank-ordered prefix: the prefix tree, one row per node."""
    encoded, _ = encoded_lines(spark, folder, fraction)
    return J.prefix_counts(encoded)


def conditional_baskets(spark: SparkSession, folder: str, fraction: float = FRACTION,
                        rank: int = 5) -> DataFrame:
    """The weighted items ranked before the item of rank ``rank``, over lines holding it."""
    store = TableStore(spark)
    encoded, ranks = encoded_lines(spark, folder, fraction, store)
    chosen = ranks.where(F.col("rank") == rank).select("item").collect()
    if not chosen:
        raise ValueError(f"no frequent item has rank {rank}")
    return J.conditional_baskets(encoded, chosen[0]["item"])


# --- mining ----------------------------------------------------------------


def mine_lines(spark: SparkSession, folder: str, fraction: float = FRACTION, min_length: int = 2,
               **kwargs):
    return mine(line_baskets(lines_table(spark, folder)), min_support=fraction,
                min_length=min_length, **kwargs)


def _patterns(result) -> DataFrame:
    return result.itemsets.select(pattern_string("items").alias("pattern"), "support")


def mine_text_transactions(spark: SparkSession, folder: str, fraction: float = FRACTION,
                           out_path: str | None = None) -> DataFrame:
    """The main job: mine every frequent set of two or more tokens and write it out.

    Patterns are written as ``(pattern,support)`` lines into a new folder (the
    write fails if it exists), and their number is printed.
    """
    return _report(_patterns(mine_lines(spark, folder, fraction)), out_path or fresh_path(spark, "patterns"))


def _report(patterns: DataFrame, path: str) -> DataFrame:
    write_patterns(patterns, path, style="tuple")
    print(f"{patterns.sparkSession.read.text(path).count()} frequent patterns written to {path}")
    return patterns


def count_patterns(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """One row: transaction count, minimum count and number of frequent patterns."""
    result = mine_lines(spark, folder, fraction)
    thr = result.thresholds.first()
    n_patterns = result.itemsets.count()
    return spark.createDataFrame(
        [(int(thr["n_transactions"]), int(thr["min_count"]), int(n_patterns))],
        "n_transactions bigint, min_count bigint, n_patterns bigint",
    )


def _write_and_read(spark: SparkSession, folder: str, style: str, fraction: float,
                    out_path: str | None) -> DataFrame:
    patterns = _patterns(mine_lines(spark, folder, fraction))
    path = out_path or fresh_path(spark, f"patterns-{style}")
    write_patterns(patterns, path, style=style)
    return read_pattern_lines(spark, path, style)


def write_patterns_plain(spark: SparkSession, folder: str, fraction: float = FRACTION,
                         out_path: str | None = None) -> DataFrame:
    """Write ``pattern support`` CRLF lines into a new folder and read them back."""
    return _write_and_read(spark, folder, "plain", fraction, out_path)


def write_patterns_tuple(spark: SparkSession, folder: str, fraction: float = FRACTION,
                         out_path: str | None = None) -> DataFrame:
    """Write ``(pattern,support)`` LF lines into a new folder and read them back."""
    return _write_and_read(spark, folder, "tuple", fraction, out_path)


def mine_with_single_items(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    result = mine_lines(spark, folder, fraction, min_length=1)
    return result.itemsets.select(pattern_string("items").alias("pattern"), "support", "length")


def pattern_counts_by_length(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    result = mine_lines(spark, folder, fraction)
    return result.itemsets.groupBy("length").agg(
        F.count(F.lit(1)).alias("n_patterns"), F.max("support").alias("max_support")
    )


SWEEP_FRACTIONS = (0.1, 0.05, 0.02, 0.01)


def support_sweep(spark: SparkSession, folder: str,
                  fractions: tuple[float, ...] = SWEEP_FRACTIONS) -> DataFrame:
    """Pattern count and longest pattern per support fraction, from one run at the lowest."""
    result = mine_lines(spark, folder, min(fractions))
    n = int(result.thresholds.first()["n_transactions"])
    counts = [min_count_value(n, f) for f in fractions]
    aggs = []
    for i, m in enumerate(counts):
        hit = F.col("support") >= F.lit(m)
        aggs.append(F.count(F.when(hit, 1)).alias(f"n{i}"))
        aggs.append(F.coalesce(F.max(F.when(hit, F.col("length"))), F.lit(0)).alias(f"l{i}"))
    row = result.itemsets.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(float(f)).alias("fraction"), F.lit(m).cast("bigint").alias("min_count"),
                 F.col(f"n{i}").alias("n_patterns"), F.col(f"l{i}").cast("int").alias("longest"))
        for i, (f, m) in enumerate(zip(fractions, counts))
    ])
    return row.select(F.explode(entries).alias("e")).select("e.*")


SUPPORT_FRACTIONS = (0.0, 0.0005, 0.002, 0.29, 1.5)


def support_threshold(spark: SparkSession, folder: str,
                      fractions: tuple[float, ...] = SUPPORT_FRACTIONS) -> DataFrame:
    """Transaction count and rounded-down minimum count per support fraction."""
    return I.support_thresholds(spark, lines_table(spark, folder).count(), list(fractions))


def _with_length(itemsets: DataFrame) -> DataFrame:
    return itemsets.where(F.size("items") >= 2).select(
        pattern_string("items").alias("pattern"), "support", F.size("items").cast("int").alias("length")
    )


def maximal_itemsets(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Frequent sets (of two or more) with no frequent proper superset."""
    result = mine_lines(spark, folder, fraction, min_length=1)
    return _with_length(P.maximal_itemsets(result.itemsets.select("items", "support")))


def closed_itemsets(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Frequent sets (of two or more) whose every proper superset is less supported."""
    result = mine_lines(spark, folder, fraction, min_length=1)
    return _with_length(P.closed_itemsets(result.itemsets.select("items", "support")))


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines hold each number of distinct tokens, and their share of all lines."""
    sizes = lines_table(spark, folder).select(
        F.size(F.array_distinct(split_tokens("value"))).cast("int").alias("size")
    )
    hist = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_transactions"))
    # One row per distinct size: the total is a sum over a handful of rows.
    total = F.sum("n_transactions").over(Window.partitionBy(F.lit(0)))
    return hist.withColumn("share", F.col("n_transactions") / total)


def validate_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per dropped file: delivery count, lines, blank, bad and repeating lines, widest line."""
    lines = lines_table(spark, folder)
    per_line = lines.groupBy("file_name", "line_no", "value").agg(F.count(F.lit(1)).alias("copies"))
    tokens = split_tokens("value")
    profiled = per_line.select(
        "file_name", "line_no", "copies",
        (F.size(tokens) == 0).alias("blank"),
        F.exists(tokens, lambda t: ~is_item_id(t)).alias("bad"),
        (F.size(tokens) != F.size(F.array_distinct(tokens))).alias("repeat"),
        F.size(tokens).alias("n_tokens"),
    )
    return profiled.groupBy("file_name").agg(
        F.max("copies").cast("int").alias("copies"),
        F.countDistinct("line_no").alias("n_lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_lines"),
        F.count(F.when(F.col("repeat"), 1)).alias("repeat_lines"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
    )


CARRIER_BAG = "Reusable Carrier Bag"


def itemsets_containing(baskets: DataFrame, item, min_count: int) -> DataFrame:
    """Frequent sets that contain ``item``, or all items of a list, and at least one more.

    Baskets without the given items cannot hold such a set, so only baskets
    holding them are mined (with those removed and single items allowed), then
    they are added back. ``min_count`` must come from all transactions.
    """
    given = F.array(*(F.lit(i) for i in (item if isinstance(item, (list, tuple, set)) else [item])))
    holding = baskets.where(F.size(F.array_except(given, "items")) == 0).select(F.array_except("items", given).alias("items"))
    found = mine(holding, min_count=min_count, min_length=1).itemsets
    return found.select(F.concat(given, "items").alias("items"), "support")


def itemsets_extending_set(spark: SparkSession, folder: str, fraction: float = FRACTION,
                           given: list[str] | None = None) -> DataFrame:
    """Frequent token sets that hold all of ``given`` and more; by default the best-selling pair is given."""
    lines = lines_table(spark, folder)
    baskets = line_baskets(lines)
    m = min_count_value(lines.count(), fraction)
    if given is None:
        pairs = mine(baskets, min_count=m, max_length=2).itemsets
        best = pairs.orderBy(F.desc("support"), pattern_string("items")).first()
        if best is None:
            return spark.createDataFrame([], "pattern string, support bigint")
        given = best["items"]
    found = itemsets_containing(baskets, given, m)
    return found.select(pattern_string("items").alias("pattern"), "support")


def frequent_items_by_occurrence(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Tokens that occur at least the minimum count of times, repeats inside a line included."""
    lines = lines_table(spark, folder)
    tokens = lines.select(split_tokens("value").alias("items"))
    return I.frequent_items(tokens, min_count=min_count_value(lines.count(), fraction), distinct=False)


def mine_text_folder(spark: SparkSession, path: str, delimiter: str = " ", fraction: float = FRACTION,
                     out_path: str | None = None) -> DataFrame:
    """Mine a folder of transaction text files whose items are split at a delimiter pattern.

    Patterns are written as ``(pattern,support)`` lines into a new folder (the
    write fails if it exists), and their number is printed.
    """
    lines = read_transactions(spark, path)
    patterns = _patterns(mine(lines.select(split_tokens("value", delimiter).alias("items")), min_support=fraction))
    return _report(patterns, out_path or fresh_path(spark, "patterns"))


def itemsets_containing_item(spark: SparkSession, folder: str, fraction: float = FRACTION,
                             item_name: str = CARRIER_BAG) -> DataFrame:
    """Frequent token sets holding the product named ``item_name`` (its id as decimal text)."""
    products = read_table(spark, folder, "products")
    chosen = products.where(F.col("item_name") == item_name).agg(F.min("item_id").alias("id")).first()
    if chosen is None or chosen["id"] is None:
        raise ValueError(f"no product is named {item_name!r}")
    lines = lines_table(spark, folder)
    m = min_count_value(lines.count(), fraction)
    found = itemsets_containing(line_baskets(lines), str(chosen["id"]), m)
    return found.select(pattern_string("items").alias("pattern"), "support")


# --- the distributed route: group shards -------------------------------------


def mined_shards(spark: SparkSession, folder: str, fraction: float = FRACTION,
                 num_groups: int = NUM_GROUPS, own_only: bool = False) -> DataFrame:
    """Every group shard mined on its own, at the minimum count of all lines.

    With ``own_only`` a shard keeps to the sets that hold an item of its own
    group. Those are the sets whose rarest item is in the group, and the shard
    has all their lines, so each frequent set comes from one shard with its
    full support.
    """
    store = TableStore(spark)
    lines = lines_table(spark, folder)
    m = min_count_value(lines.count(), fraction)
    shards, groups = group_shards(spark, folder, fraction, num_groups, store)
    shards = store.persist(shards.select("group_id", "items"), "shards")
    return mine(shards, keys=["group_id"], min_count=m, starts=groups if own_only else None).itemsets


def mine_group_shards(spark: SparkSession, folder: str, fraction: float = FRACTION,
                      num_groups: int = NUM_GROUPS) -> DataFrame:
    return mined_shards(spark, folder, fraction, num_groups).select(
        "group_id", pattern_string("items").alias("pattern"), "support"
    )


def merge_shard_patterns(spark: SparkSession, folder: str, fraction: float = FRACTION,
                         num_groups: int = NUM_GROUPS) -> DataFrame:
    """Shard results merged to one row per pattern with its highest support."""
    merged = P.merge_patterns(mined_shards(spark, folder, fraction, num_groups))
    return merged.select(pattern_string("items").alias("pattern"), "support")


def mine_via_group_shards(spark: SparkSession, folder: str, fraction: float = FRACTION,
                          num_groups: int = NUM_GROUPS) -> DataFrame:
    """Rank, group, project, mine each shard for the sets of its own group: same answer as the main job."""
    found = mined_shards(spark, folder, fraction, num_groups, own_only=True)
    return found.select(pattern_string("items").alias("pattern"), "support")


# --- integer ids -------------------------------------------------------------


def mine_integer_text_transactions(spark: SparkSession, folder: str, fraction: float = FRACTION,
                                   out_path: str | None = None,
                                   quarantine_path: str | None = None) -> DataFrame:
    """Mine lines whose tokens must all be 64-bit ids; other lines go to quarantine.

    ``007`` and ``7`` are the same id. Quarantined lines take no part in the
    transaction count. Patterns are written as ``(pattern,support)`` lines.
    """
    lines = lines_table(spark, folder)
    tokens = split_tokens("value")
    checked = lines.withColumn("_good", F.forall(tokens, is_item_id))
    qpath = quarantine_path or fresh_path(spark, "quarantine")
    checked.where(~F.col("_good")).select("file_name", "line_no", "value").write.mode(
        "errorifexists"
    ).parquet(qpath)
    good = checked.where(F.col("_good")).select(F.transform(tokens, to_item_id).alias("items"))
    patterns = _patterns(mine(good, min_support=fraction))
    path = out_path or fresh_path(spark, "patterns")
    write_patterns(patterns, path, style="tuple")
    return patterns
