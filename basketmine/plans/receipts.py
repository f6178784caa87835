"""Jobs over point-of-sale scan rows (``receipt_items``) and the product tables.

A receipt is a distinct ``txn_id``; every receipt counts as a transaction even
when none of its rows yields an item. Its basket is the set of non-null
``item_id`` on rows with ``qty > 0`` (voids and zero-quantity rows add
nothing; re-sent copies and an item scanned twice count once). A receipt's
store is the smallest ``store_id`` on its rows and its month is that of its
earliest scan, so late or split uploads never move it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.functions.patterns import pattern_string
from basketmine.operators import patterns as P
from basketmine.operators.mining import MiningResult, TableStore, mine
from basketmine.session import fresh_path, written
from basketmine.sources.tables import read_table

FRACTION = 0.01
# Minimum count floor for per-store and per-month mining: small segments
# would otherwise report patterns seen in one or two receipts.
SEGMENT_FLOOR = 5
TRAIN_END = "2026-05-01"


def scans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receipt_items")


#: Scan rows that one task holds at a time when whole receipts are needed.
ROWS_PER_TASK = 500_000


def scans_by_receipt(rows: DataFrame) -> DataFrame:
    """The scan rows dealt out by receipt, in more parts the more rows there are.

    Grouping by receipt then needs no shuffle, and a task's memory does not
    grow with the table. Few rows of a file share a receipt line, so grouping
    them where they are read would fill memory and save nothing.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)
    return rows.repartition(parts, "txn_id")


def sold_item() -> Column:
    """The item a scan row adds to its basket: its id when ``qty > 0``, else null."""
    return F.when(F.col("qty") > 0, F.col("item_id"))


def receipt_baskets(scan_rows: DataFrame) -> DataFrame:
    """One row per receipt: ``txn_id``, ``items`` (ids, sorted), ``store_id``, ``first_scan``, ``month``."""
    return scan_rows.groupBy("txn_id").agg(
        F.array_sort(F.collect_set(sold_item())).alias("items"),
        F.min("store_id").alias("store_id"),
        F.min("scanned_at").alias("first_scan"),
    ).withColumn("month", F.date_format("first_scan", "yyyy-MM"))


def _pattern_rows(itemsets: DataFrame, keys: list[str] = ()) -> DataFrame:
    return itemsets.select(*keys, pattern_string("items").alias("pattern"), "support",
                           F.col("length").alias("n_items"))


# --- basket tables ------------------------------------------------------------


def basket_table(scan_rows: DataFrame) -> DataFrame:
    """The stored basket table: one row per receipt with its summary columns."""
    return scan_rows.groupBy("txn_id").agg(
        F.min("store_id").alias("store_id"),
        F.min("customer_id").alias("customer_id"),
        F.min("scanned_at").alias("first_scan"),
        F.array_sort(F.collect_set(sold_item())).alias("items"),
        F.size(F.collect_set("line_no")).alias("n_lines"),
        F.max("arrived_at").alias("last_arrival"),
    )


def build_basket_table(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the basket table (one row per receipt) and return the written table."""
    path = out_path or fresh_path(spark, "baskets")
    basket_table(scans(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def deduplicate_receipt_scans(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write one row per scan (``txn_id``, ``line_no``): re-sent copies removed, nothing else."""
    path = out_path or fresh_path(spark, "scans")
    scans_by_receipt(scans(spark, folder)).dropDuplicates(["txn_id", "line_no"]).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- mining ----------------------------------------------------------------------


def mine_receipt_baskets(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Product sets of two or more on at least ``fraction`` of all receipts."""
    result = mine(receipt_baskets(scans(spark, folder)), min_support=fraction)
    return _pattern_rows(result.itemsets)


def mine_by_store(spark: SparkSession, folder: str, fraction: float = FRACTION,
                  floor_count: int = SEGMENT_FLOOR) -> DataFrame:
    """Each store's receipts mined apart, at ``max(floor, floor(N_store * fraction))``."""
    result = mine(receipt_baskets(scans(spark, folder)), keys=["store_id"],
                  min_support=fraction, count_floor=floor_count)
    thr = result.thresholds.select("store_id", "min_count")
    return _pattern_rows(result.itemsets, ["store_id"]).join(thr, "store_id").select(
        "store_id", "pattern", "support", "min_count"
    )


def mine_by_month(spark: SparkSession, folder: str, fraction: float = FRACTION,
                  floor_count: int = SEGMENT_FLOOR) -> DataFrame:
    """Each calendar month's receipts mined apart, each month with its own minimum count."""
    result = mine(receipt_baskets(scans(spark, folder)), keys=["month"],
                  min_support=fraction, count_floor=floor_count)
    return _pattern_rows(result.itemsets, ["month"]).select("month", "pattern", "support")


def levelwise_itemsets_by_key(spark: SparkSession, folder: str, fraction: float = FRACTION,
                              floor_count: int = SEGMENT_FLOOR,
                              state_dir: str | None = None) -> DataFrame:
    """Per-month mining in rounds of growing length, each round written to ``state_dir``.

    Running again with the same ``state_dir`` resumes after the last finished
    round; the answer does not depend on where a run stopped.
    """
    store = TableStore(spark, state_dir or fresh_path(spark, "levelwise"), resumable=True)
    result = mine(receipt_baskets(scans(spark, folder)), keys=["month"], min_support=fraction,
                  count_floor=floor_count, store=store)
    return result.itemsets.select("month", pattern_string("items").alias("pattern"), "support",
                                  "length")


def _attribute_baskets(scan_rows: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Per receipt, the distinct product ``attribute`` values of its sold items."""
    sold = scan_rows.select("txn_id", "store_id", sold_item().alias("item_id"))
    attrs = products.select("item_id", F.col(attribute).alias("_attr"))
    joined = sold.join(attrs, "item_id", "left")
    return joined.groupBy("txn_id").agg(
        F.collect_set("_attr").alias("items"), F.min("store_id").alias("store_id")
    )


def category_itemsets(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Product categories bought together on one receipt (names hold spaces: joined by ' | ')."""
    baskets = _attribute_baskets(scans(spark, folder), read_table(spark, folder, "products"), "category")
    result = mine(baskets, min_support=fraction)
    return result.itemsets.select(pattern_string("items", " | ").alias("pattern"), "support",
                                  "length")


def department_itemsets_by_region(spark: SparkSession, folder: str,
                                  fraction: float = FRACTION) -> DataFrame:
    """Departments shopped together, mined separately for each store region."""
    baskets = _attribute_baskets(scans(spark, folder), read_table(spark, folder, "products"),
                                 "department")
    stores = read_table(spark, folder, "stores").select("store_id", "region")
    keyed = baskets.join(stores, "store_id", "left")
    result = mine(keyed, keys=["region"], min_support=fraction)
    return result.itemsets.select("region", F.array_sort("items").alias("departments"), "support")


def label_patterns_with_names(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Mined receipt patterns with the names and categories of their products."""
    result = mine(receipt_baskets(scans(spark, folder)), min_support=fraction)
    found = result.itemsets.select(F.array_sort("items").alias("item_ids"), "support")
    products = read_table(spark, folder, "products").select("item_id", "item_name", "category")
    exploded = found.select("item_ids", "support", F.posexplode("item_ids").alias("pos", "item_id"))
    named = exploded.join(products, "item_id", "left")
    return named.groupBy("item_ids", "support").agg(
        F.array_sort(F.collect_list(F.struct("pos", "item_name"))).alias("_n"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    ).select("item_ids", F.transform("_n", lambda e: e["item_name"]).alias("names"),
             "categories", "support")


def top_k_patterns(spark: SparkSession, folder: str, fraction: float = FRACTION,
                   k: int = 100) -> DataFrame:
    """The ``k`` most supported receipt patterns (ties: longer first, then by pattern)."""
    patterns = mine_receipt_baskets(spark, folder, fraction)
    order = [F.desc("support"), F.desc("n_items"), F.asc("pattern")]
    top = patterns.orderBy(*order).limit(k)
    # At most k rows remain: numbering them in one window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pattern", "support", F.col("n_items").cast("int"))


def count_pairs(sold: DataFrame) -> DataFrame:
    """(store_id, pattern, support) of every product pair, from distinct rows (store_id, txn_id, item)."""
    baskets = sold.groupBy("store_id", "txn_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    firsts = baskets.select("store_id", "items", F.posexplode("items").alias("at", "a"))
    pairs = firsts.select("store_id", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    a, b = F.col("a").cast("string"), F.col("b").cast("string")
    return pairs.groupBy("store_id", "a", "b").agg(F.count(F.lit(1)).alias("support")).select(
        "store_id", F.concat_ws(" ", F.least(a, b), F.greatest(a, b)).alias("pattern"), "support")


def best_per_store(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each store, numbered by ``rank``; a task sends on ``k`` rows a store at most."""
    place = F.row_number().over(Window.partitionBy("store_id").orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= k)


def top_pairs_per_store(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every store, the ``k`` product pairs on the most receipts (no minimum count).

    A pair is on no more receipts than its rarer product. The pairs of a
    store's commonest product show how many receipts the last top pair has at
    least; only products on that many receipts are then paired.
    """
    baskets = written(receipt_baskets(scans(spark, folder)).where(F.size("items") >= 2).select("store_id", "txn_id", "items"),
                      "store-baskets")
    sold = baskets.select("store_id", "txn_id", F.explode("items").alias("item"))
    counts = sold.groupBy("store_id", "item").agg(F.count(F.lit(1)).alias("n_receipts"))
    common = counts.groupBy("store_id").agg(F.max_by("item", F.struct("n_receipts", "item")).alias("common"))
    beside = baskets.join(common, "store_id").where(F.array_contains("items", F.col("common"))).select(
        "store_id", F.explode(F.array_remove("items", F.col("common"))).alias("item"))
    beside = beside.groupBy("store_id", "item").agg(F.count(F.lit(1)).alias("support"))
    least = best_per_store(beside, k, F.desc("support")).where(F.col("rank") == k).select("store_id", F.col("support").alias("least"))
    # A store whose commonest product has fewer than k partners keeps all products.
    able = counts.join(least, "store_id", "left").where(F.col("n_receipts") >= F.coalesce("least", F.lit(1)))
    pairs = count_pairs(sold.join(able.select("store_id", "item"), ["store_id", "item"], "left_semi"))
    return best_per_store(pairs, k, F.desc("support"), F.asc("pattern")).select(
        "store_id", F.col("rank").cast("int"), "pattern", "support")


def receipt_rules(baskets: DataFrame, fraction: float, min_confidence: float) -> DataFrame:
    """Association rules with one consequent from the frequent sets of ``baskets``."""
    result = mine(baskets, min_support=fraction, min_length=1)
    n = int(result.thresholds.first()["n_transactions"])
    return P.association_rules(result.itemsets, n, min_confidence)


def association_rules(spark: SparkSession, folder: str, fraction: float = FRACTION,
                      min_confidence: float = 0.3) -> DataFrame:
    rules = receipt_rules(receipt_baskets(scans(spark, folder)), fraction, min_confidence)
    return rules.select(
        pattern_string("antecedent").alias("antecedent"),
        F.col("consequent").cast("string").alias("consequent"),
        "support", "confidence", "lift",
    )


def pair_supports(result: MiningResult) -> DataFrame:
    """Each frequent pair ``item_a < item_b`` with its support and those of its items."""
    pairs = result.itemsets.where(F.col("length") == 2).select(
        F.array_min("items").alias("item_a"), F.array_max("items").alias("item_b"), F.col("support").alias("support_ab"))
    of = lambda side: result.items.select(F.col("item").alias(f"item_{side}"), F.col("support").alias(f"support_{side}"))
    return pairs.join(of("a"), "item_a").join(of("b"), "item_b")


def pair_affinity(spark: SparkSession, folder: str, fraction: float = 0.001) -> DataFrame:
    """Frequently co-bought pairs scored by lift and Jaccard similarity, with product names."""
    result = mine(receipt_baskets(scans(spark, folder)), min_support=fraction, max_length=2)
    n = float(result.thresholds.first()["n_transactions"])
    products = read_table(spark, folder, "products")
    na = products.select(F.col("item_id").alias("item_a"), F.col("item_name").alias("name_a"))
    nb = products.select(F.col("item_id").alias("item_b"), F.col("item_name").alias("name_b"))
    scored = pair_supports(result).join(na, "item_a", "left").join(nb, "item_b", "left")
    return scored.select(
        "item_a", "item_b", "name_a", "name_b", "support_ab",
        (F.col("support_ab") * F.lit(n) / (F.col("support_a").cast("double") * F.col("support_b"))).alias("lift"),
        (F.col("support_ab") / (F.col("support_a") + F.col("support_b") - F.col("support_ab"))).alias(
            "jaccard"),
    )


def customer_item_pairs(spark: SparkSession, folder: str, fraction: float = 0.05) -> DataFrame:
    """Product pairs bought by the same loyalty customers across all their receipts."""
    rows = scans(spark, folder).where(F.col("customer_id").isNotNull())
    baskets = rows.groupBy("customer_id").agg(F.collect_set(sold_item()).alias("items"))
    result = mine(baskets, min_support=fraction, max_length=2)
    return result.itemsets.select(F.array_min("items").alias("item_a"),
                                  F.array_max("items").alias("item_b"), "support")


def pattern_shift_between_months(spark: SparkSession, folder: str, month_a: str = "2026-02",
                                 month_b: str = "2026-05", fraction: float = 0.002) -> DataFrame:
    """Pairs frequent in either of two months: new, gone or kept, with their counts in both."""
    baskets = receipt_baskets(scans(spark, folder)).where(F.col("month").isin(month_a, month_b))
    result = mine(baskets, keys=["month"], min_support=fraction, max_length=2)
    frequent = result.itemsets.groupBy(F.array_min("items").alias("a"), F.array_max("items").alias("b")).agg(
        F.bool_or(F.col("month") == month_a).alias("in_a"), F.bool_or(F.col("month") == month_b).alias("in_b"))
    # A pair below one month's threshold still has a count there, so the pairs are counted again in both months.
    held = baskets.select("month", "items", F.explode("items").alias("a")).join(frequent, "a").where(
        F.array_contains("items", F.col("b")))
    in_month = lambda month: F.count(F.when(F.col("month") == month, 1))
    return held.groupBy("a", "b", "in_a", "in_b").agg(
        in_month(month_a).alias("support_a"), in_month(month_b).alias("support_b")).select(
        pattern_string(F.array("a", "b")).alias("pattern"), "support_a", "support_b",
        F.when(~F.col("in_a"), "new").when(~F.col("in_b"), "gone").otherwise("kept").alias("status"))


# --- recommendations ----------------------------------------------------------


def recommend(baskets: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Top-``k`` products per basket from the rules whose antecedent it holds.

    ``baskets`` has ``txn_id`` and ``items``; ``rules`` has ``antecedent``
    (array), ``consequent`` and ``confidence``. A candidate scores its highest
    confidence among applying rules; items already in the basket are skipped;
    ties go to the smaller item id. Containment is found by joining basket
    items to antecedent items and counting matches per antecedent.
    """
    antecedents = rules.select(F.array_sort("antecedent").alias("antecedent")).distinct()
    ante_items = antecedents.select("antecedent", F.size("antecedent").alias("_len"),
                                    F.explode("antecedent").alias("item"))
    pairs = baskets.select("txn_id", F.explode("items").alias("item"))
    contained = (
        pairs.join(ante_items, "item")
        .groupBy("txn_id", "antecedent", "_len")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .where(F.col("_hits") == F.col("_len"))
        .select("txn_id", "antecedent")
    )
    scored_rules = rules.select(F.array_sort("antecedent").alias("antecedent"),
                                F.col("consequent").alias("item_id"), "confidence")
    candidates = (
        contained.join(scored_rules, "antecedent")
        .groupBy("txn_id", "item_id")
        .agg(F.max("confidence").alias("score"))
        .join(pairs.select("txn_id", F.col("item").alias("item_id")), ["txn_id", "item_id"], "left_anti")
    )
    w = Window.partitionBy("txn_id").orderBy(F.desc("score"), F.asc("item_id"))
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "txn_id", F.col("rank").cast("int"), "item_id", "score"
    )


def _train_and_test(spark: SparkSession, folder: str, fraction: float, min_confidence: float):
    baskets = receipt_baskets(scans(spark, folder))
    cutoff = F.lit(TRAIN_END).cast("timestamp_ntz")
    train = baskets.where(F.col("first_scan") < cutoff)
    test = baskets.where(F.col("first_scan") >= cutoff)
    rules = receipt_rules(train, fraction, min_confidence)
    return rules, test


def recommend_items_from_rules(spark: SparkSession, folder: str, fraction: float = FRACTION,
                               min_confidence: float = 0.3, k: int = 5) -> DataFrame:
    """Rules learnt on receipts before the cut-off recommend up to ``k`` products per later receipt."""
    rules, test = _train_and_test(spark, folder, fraction, min_confidence)
    return recommend(test.where(F.size("items") >= 2), rules, k)


def rule_recommender_holdout_hit_rate(spark: SparkSession, folder: str, fraction: float = FRACTION,
                                      min_confidence: float = 0.3, k: int = 5) -> DataFrame:
    """Hide each later receipt's last scanned product and check whether it is recommended."""
    rules, test = _train_and_test(spark, folder, fraction, min_confidence)
    last = scans(spark, folder).where((F.col("qty") > 0) & F.col("item_id").isNotNull()).groupBy(
        "txn_id").agg(F.max_by("item_id", F.struct("line_no", "item_id")).alias("hidden"))
    held = test.where(F.size("items") >= 3).join(last, "txn_id").select(
        "txn_id", "hidden", F.array_remove("items", F.col("hidden")).alias("items"))
    recs = recommend(held.select("txn_id", "items"), rules, k)
    hits = recs.join(held.select("txn_id", F.col("hidden").alias("item_id")), ["txn_id", "item_id"],
                     "left_semi").select("txn_id").distinct()
    n_test = held.count()
    n_hits = hits.count()
    return spark.createDataFrame(
        [(n_test, n_hits, (n_hits / n_test) if n_test else 0.0)],
        "n_test bigint, hits bigint, hit_rate double",
    )
