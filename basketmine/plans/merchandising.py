"""Jobs for range planning and promotions over scan rows: groups, revenue, discounts and repeat purchases."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.functions.patterns import pattern_string
from basketmine.functions.significance import log10_chance
from basketmine.operators.bitmaps import basket_bitmaps, bitmap_supports
from basketmine.operators.cube import mine_cube
from basketmine.operators.groups import connect
from basketmine.operators.mining import mine
from basketmine.operators.patterns import association_rules, held_sets
from basketmine.operators.sequences import frequent_sequences
from basketmine.operators.summary import covering_sets
from basketmine.operators.utility import high_utility_itemsets
from basketmine.plans.receipts import FRACTION, pair_supports, receipt_baskets, scans, scans_by_receipt, sold_item
from basketmine.session import written
from basketmine.sources.tables import read_table


def product_groups(spark: SparkSession, folder: str, fraction: float = 0.005, min_lift: int = 3) -> DataFrame:
    """Products that sell together, directly or through others: each linked product with its group.

    Two products are linked when enough receipts hold both and they meet at
    least ``min_lift`` times as often as chance would have it. A group is named
    by its smallest ``item_id``.
    """
    result = mine(receipt_baskets(scans(spark, folder)), min_support=fraction, max_length=2)
    n = int(result.thresholds.first()["n_transactions"])
    exact = lambda count: F.col(count).cast("decimal(18,0)")
    links = pair_supports(result).where(exact("support_ab") * F.lit(n).cast("decimal(18,0)")
                                        >= exact("support_a") * exact("support_b") * min_lift)
    below = connect(links.select(F.col("item_a").alias("a"), F.col("item_b").alias("b")))
    members = below.union(below.select("root", "root").distinct())
    sizes = members.groupBy("root").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "root").select(F.col("node").alias("item_id"), F.col("root").alias("group_id"), "group_size")


def pattern_revenue(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Frequent product sets with the money their products earned on the receipts that hold the whole set.

    Re-sent copies of a line count once; a line without a price adds nothing.
    """
    amount = F.col("qty") * F.coalesce(F.nanvl("unit_price", F.lit(0.0)), F.lit(0.0))
    line = F.when(sold_item().isNotNull(), F.struct("line_no", "item_id", amount.alias("amount")))
    receipts = written(scans(spark, folder).groupBy("txn_id").agg(F.collect_set(line).alias("lines"))
                       .select("lines", F.array_distinct("lines.item_id").alias("items")), "receipt-lines")
    # Mined sets start with their rarest item.
    sets = mine(receipts, min_support=fraction).itemsets.select(F.col("items").alias("item_set"), "support")
    earned = F.aggregate("lines", F.lit(0.0), lambda total, x: total + F.when(
        F.array_contains("item_set", x["item_id"]), x["amount"]).otherwise(0.0))
    return held_sets(receipts, sets, F.element_at("item_set", 1)).groupBy("item_set", "support").agg(
        F.sum(earned).alias("revenue")).select(pattern_string("item_set").alias("pattern"), "support", "revenue")


def rule_lift_by_discount(spark: SparkSession, folder: str, fraction: float = FRACTION, min_confidence: float = 0.3,
                          min_discount: float = 0.005) -> DataFrame:
    """Each product rule's confidence and lift on receipts with and without a discount on its antecedent.

    An item is discounted on a receipt when a sold line there is priced at
    least ``min_discount`` below the list price; lines without a price are not.
    """
    prices = read_table(spark, folder, "products").select("item_id", "list_price")
    saved = F.nanvl(F.col("list_price") - F.col("unit_price"), F.lit(0.0))
    baskets = written(scans(spark, folder).join(prices, "item_id", "left").groupBy("txn_id").agg(
        F.collect_set(sold_item()).alias("items"),
        F.collect_set(F.when(saved >= min_discount, sold_item())).alias("reduced")), "priced-baskets")

    result = mine(baskets, min_support=fraction, min_length=1)
    n = int(result.thresholds.first()["n_transactions"])
    rules = written(association_rules(result.itemsets, n, min_confidence).select(
        F.col("antecedent").alias("item_set"), F.col("consequent").alias("item")), "rules")
    rarest = rules.select("item_set", F.explode("item_set").alias("item")).join(result.items, "item").groupBy("item_set").agg(
        F.min_by("item", F.struct("support", "item")).alias("rarest"))
    sold = result.items.select("item", F.col("support").alias("sold"))
    rules = rules.join(rarest, "item_set").join(sold, "item")

    carriers = held_sets(baskets, rules, F.col("rarest")).groupBy(
        "item_set", "item", "sold", F.arrays_overlap("item_set", "reduced").alias("discounted")).agg(
        F.count("*").alias("carriers"), F.count_if(F.array_contains("items", F.col("item"))).alias("support"))
    confidence = F.col("support") / F.col("carriers")
    return carriers.select(pattern_string("item_set").alias("antecedent"), F.col("item").cast("string").alias("consequent"),
                           "discounted", "carriers", "support", confidence.alias("confidence"),
                           (confidence * float(n) / F.col("sold")).alias("lift"))


def mine_customer_sequences(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """What loyalty customers buy first and on later receipts, as ``first items > later items > ...``.

    A receipt belongs to the smallest ``customer_id`` on its rows; receipts
    without one are ignored.
    """
    visits = scans(spark, folder).groupBy("txn_id").agg(
        F.min("customer_id").alias("customer"), F.min("scanned_at").alias("first_scan"), F.collect_set(sold_item()).alias("items")
    ).where("customer IS NOT NULL").withColumn("at", F.struct("first_scan", "txn_id"))
    return frequent_sequences(visits, fraction).select(
        F.array_join("steps", " > ").alias("sequence"), F.size("steps").alias("n_steps"), "support")


def high_revenue_itemsets(spark: SparkSession, folder: str, share: float = 0.002, min_count: int = 10) -> DataFrame:
    """Product sets that earn at least ``share`` of all revenue when bought together, rare but expensive ones included.

    ``min_count`` receipts must hold a set, or every part of one bulk purchase
    would qualify. Re-sent copies of a line count once; lines without a usable
    price earn nothing.
    """
    amount = F.col("qty") * F.col("unit_price")
    usable = (F.col("unit_price") >= 0) & (F.col("unit_price") < float("inf"))
    # Dealt by receipt once, the rows stay where they are for all three groupings.
    lines = scans_by_receipt(scans(spark, folder).where(sold_item().isNotNull()).select(
        "txn_id", "line_no", "item_id", F.when(usable, amount).otherwise(0.0).alias("amount")))
    earned = lines.dropDuplicates(["txn_id", "line_no"]).groupBy("txn_id", "item_id").agg(F.sum("amount").alias("earned"))
    receipts = written(earned.groupBy("txn_id").agg(
        F.collect_list(F.struct(F.col("item_id").alias("item"), "earned")).alias("sold")), "receipt-revenue")
    whole = F.aggregate("sold", F.lit(0.0), lambda total, s: total + s["earned"])
    total = receipts.agg(F.sum(whole)).first()[0] or 0.0
    found = high_utility_itemsets(receipts, share * total, min_count)
    return found.select(pattern_string("items").alias("pattern"), "support", "revenue")


def multilevel_itemsets(spark: SparkSession, folder: str, fraction: float = 0.02) -> DataFrame:
    """What is bought together across products, categories and departments.

    A receipt holds its products and everything above them. No set holds a
    product with its own category or department, or a category with a
    department that one of its products belongs to: those always go together.
    """
    named = lambda kind, column: F.concat(F.lit(f"{kind}:"), F.col(column).cast("string"))
    product, category, department = named("product", "item_id"), named("category", "category"), named("department", "department")
    products = read_table(spark, folder, "products").select("item_id", "category", "department")
    sold = scans(spark, folder).select("txn_id", sold_item().alias("item_id")).join(products, "item_id", "left")
    members = sold.select("txn_id", F.explode(F.array(product, category, department)).alias("member"))
    baskets = members.groupBy("txn_id").agg(F.collect_set("member").alias("items"))
    under = F.explode(F.array(*(F.struct(low.alias("item"), high.alias("other")) for low, high in (
        (product, category), (product, department), (category, department))))).alias("under")
    found = mine(baskets, min_support=fraction, apart=products.select(under).select("under.*").distinct())
    return found.itemsets.select(F.array_sort("items").alias("members"), "support")


def pattern_cube(spark: SparkSession, folder: str, fraction: float = FRACTION, floor_count: int = 10) -> DataFrame:
    """Frequent product sets for every combination of region, store format and month, with all subtotals and the total."""
    stores = read_table(spark, folder, "stores").select("store_id", "region", "store_format")
    baskets = receipt_baskets(scans(spark, folder)).join(stores, "store_id", "left")
    found = mine_cube(baskets, ["region", "store_format", "month"], min_support=fraction, count_floor=floor_count)
    return found.select("fixed_by", "region", "store_format", "month", pattern_string("items").alias("pattern"), "support", "min_count")


def significant_pairs(spark: SparkSession, folder: str, error_rate: float = 0.05) -> DataFrame:
    """Product pairs that share more receipts than chance explains, rare ones included.

    A pair's chance comes from an exact one-sided test. It is multiplied by the
    number of possible pairs, so that among products bought independently of
    each other at most ``error_rate`` of such reports name any pair.
    """
    baskets = written(receipt_baskets(scans(spark, folder)).select("items"), "receipt-items")
    n = baskets.count()
    sold = written(baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("support")), "item-supports")
    k = sold.count()
    later = F.explode(F.slice("items", F.col("at") + 2, F.size("items")))
    pairs = baskets.select("items", F.posexplode("items").alias("at", "item_a")).select("item_a", later.alias("item_b")).groupBy(
        "item_a", "item_b").agg(F.count("*").alias("support_ab"))
    support = lambda side: sold.select(F.col("item").alias(f"item_{side}"), F.col("support").alias(f"support_{side}"))
    known = pairs.join(support("a"), "item_a").join(support("b"), "item_b")
    # Pairs that meet no more often than expected cannot be significant.
    often = known.where(F.col("support_ab").cast("double") * n > F.col("support_a").cast("double") * F.col("support_b"))
    chance = log10_chance(F.lit(n), "support_a", "support_b", "support_ab")
    limit = math.log10(error_rate) - math.log10(max(k * (k - 1) / 2, 1))
    return often.withColumn("log10_p", chance).where(F.col("log10_p") <= limit).select(
        "item_a", "item_b", "support_a", "support_b", "support_ab", "log10_p")


def unusual_receipts(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Every receipt with the number of frequent product sets it holds and a score from them; the lowest are the most unusual.

    A set counts by the share of receipts that hold it. Receipts with the same
    frequent products are scored once.
    """
    receipts = written(receipt_baskets(scans(spark, folder)).select("txn_id", "items"), "receipt-items")
    result = mine(receipts, min_support=fraction, min_length=1)
    sets = written(result.itemsets.select(F.col("items").alias("item_set"), "support"), "frequent-sets")
    n, n_sets = float(result.thresholds.first()["n_transactions"]), float(max(sets.count(), 1))
    frequent = receipts.select("txn_id", F.explode("items").alias("item")).join(result.items.select("item"), "item", "left_semi")
    usual = written(frequent.groupBy("txn_id").agg(F.array_sort(F.collect_list("item")).alias("items")), "frequent-parts")
    # Mined sets start with their rarest item.
    scores = held_sets(usual.select("items").distinct(), sets, F.element_at("item_set", 1)).groupBy("items").agg(
        F.count("*").alias("n_patterns"), (F.sum("support") / n / n_sets).alias("score"))
    return receipts.select("txn_id").join(usual.join(scores, "items").drop("items"), "txn_id", "left").select(
        "txn_id", F.coalesce("n_patterns", F.lit(0)).alias("n_patterns"), F.coalesce("score", F.lit(0.0)).alias("score"))


def basket_summary_patterns(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """All receipts summed up by the few frequent product sets that shorten their description most.

    ``total_length`` is the number of items needed to write down every receipt
    after each step, sets taken so far counting as one item.
    """
    receipts = written(receipt_baskets(scans(spark, folder)).select("items"), "receipt-items")
    length = receipts.agg(F.sum(F.size("items"))).first()[0] or 0
    steps = covering_sets(receipts, mine(receipts, min_support=fraction).itemsets)
    # At a fixed fraction the number of frequent sets does not grow with the receipts, so one window can number them.
    order = Window.orderBy(F.desc("saved"), "pattern")
    return steps.select(F.row_number().over(order).alias("step"), "pattern", "used",
                        (F.lit(length) - F.sum("saved").over(order)).cast("bigint").alias("total_length"))


def pattern_support_from_bitmaps(spark: SparkSession, folder: str, fraction: float = FRACTION,
                                 out_path: str | None = None) -> DataFrame:
    """On how many receipts of each month every frequent product set is, months where it is rare included.

    The bitmaps stay at ``out_path``, where ``bitmap_supports`` can look up
    any other sets of frequent products without the scans.
    """
    receipts = written(receipt_baskets(scans(spark, folder)).select("month", "items"), "monthly-receipts")
    found = mine(receipts, min_support=fraction)
    index = basket_bitmaps(receipts, found.items, ["month"], out_path)
    supports = bitmap_supports(index, found.itemsets.select(F.col("items").alias("item_set")), ["month"])
    return supports.select("month", pattern_string("item_set").alias("pattern"), "support")
