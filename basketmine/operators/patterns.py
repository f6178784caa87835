"""Operators over mined patterns: length filter, merge, counts, maximal and closed sets, rules.

All inputs are itemset tables ``(items array, support, ...)``. Subset checks
use one-item-smaller subsets only: by downward closure, a set has a frequent
(or equally supported) proper superset exactly when it has one with a single
extra item, so the work is linear in the number of patterns times their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.functions.patterns import pattern_string
from basketmine.session import written

#: Up to so many item sets go to every executor when they are matched with baskets.
BROADCAST_SETS = 100_000


def filter_length(itemsets: DataFrame, min_length: int = 2, items: str = "items") -> DataFrame:
    return itemsets.where(F.size(items) >= min_length)


def with_pattern(itemsets: DataFrame, items: str = "items", sep: str = " ") -> DataFrame:
    return itemsets.withColumn("pattern", pattern_string(items, sep))


def merge_patterns(shard_itemsets: DataFrame, items: str = "items", keys: list[str] = ()) -> DataFrame:
    """One row per itemset with its highest reported support, never the sum.

    A shard may see only part of a pattern's baskets; the shard holding its
    least frequent item sees all of them, so the maximum is the exact support.
    """
    return shard_itemsets.groupBy(*keys, F.array_sort(items).alias("items")).agg(
        F.max("support").alias("support")
    )


def held_sets(baskets: DataFrame, sets: DataFrame, anchor: Column) -> DataFrame:
    """Every basket (``items``) joined to every row of ``sets`` whose ``item_set`` it holds whole.

    A basket meets only the sets whose ``anchor`` item it has. With the rarest
    item of each set as anchor, few of those fail the check that follows.

    The join's kind follows from the number of sets. Left to file sizes, Spark
    may broadcast the baskets, which are many times larger in memory.
    """
    sets = written(sets.withColumn("_anchor", anchor), "anchored-sets")
    located = baskets.withColumn("_anchor", F.explode("items"))
    return located.join(sets.hint("broadcast" if sets.count() <= BROADCAST_SETS else "merge"), "_anchor").where(
        F.size(F.array_except("item_set", "items")) == 0).drop("_anchor")


def count_patterns(itemsets: DataFrame) -> DataFrame:
    return itemsets.agg(F.count(F.lit(1)).alias("n_patterns"))


def _one_smaller(itemsets: DataFrame, items: str = "items") -> DataFrame:
    """Every subset with one item less of every pattern, with the pattern's support."""
    n = F.size(items)
    drop_one = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.slice(items, 1, i - 1), F.slice(items, i + 1, n)),
    )
    return itemsets.where(n >= 2).select(
        F.explode(drop_one).alias("sub"), F.col("support").alias("super_support")
    ).select(F.array_sort("sub").alias("items"), "super_support")


def maximal_itemsets(itemsets: DataFrame, items: str = "items") -> DataFrame:
    """Frequent sets with no frequent proper superset.

    ``itemsets`` must hold every frequent set (single items included) with
    items in a canonical sorted order.
    """
    canon = itemsets.withColumn(items, F.array_sort(items))
    covered = _one_smaller(canon, items).select("items").distinct()
    return canon.join(covered, "items", "left_anti")


def closed_itemsets(itemsets: DataFrame, items: str = "items") -> DataFrame:
    """Frequent sets whose every proper superset has a smaller support."""
    canon = itemsets.withColumn(items, F.array_sort(items))
    subs = _one_smaller(canon, items)
    not_closed = (
        subs.join(canon.select("items", "support"), "items")
        .where(F.col("support") == F.col("super_support"))
        .select("items")
        .distinct()
    )
    return canon.join(not_closed, "items", "left_anti")


def association_rules(itemsets: DataFrame, n_transactions: int, min_confidence: float = 0.0,
                      items: str = "items") -> DataFrame:
    """Rules ``antecedent => consequent`` with one consequent item.

    ``itemsets`` must hold every frequent set including single items; a
    rule's antecedent is a frequent subset, so its support is in the table.
    Returns ``antecedent`` (array, sorted), ``consequent``, ``support``,
    ``confidence`` and ``lift``.
    """
    canon = itemsets.select(F.array_sort(items).alias("items"), "support")
    n = F.size("items")
    rules = canon.where(n >= 2).select(
        "support",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), n),
                lambda i: F.struct(
                    F.concat(F.slice("items", 1, i - 1), F.slice("items", i + 1, n)).alias("a"),
                    F.element_at("items", i).alias("c"),
                ),
            )
        ).alias("r"),
    ).select(F.col("r.a").alias("antecedent"), F.col("r.c").alias("consequent"), "support")
    ante = canon.select(F.col("items").alias("antecedent"), F.col("support").alias("ante_support"))
    single = canon.where(F.size("items") == 1).select(
        F.element_at("items", 1).alias("consequent"), F.col("support").alias("cons_support")
    )
    out = (
        rules.join(ante, "antecedent")
        .join(single, "consequent")
        .withColumn("confidence", F.col("support") / F.col("ante_support"))
        .withColumn(
            "lift", F.col("confidence") * F.lit(float(n_transactions)) / F.col("cons_support")
        )
    )
    return out.where(F.col("confidence") >= F.lit(float(min_confidence))).select(
        "antecedent", "consequent", "support", "confidence", "lift"
    )
