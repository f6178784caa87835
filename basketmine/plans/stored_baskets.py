"""Jobs over baskets already stored as lists of product names (``basket_sets``).

Every row is a transaction, null and empty lists included. Names are taken
exactly as stored unless a job normalises them first: case, white space and
Unicode composition then stop mattering, so spelling variants count together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.patterns import pattern_string
from basketmine.operators import baskets as B
from basketmine.operators.mining import mine
from basketmine.session import fresh_path
from basketmine.sources.tables import read_table

FRACTION = 0.01


def stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_sets")


def dedupe_basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every basket as a set: null elements and later exact repeats removed, order kept."""
    return B.dedupe_items(stored(spark, folder).select("tid", "items")).select(
        "tid", "items", "n_removed"
    )


def format_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket's canonical pattern: distinct names sorted by code point, joined by a space."""
    return B.format_patterns(stored(spark, folder).select("tid", "items")).select(
        "tid", "pattern", "n_items"
    )


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    return B.normalize_items(stored(spark, folder).select("tid", "items"))


def normalize_basket_items(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the baskets with every name normalised (NFC, case folded, spaces collapsed)."""
    path = out_path or fresh_path(spark, "normalized-baskets")
    normalized(spark, folder).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def mine_basket_sets(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Frequent sets of exact stored names; ``items`` and ``pattern`` both, as names hold spaces."""
    result = mine(stored(spark, folder), min_support=fraction)
    return result.itemsets.select(
        F.array_sort("items").alias("items"), pattern_string("items").alias("pattern"), "support"
    )


def mine_normalized_baskets(spark: SparkSession, folder: str, fraction: float = FRACTION) -> DataFrame:
    """Frequent sets of normalised names, so spelling variants of a product count together."""
    result = mine(normalized(spark, folder), min_support=fraction)
    return result.itemsets.select(F.array_sort("items").alias("items"), "support")
