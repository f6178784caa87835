"""Turning raw input into baskets: tokenising lines, parsing ids, set semantics.

A basket is one transaction's items as an array column. These operators are
narrow projections (no shuffle) except where a basket is assembled from one
row per item, which groups by the basket's id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.functions.names import normalize_name_list
from basketmine.functions.patterns import sorted_as_strings
from basketmine.functions.tokens import (
    is_item_id,
    split_tokens,
    split_tokens_keep_empty,
    to_item_id,
    to_item_id_strict,
)


def tokenize(
    lines: DataFrame,
    pattern: str = " ",
    keep_empty: bool = False,
    value_col: str = "value",
    out: str = "items",
) -> DataFrame:
    """Split each line into its list of tokens; other columns pass through.

    By default every empty token is dropped, so a blank line gives ``[]``.
    ``keep_empty=True`` follows the JVM's regular-expression split instead.
    """
    split = split_tokens_keep_empty if keep_empty else split_tokens
    return lines.withColumn(out, split(F.col(value_col), pattern))


def explode_items(baskets: DataFrame, items: str = "items", keep: list[str] = ()) -> DataFrame:
    """One row per item occurrence, with its 0-based position in the basket."""
    return baskets.select(*keep, F.posexplode(items).alias("pos", "item"))


def bad_tokens(items: Column | str) -> Column:
    """The tokens that are not valid 64-bit ids, in order, repeats kept."""
    c = F.col(items) if isinstance(items, str) else items
    return F.filter(c, lambda t: ~is_item_id(t))


def parse_item_ids(baskets: DataFrame, items: str = "items", strict: bool = False,
                   out: str = "ids") -> DataFrame:
    """Replace tokens by their 64-bit ids, keeping order and repeats.

    Non-strict parsing drops bad tokens and counts them in ``n_dropped``;
    strict parsing fails the job on the first bad token.
    """
    if strict:
        ids = F.transform(items, to_item_id_strict)
        return baskets.withColumn(out, ids).withColumn("n_dropped", F.lit(0))
    ids = F.array_compact(F.transform(items, to_item_id))
    return baskets.withColumn(out, ids).withColumn(
        "n_dropped", (F.size(items) - F.size(ids)).cast("int")
    )


def dedupe_items(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Make every basket a set: nulls and later repeats removed, first-seen order kept.

    A null list becomes an empty one; ``n_removed`` counts what was dropped.
    """
    raw = F.coalesce(F.col(items), F.array().cast(baskets.schema[items].dataType))
    deduped = F.array_distinct(F.array_compact(raw))
    return baskets.withColumn("n_removed", (F.size(raw) - F.size(deduped)).cast("int")).withColumn(
        items, deduped
    )


def normalize_items(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Normalise every name (NFC, case fold, white space), dropping empties and repeats."""
    return baskets.withColumn(items, normalize_name_list(F.col(items)))


def format_patterns(baskets: DataFrame, items: str = "items", sep: str = " ") -> DataFrame:
    """The canonical pattern of each basket's item set and its number of distinct items."""
    raw = F.coalesce(F.col(items), F.array().cast(baskets.schema[items].dataType))
    distinct = F.array_distinct(F.array_compact(raw))
    return baskets.withColumn("pattern", F.array_join(sorted_as_strings(distinct), sep)).withColumn(
        "n_items", F.size(distinct).cast("int")
    )


def baskets_from_rows(
    rows: DataFrame, basket_cols: list[str], item: Column, keep: dict[str, Column] | None = None
) -> DataFrame:
    """Assemble one basket per ``basket_cols`` value from one-row-per-item input.

    ``items`` holds the distinct non-null values of ``item``; ``keep`` adds
    further per-basket aggregates. One shuffle, partially aggregated.
    """
    aggs = [F.collect_set(item).alias("items")]
    aggs += [c.alias(name) for name, c in (keep or {}).items()]
    return rows.groupBy(*basket_cols).agg(*aggs)
