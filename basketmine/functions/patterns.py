"""Support thresholds and canonical pattern strings.

The minimum count of a support fraction is ``max(floor_count, floor(n * f))``
computed in IEEE double arithmetic and rounded down, so 100 transactions at
0.29 give 28 (the product is 28.999999999999996). The test is inclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_count_value(n: int, fraction: float, floor_count: int = 1) -> int:
    """The minimum count for ``n`` transactions at ``fraction``, rounded down."""
    return max(int(floor_count), math.floor(float(n) * float(fraction)))


def min_count_col(n: Column, fraction: float, floor_count: int = 1) -> Column:
    """Column form of :func:`min_count_value` over a per-key transaction count."""
    return F.greatest(
        F.lit(int(floor_count)).cast("bigint"),
        F.floor(n.cast("double") * F.lit(float(fraction))).cast("bigint"),
    )


def sorted_as_strings(items: Column | str) -> Column:
    """Items cast to strings and sorted by code point (so ``"13"`` sorts before ``"3"``)."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_sort(F.transform(c, lambda x: x.cast("string")))


def pattern_string(items: Column | str, sep: str = " ") -> Column:
    """The canonical pattern: items sorted as strings by code point, joined by ``sep``."""
    return F.array_join(sorted_as_strings(items), sep)
