"""Splitting transaction lines into tokens and validating integer item ids.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid item id is a run of ASCII digits whose value fits a signed 64-bit integer.
ID_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(value: Column | str, pattern: str = " ") -> Column:
    """Split at every match of ``pattern`` and drop every empty token."""
    return F.array_remove(F.split(_col(value), pattern, -1), "")


def split_tokens_keep_empty(value: Column | str, pattern: str = " ") -> Column:
    """Split the way the JVM's ``String.split(regex)`` does.

    Trailing empty tokens are removed while leading and inner ones stay; an
    empty line gives ``[""]`` and a line made only of separators gives ``[]``.
    """
    v = _col(value)
    parts = F.split(v, pattern, -1)
    nonempty_from_end = F.array_position(F.transform(F.reverse(parts), lambda t: t != ""), True)
    kept = F.when(
        nonempty_from_end == 0, F.array().cast("array<string>")
    ).otherwise(F.slice(parts, 1, F.size(parts) - nonempty_from_end + 1))
    return F.when(v == "", F.array(F.lit(""))).otherwise(kept)


def is_item_id(token: Column | str) -> Column:
    """True when the token is ASCII digits only and fits a signed 64-bit integer."""
    t = _col(token)
    return t.rlike(ID_DIGITS) & t.try_cast("bigint").isNotNull()


def to_item_id(token: Column | str) -> Column:
    """The 64-bit value of a valid token (leading zeros ignored), else null."""
    t = _col(token)
    return F.when(is_item_id(t), t.try_cast("bigint"))


def to_item_id_strict(token: Column | str) -> Column:
    """The 64-bit value of a token; a token that is not a valid id fails the job."""
    t = _col(token)
    return F.when(is_item_id(t), t.try_cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("not a 64-bit item id: "), t)).cast("bigint")
    )
