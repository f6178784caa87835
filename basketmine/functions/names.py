"""Normalising free-text names and queries so spelling variants compare equal.

A name is put in Unicode NFC, fully case folded, trimmed, and its inner runs
of white space collapse to one space. Spark has no built-in Unicode
normalisation, so this small helper runs as an Arrow-batched pandas UDF.

The helpers are built inside a factory so that Spark ships them to Python
workers by value; workers then need nothing of this package installed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _build():
    import unicodedata

    def normalize_text(s):
        """NFC, then full case folding, then white space trimmed and collapsed."""
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).casefold().split())

    def normalize_list(values):
        """Normalise every element, dropping nulls, empties and later repeats."""
        out = []
        seen = set()
        if values is None:
            return out
        for v in values:
            if v is None:
                continue
            n = " ".join(unicodedata.normalize("NFC", v).casefold().split())
            if n and n not in seen:
                seen.add(n)
                out.append(n)
        return out

    @F.pandas_udf(T.StringType())
    def normalize_name(s: pd.Series) -> pd.Series:
        return s.map(normalize_text, na_action="ignore")

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def normalize_name_list(s: pd.Series) -> pd.Series:
        return s.map(normalize_list)

    return normalize_text, normalize_list, normalize_name, normalize_name_list


normalize_text, normalize_list, normalize_name, normalize_name_list = _build()
