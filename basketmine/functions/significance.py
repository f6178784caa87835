"""How likely chance alone explains that two items meet so often."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _build():
    small = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1.0, 30.0)))])

    def log_factorial(n):
        """ln(n!), by Stirling's series from 30 on."""
        m = np.maximum(n, 30.0)
        series = m * np.log(m) - m + 0.5 * np.log(2 * np.pi * m) + 1 / (12 * m) - 1 / (360 * m ** 3) + 1 / (1260 * m ** 5)
        return np.where(n < 30, small[np.minimum(n, 29).astype(int)], series)

    def log10_tail(n, a, b, ab):
        """log10 of the chance that ``a`` and ``b`` baskets drawn from ``n`` have at least ``ab`` in common."""
        n, a, b, ab = (np.asarray(v, dtype=float) for v in (n, a, b, ab))
        f = log_factorial
        first = f(a) + f(n - a) + f(b) + f(n - b) - f(n) - f(ab) - f(a - ab) - f(b - ab) - f(n - a - b + ab)
        # Later terms as multiples of the first, which may be too small for a double.
        total, term, x = np.ones_like(first), np.ones_like(first), ab.copy()
        while (term > total * 1e-17).any():
            term = term * (a - x) * (b - x) / ((x + 1) * (n - a - b + x + 1))
            total, x = total + term, x + 1
        return np.minimum((first + np.log(total)) / np.log(10), 0.0)

    @F.pandas_udf(T.DoubleType())
    def log10_chance(n: pd.Series, a: pd.Series, b: pd.Series, ab: pd.Series) -> pd.Series:
        return pd.Series(log10_tail(n, a, b, ab))

    return log10_tail, log10_chance


log10_tail, log10_chance = _build()
