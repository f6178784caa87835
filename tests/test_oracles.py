"""Every job with a reference SQL statement returns the same rows as DuckDB running it.

The tables are the mid-sized test folder; rows are compared as multisets,
floats to nine significant digits.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from basketmine.plans import maintenance, merchandising, orders, receipts, search, stored_baskets, text_lines
from basketmine.streaming import jobs as streaming
from basketmine.plans.oracles import ORACLE_SQL

from table_access import data_dir, duck

JOBS = {
    name: getattr(module, name)
    for module in (orders, receipts, merchandising, search, stored_baskets, text_lines, maintenance, streaming)
    for name in ORACLE_SQL
    # A module may also import an operator of the same name.
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
}


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}") if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    out: dict = {}
    for r in rows:
        k = tuple(_norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name):
    folder = data_dir(os.environ.get("BASKETMINE_TEST_SCALE", "sf0.01"))
    got = JOBS[name](spark, folder)
    expected = duck(folder, ORACLE_SQL[name])
    actual = [tuple(r) for r in got.collect()]
    exp_bag, act_bag = _bag(expected), _bag(actual)
    missing = {k: v for k, v in exp_bag.items() if act_bag.get(k) != v}
    extra = {k: v for k, v in act_bag.items() if exp_bag.get(k) != v}
    assert not missing and not extra, (
        f"{name}: {len(expected)} expected rows, {len(actual)} rows; "
        f"missing {list(missing.items())[:3]}, extra {list(extra.items())[:3]}"
    )
