"""Every job that has a relational definition matches it, on the regular
tables and on the copy with NULLs, repeated rows and repeated keys."""

import importlib
import inspect

import pytest

from tests.duckdb_check import assert_same

PLAN_MODULES = ("cleaning", "warehouse", "performance", "analytics", "dashboard", "quality", "runs")


def _pairs():
    pairs = []
    for name in PLAN_MODULES:
        try:
            module = importlib.import_module(f"mfpulse.plans.{name}")
        except ModuleNotFoundError:
            continue
        for fname, func in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{fname.upper()}_SQL", None)
            if sql and func.__module__ == module.__name__:
                pairs.append(pytest.param(func, sql, id=fname))
    return pairs


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_sql_regular(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_sql_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
