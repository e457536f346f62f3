"""Runs over tables without faults: a load publishes, and a full refresh reaches its last stage."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mfpulse.plans import runs
from mfpulse.sources.schemas import RAW_TABLES
from mfpulse.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sound(spark):
    """The smallest tables without the rows that break a key or a rule of the star schema."""
    source, folder = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="sound-")
    tables = {name: read_table(spark, source, name) for name in RAW_TABLES}
    sane = "expense_ratio_pct between 0.1 and 2.5"
    tables["fund_master"] = tables["fund_master"].where(F.expr(sane))
    codes = tables["fund_master"].select("amfi_code").distinct()
    for name in ("investor_transactions", "scheme_performance", "nav_history", "portfolio_holdings"):
        tables[name] = tables[name].join(codes, "amfi_code", "left_semi")
    tables["investor_transactions"] = tables["investor_transactions"].where("try_cast(amount_inr as double) >= 1")
    rated = tables["scheme_performance"].where(f"{sane} and morningstar_rating between 1 and 5")
    tables["scheme_performance"] = rated.na.drop().dropDuplicates(["amfi_code"])
    tables["aum_by_fund_house"] = tables["aum_by_fund_house"].distinct()
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_lost_rows_stop_a_load():
    runs.reconcile_counts({"a": 3, "b": 0}, {"a": 3, "b": 0})
    with pytest.raises(runs.RunFailed, match=r"'b': \(5, 4\)"):
        runs.reconcile_counts({"a": 3, "b": 5}, {"a": 3, "b": 4})


def test_full_refresh_reaches_the_last_stage(spark, sound, tmp_path):
    stages = {r.stage: r for r in runs.full_refresh_run(spark, sound, f"{tmp_path}/run").collect()}
    assert {s: (r.status, r.detail if r.status != "ok" else None) for s, r in stages.items()} == dict.fromkeys(
        ("source_profile", "clean_and_load", "analytics", "performance", "dashboard"), ("ok", None))
    for report in ("fund_scorecard", "tracking_error", "rebased_comparison"):
        assert spark.read.option("header", True).csv(f"{stages['performance'].path}/{report}").count() > 0
    assert spark.read.option("header", True).csv(f"{stages['dashboard'].path}/scorecard_top10").count() > 0
