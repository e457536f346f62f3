"""Sources and sinks: exact round trips and versioned publication."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from mfpulse.sources.exports import dataset_name
from mfpulse.sources.schemas import RAW_TABLES
from mfpulse.sources.tables import read_table

TEXT_SAFE = ("fund_master", "aum_by_fund_house", "benchmark_indices", "monthly_sip_inflows", "category_inflows",
             "industry_folio_count", "portfolio_holdings")


def test_dataset_names_drop_numeric_prefix():
    assert dataset_name("01_fund_master") == "fund_master"
    assert dataset_name("10-benchmark_indices") == "benchmark_indices"
    assert dataset_name("nav_history") == "nav_history"
    assert len(RAW_TABLES) == 11


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "fund_master")
