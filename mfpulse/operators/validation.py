"""Validation reports and strict checks over the cleaning results.

Cleaning itself never fails on a bad value: rejected rows are set aside
with a reason.  These helpers turn the same rules into an error report (a
DataFrame of failing values and their row counts) and into strict checks
that raise with at most ten examples, fetched with a bounded ``limit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfpulse.operators import cleaning

ERROR_SCHEMA_COLUMNS = ("check", "value", "rows")


class DataValidationError(ValueError):
    """Input values break a cleaning rule."""


def cleaning_errors(transactions: DataFrame, performance: DataFrame, monthly: dict[str, DataFrame]) -> DataFrame:
    """Every value that a cleaning rule cannot accept, with how many rows carry it."""
    dates = cleaning.parse_transaction_dates(transactions).filter(
        F.col("raw_value").isNotNull() & ~F.col("parseable")).select(
        F.lit("transaction_date").alias("check"), F.col("raw_value").alias("value"), "rows")
    months = cleaning.normalize_month(monthly).filter(F.col("month").isNull()).select(
        F.concat(F.lit("month:"), F.col("table_name")).alias("check"), F.col("raw_month").alias("value"), "rows")
    categories = cleaning.normalize_categories(transactions).filter(F.col("canonical").isNull()).select(
        F.col("column_name").alias("check"), F.col("raw_value").alias("value"), "rows")
    numeric = cleaning.validate_numeric(performance).filter(~F.col("valid")).select(
        F.lit("numeric").alias("check"), F.col("column_name").alias("value"), F.col("invalid_values").alias("rows"))
    return dates.unionByName(months).unionByName(categories).unionByName(numeric)


def raise_on_errors(errors: DataFrame, limit: int = 10) -> None:
    """Raise with up to ``limit`` examples when the error report has rows."""
    examples = errors.limit(limit).collect()
    if examples:
        shown = "; ".join(f"{r['check']}={r['value']!r} ({r['rows']} rows)" for r in examples)
        raise DataValidationError(f"values break cleaning rules, e.g. {shown}")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (reads at most one row); returns ``df``."""
    if not df.limit(1).collect():
        raise DataValidationError(f"{what} is empty")
    return df
