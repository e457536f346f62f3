"""Star schema (dimensions and facts) and the warehouse reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfpulse.functions.dates import date_key
from mfpulse.functions.ordering import with_row_numbers
from mfpulse.functions.stats import is_number, nan_to_null, round_half_up
from mfpulse.operators.cleaning import MONTHLY_TABLES, flag_performance, with_valid_month
from mfpulse.sources.schemas import PERFORMANCE_METRICS

DIM_FUND_COLUMNS = ("amfi_code", "fund_house", "scheme_name", "category", "sub_category", "plan",
                    "launch_date", "benchmark", "expense_ratio_pct", "exit_load_pct", "min_sip_amount",
                    "min_lumpsum_amount", "fund_manager", "risk_category", "sebi_category_code")


def key_to_date(col) -> F.Column:
    """Date of an integer ``YYYYMMDD`` key."""
    return F.make_date((col / 10000).cast("int"), ((col / 100) % 100).cast("int"), (col % 100).cast("int"))


# -------------------------------------------------------------- dimensions

def dim_date(date_columns: list[DataFrame]) -> DataFrame:
    """One row per day from the earliest to the latest of the given dates.

    Each input is a one-column DataFrame of dates; only their bounds are
    aggregated (one partial row per task), then the calendar is generated.
    """
    bounds = None
    for frame in date_columns:
        col = F.col(frame.columns[0])
        part = frame.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
        bounds = part if bounds is None else bounds.unionByName(part)
    span = bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    d = F.col("d")
    return days.select(
        date_key(d).alias("date_key"),
        F.date_format(d, "yyyy-MM-dd").alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"))


def dim_fund(master: DataFrame) -> DataFrame:
    """First listing (smallest ``source_line``) of each fund; later re-listings ignored."""
    attrs = [c for c in DIM_FUND_COLUMNS if c != "amfi_code"]
    first = master.groupBy("amfi_code").agg(
        F.min_by(F.struct(*attrs), F.col("source_line")).alias("_first"))
    return first.select("amfi_code", *[F.col(f"_first.{c}").alias(c) for c in attrs])


# ------------------------------------------------------------------- facts

def fact_nav(filled_nav: DataFrame) -> DataFrame:
    return filled_nav.select("amfi_code", date_key(F.col("date")).alias("date_key"), "nav")


def fact_transactions(clean_tx: DataFrame) -> DataFrame:
    """Clean transactions numbered 1..N in arrival order, with a date key.

    The order is arrival time, then investor, fund, date, type and amount;
    the remaining columns break any further tie so ids are reproducible.
    """
    order = ["received_at", "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr",
             "state", "city", "city_tier", "age_group", "gender", "annual_income_lakh", "payment_mode",
             "kyc_status"]
    numbered = with_row_numbers(clean_tx, [F.col(c).asc() for c in order], "transaction_id", leave_out=["received_at"])
    return numbered.select(
        "transaction_id", "investor_id", "amfi_code", date_key(F.col("transaction_date")).alias("date_key"),
        "transaction_type", "amount_inr", "state", "city", "city_tier", "age_group", "gender",
        "annual_income_lakh", "payment_mode", "kyc_status")


def fact_performance(performance: DataFrame) -> DataFrame:
    return flagged_performance(flag_performance(performance))


def flagged_performance(flagged: DataFrame) -> DataFrame:
    return flagged.select("amfi_code", *PERFORMANCE_METRICS, "anomaly_flags")


def fact_aum(aum: DataFrame) -> DataFrame:
    return aum.select(date_key(F.col("date")).alias("date_key"), "fund_house", "aum_lakh_crore",
                      "aum_crore", "num_schemes")


def star_schema(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions and facts of the cleaned source tables, which carry filled NAVs and flagged performance."""
    dated = [sources["fund_master"].select("launch_date"), sources["portfolio_holdings"].select("portfolio_date"),
             sources["investor_transactions"].select("transaction_date"),
             *[sources[name].select("date") for name in ("nav_history", "aum_by_fund_house", "benchmark_indices")],
             *[with_valid_month(sources[name]).select("month_start") for name in MONTHLY_TABLES]]
    return {
        "dim_fund": dim_fund(sources["fund_master"]),
        "dim_date": dim_date(dated),
        "fact_nav": fact_nav(sources["nav_history"]),
        "fact_transactions": fact_transactions(sources["investor_transactions"]),
        "fact_performance": flagged_performance(sources["scheme_performance"]),
        "fact_aum": fact_aum(sources["aum_by_fund_house"]),
    }


# --------------------------------------------------------- warehouse queries

def _numbered_top(df: DataFrame, order: list, n: int, name: str = "rank") -> DataFrame:
    """First n rows in ``order`` (a distributed top-k) numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_schemes_by_aum(fact_perf: DataFrame, funds: DataFrame, n: int = 5) -> DataFrame:
    joined = fact_perf.select("amfi_code", "aum_crore").join(
        funds.select("amfi_code", "scheme_name", "fund_house"), "amfi_code")
    top = _numbered_top(joined, [F.col("aum_crore").desc_nulls_last(), F.col("amfi_code").asc()], n)
    return top.select("rank", "amfi_code", "scheme_name", "fund_house", "aum_crore")


def monthly_avg_nav(fact_nav_df: DataFrame) -> DataFrame:
    """Mean NAV (4 dp) and rows per month over calendar-filled NAV."""
    month = F.format_string("%04d-%02d", (F.col("date_key") / 10000).cast("int"),
                            ((F.col("date_key") / 100) % 100).cast("int"))
    return (fact_nav_df.groupBy(month.alias("month"))
            .agg(round_half_up(F.avg("nav"), 4).alias("avg_nav"), F.count(F.lit(1)).alias("nav_rows")))


def sip_yoy_growth(sip_valid: DataFrame) -> DataFrame:
    """Growth against the value 12 rows earlier (a bounded monthly series)."""
    w = Window.orderBy("month")
    prior = F.lag("sip_inflow_crore", 12).over(w)
    base = sip_valid.select("month", "sip_inflow_crore", prior.alias("prior_inflow_crore"))
    growth = F.when(F.col("prior_inflow_crore").isNotNull() & (F.col("prior_inflow_crore") != 0),
                    round_half_up(100 * (F.col("sip_inflow_crore") / F.col("prior_inflow_crore") - 1), 2))
    return base.withColumn("yoy_growth_pct", growth)


def _amount_summary(clean_tx: DataFrame, key: str) -> DataFrame:
    return clean_tx.groupBy(key).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount_inr").alias("total_amount_inr"),
        round_half_up(F.avg("amount_inr"), 2).alias("avg_amount_inr"))


def transactions_by_state(clean_tx: DataFrame) -> DataFrame:
    return _amount_summary(clean_tx, "state").orderBy(F.col("total_amount_inr").desc(), "state")


def transactions_by_type(clean_tx: DataFrame) -> DataFrame:
    return _amount_summary(clean_tx, "transaction_type")


def low_expense_funds(funds: DataFrame, below: float = 1.0) -> DataFrame:
    e = F.col("expense_ratio_pct")
    return (funds.filter(is_number(e) & (e < below))
            .select("amfi_code", "scheme_name", "fund_house", "expense_ratio_pct")
            .orderBy("expense_ratio_pct", "scheme_name", "amfi_code"))


def benchmark_outperformers(fact_perf: DataFrame, funds: DataFrame) -> DataFrame:
    r, b = F.col("return_3yr_pct"), F.col("benchmark_3yr_pct")
    joined = fact_perf.select("amfi_code", "return_3yr_pct", "benchmark_3yr_pct").join(
        funds.select("amfi_code", "scheme_name"), "amfi_code")
    return (joined.filter(is_number(r) & is_number(b) & (r > b))
            .select("amfi_code", "scheme_name", "return_3yr_pct", "benchmark_3yr_pct",
                    round_half_up(r - b, 2).alias("excess_return_pct")))


def aum_period_change(fact_aum_df: DataFrame) -> DataFrame:
    """Change since each house's previous report (houses partition the window)."""
    w = Window.partitionBy("fund_house").orderBy("date_key")
    base = fact_aum_df.distinct().select("fund_house", key_to_date(F.col("date_key")).alias("date"),
                                         "date_key", "aum_crore")
    prev = F.lag("aum_crore").over(w)
    staged = base.withColumn("prev_aum_crore", prev)
    change = F.col("aum_crore") - F.col("prev_aum_crore")
    pct = F.when(F.col("prev_aum_crore").isNotNull() & (F.col("prev_aum_crore") != 0),
                 round_half_up(100 * change / F.col("prev_aum_crore"), 2))
    return staged.select("fund_house", "date", "aum_crore", "prev_aum_crore",
                         change.alias("change_crore"), pct.alias("change_pct"))


def latest_nav(fact_nav_df: DataFrame, funds: DataFrame) -> DataFrame:
    latest = fact_nav_df.groupBy("amfi_code").agg(
        F.max("date_key").alias("_key"), F.max_by("nav", "date_key").alias("nav"))
    return (latest.join(funds.select("amfi_code", "scheme_name"), "amfi_code")
            .select("amfi_code", "scheme_name", key_to_date(F.col("_key")).alias("latest_date"), "nav"))


def category_avg_returns(fact_perf: DataFrame, funds: DataFrame) -> DataFrame:
    joined = fact_perf.select("amfi_code", "return_1yr_pct", "return_3yr_pct", "return_5yr_pct").join(
        funds.select("amfi_code", "category"), "amfi_code")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("scheme_count"),
        *[round_half_up(F.avg(nan_to_null(F.col(c))), 2).alias(f"avg_{c}")
          for c in ("return_1yr_pct", "return_3yr_pct", "return_5yr_pct")])
