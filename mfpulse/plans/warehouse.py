"""Star-schema jobs and the warehouse reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mfpulse.operators import cleaning
from mfpulse.operators import warehouse as ops
from mfpulse.plans.base_sql import date_key_sql, half_up, with_base
from mfpulse.plans.context import FundData


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).dim_date


def dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).dim_fund


def fact_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).fact_nav


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).fact_transactions


def fact_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).fact_performance


def fact_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).fact_aum


def top_schemes_by_aum(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    data = FundData(spark, data_dir)
    return ops.top_schemes_by_aum(data.fact_performance, data.dim_fund, n)


def monthly_avg_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_avg_nav(FundData(spark, data_dir).fact_nav)


def sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    sip = cleaning.with_valid_month(FundData(spark, data_dir).raw.monthly_sip_inflows)
    return ops.sip_yoy_growth(sip)


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.transactions_by_state(FundData(spark, data_dir).transactions)


def low_expense_funds(spark: SparkSession, data_dir: str, below: float = 1.0) -> DataFrame:
    return ops.low_expense_funds(FundData(spark, data_dir).dim_fund, below)


def benchmark_outperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return ops.benchmark_outperformers(data.fact_performance, data.dim_fund)


def aum_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.aum_period_change(FundData(spark, data_dir).fact_aum)


def transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.transactions_by_type(FundData(spark, data_dir).transactions)


def latest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return ops.latest_nav(data.fact_nav, data.dim_fund)


def category_avg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return ops.category_avg_returns(data.fact_performance, data.dim_fund)


_DATE_SPAN = r"""
date_bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT launch_date AS d FROM fund_master
    UNION ALL SELECT date FROM nav_clean
    UNION ALL SELECT transaction_date FROM tx
    UNION ALL SELECT portfolio_date FROM portfolio_holdings
    UNION ALL SELECT date FROM aum_by_fund_house
    UNION ALL SELECT date FROM benchmark_indices
    UNION ALL SELECT month_start FROM valid_sip
    UNION ALL SELECT month_start FROM valid_folios
    UNION ALL SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) FROM category_inflows
      WHERE regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$'))
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM date_bounds)
"""

DIM_DATE_SQL = with_base(f"""
SELECT {date_key_sql('d')} AS date_key, strftime(d, '%Y-%m-%d') AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_of_week, CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM days
""", _DATE_SPAN)

DIM_FUND_SQL = with_base("SELECT * FROM dim_fund")

FACT_NAV_SQL = with_base(f"SELECT amfi_code, {date_key_sql('date')} AS date_key, nav FROM nav_filled")

FACT_TRANSACTIONS_SQL = with_base(f"""
SELECT row_number() OVER (ORDER BY received_at NULLS FIRST, investor_id NULLS FIRST, amfi_code NULLS FIRST,
         transaction_date NULLS FIRST, transaction_type NULLS FIRST, amount_inr NULLS FIRST, state NULLS FIRST,
         city NULLS FIRST, city_tier NULLS FIRST, age_group NULLS FIRST, gender NULLS FIRST,
         annual_income_lakh NULLS FIRST, payment_mode NULLS FIRST, kyc_status NULLS FIRST) AS transaction_id,
       investor_id, amfi_code, {date_key_sql('transaction_date')} AS date_key, transaction_type, amount_inr,
       state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode, kyc_status
FROM tx
""")

_METRICS = ("return_1yr_pct, return_3yr_pct, return_5yr_pct, benchmark_3yr_pct, alpha, beta, sharpe_ratio, "
            "sortino_ratio, std_dev_ann_pct, max_drawdown_pct, aum_crore, expense_ratio_pct, morningstar_rating")

FACT_PERFORMANCE_SQL = with_base(f"SELECT amfi_code, {_METRICS}, anomaly_flags FROM perf_flagged")

FACT_AUM_SQL = with_base(f"""
SELECT {date_key_sql('date')} AS date_key, fund_house, aum_lakh_crore, aum_crore, num_schemes FROM aum_by_fund_house
""")

TOP_SCHEMES_BY_AUM_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY p.aum_crore DESC NULLS LAST, p.amfi_code) AS INTEGER) AS rank,
       p.amfi_code, f.scheme_name, f.fund_house, p.aum_crore
FROM perf_flagged p JOIN dim_fund f USING (amfi_code)
ORDER BY p.aum_crore DESC NULLS LAST, p.amfi_code LIMIT 5
""")

MONTHLY_AVG_NAV_SQL = with_base(f"""
SELECT strftime(date, '%Y-%m') AS month, {half_up('avg(nav)', 4)} AS avg_nav, count(*) AS nav_rows
FROM nav_filled GROUP BY 1
""")

SIP_YOY_GROWTH_SQL = with_base(f"""
SELECT month, sip_inflow_crore, prior_inflow_crore,
       CASE WHEN prior_inflow_crore IS NOT NULL AND prior_inflow_crore <> 0
            THEN {half_up('100 * (sip_inflow_crore / prior_inflow_crore - 1)', 2)} END AS yoy_growth_pct
FROM (SELECT month, sip_inflow_crore, lag(sip_inflow_crore, 12) OVER (ORDER BY month) AS prior_inflow_crore
      FROM valid_sip)
""")

_AMOUNT_SUMMARY = "count(*) AS transactions, CAST(sum(amount_inr) AS BIGINT) AS total_amount_inr, " \
                  f"{half_up('avg(amount_inr)', 2)} AS avg_amount_inr"

TRANSACTIONS_BY_STATE_SQL = with_base(f"SELECT state, {_AMOUNT_SUMMARY} FROM tx GROUP BY state")

TRANSACTIONS_BY_TYPE_SQL = with_base(f"SELECT transaction_type, {_AMOUNT_SUMMARY} FROM tx GROUP BY transaction_type")

LOW_EXPENSE_FUNDS_SQL = with_base("""
SELECT amfi_code, scheme_name, fund_house, expense_ratio_pct FROM dim_fund
WHERE (isfinite(expense_ratio_pct) OR isinf(expense_ratio_pct)) AND expense_ratio_pct < 1.0
""")

BENCHMARK_OUTPERFORMERS_SQL = with_base(f"""
SELECT p.amfi_code, f.scheme_name, p.return_3yr_pct, p.benchmark_3yr_pct,
       {half_up('p.return_3yr_pct - p.benchmark_3yr_pct', 2)} AS excess_return_pct
FROM perf_flagged p JOIN dim_fund f USING (amfi_code)
WHERE (isfinite(p.return_3yr_pct) OR isinf(p.return_3yr_pct)) AND (isfinite(p.benchmark_3yr_pct) OR isinf(p.benchmark_3yr_pct)) AND p.return_3yr_pct > p.benchmark_3yr_pct
""")

AUM_PERIOD_CHANGE_SQL = with_base(f"""
SELECT fund_house, date, aum_crore, prev_aum_crore, aum_crore - prev_aum_crore AS change_crore,
       CASE WHEN prev_aum_crore IS NOT NULL AND prev_aum_crore <> 0
            THEN {half_up('100.0 * (aum_crore - prev_aum_crore) / prev_aum_crore', 2)} END AS change_pct
FROM (SELECT fund_house, date, aum_crore,
             lag(aum_crore) OVER (PARTITION BY fund_house ORDER BY date) AS prev_aum_crore
      FROM (SELECT DISTINCT date, fund_house, aum_lakh_crore, aum_crore, num_schemes FROM aum_by_fund_house))
""")

LATEST_NAV_SQL = with_base("""
SELECT n.amfi_code, f.scheme_name, max(n.date) AS latest_date, arg_max(n.nav, n.date) AS nav
FROM nav_filled n JOIN dim_fund f USING (amfi_code) GROUP BY n.amfi_code, f.scheme_name
""")

CATEGORY_AVG_RETURNS_SQL = with_base(f"""
SELECT f.category, count(*) AS scheme_count,
       {half_up('avg(CASE WHEN (isfinite(p.return_1yr_pct) OR isinf(p.return_1yr_pct)) THEN p.return_1yr_pct END)', 2)} AS avg_return_1yr_pct,
       {half_up('avg(CASE WHEN (isfinite(p.return_3yr_pct) OR isinf(p.return_3yr_pct)) THEN p.return_3yr_pct END)', 2)} AS avg_return_3yr_pct,
       {half_up('avg(CASE WHEN (isfinite(p.return_5yr_pct) OR isinf(p.return_5yr_pct)) THEN p.return_5yr_pct END)', 2)} AS avg_return_5yr_pct
FROM perf_flagged p JOIN dim_fund f USING (amfi_code) GROUP BY f.category
""")
