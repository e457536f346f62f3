"""Risk, investor and portfolio analytics jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.functions.stats import SIMPLE_DAILY_RF
from mfpulse.operators import cleaning, investors, portfolio, positions, risk
from mfpulse.plans.base_sql import with_base
from mfpulse.plans.context import FundData
from mfpulse.plans.performance import STUDY_CTES


def var_cvar(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).var


def rolling_sharpe(spark: SparkSession, data_dir: str, window: int = 90, funds: Sequence[int] | None = None) -> DataFrame:
    """``funds`` are fund codes; the default is all of them."""
    returns = FundData(spark, data_dir).observed_returns
    return risk.rolling_sharpe(returns if funds is None else returns.filter(F.col("amfi_code").isin(*funds)), window)


def sharpe_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).sharpe_by_scheme


def fund_recommendation(spark: SparkSession, data_dir: str, appetite: str = "High", limit: int = 3) -> DataFrame:
    return risk.recommend_funds(FundData(spark, data_dir).sharpe_by_scheme, appetite, limit)


def fund_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return risk.fund_risk_profile(data.dim_fund, data.var, data.sharpe_by_scheme, data.max_drawdown, data.hhi)


def sector_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).hhi


def investor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return investors.investor_cohorts(data.transactions, data.dim_fund)


def sip_continuity(spark: SparkSession, data_dir: str, min_sips: int = 6, gap_days: int = 35) -> DataFrame:
    return investors.sip_continuity(FundData(spark, data_dir).transactions, min_sips, gap_days)


def sip_continuity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return investors.sip_continuity_summary(FundData(spark, data_dir).continuity)


def investor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return investors.investor_summary(data.transactions, data.continuity)


def fund_flow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return investors.fund_flow_by_month(FundData(spark, data_dir).transactions)


def fund_flow_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly concentration of investor inflows across funds: top fund share and Herfindahl index."""
    flows = investors.fund_flow_by_month(FundData(spark, data_dir).transactions)
    return investors.fund_flow_concentration(flows)


def approx_distinct_investors_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return investors.approx_distinct_investors_by_state(FundData(spark, data_dir).transactions)


def investor_capital_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each investor holds in each fund, its cost and value, and the gains of sales, oldest units first."""
    data = FundData(spark, data_dir)
    return positions.investor_capital_gains(data.transactions, data.nav_filled)


def sip_plan_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The money-weighted annual return of each investor's SIP instalments in a fund."""
    data = FundData(spark, data_dir)
    return positions.sip_plan_return(data.transactions, data.nav_filled)


def sip_miss_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which regular SIP investors are likely to miss an instalment, to reach them before they stop."""
    return positions.sip_miss_forecast(FundData(spark, data_dir).transactions)


def nav_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected NAVs, and the units owed to the accounts of investors who dealt on them."""
    data = FundData(spark, data_dir)
    return cleaning.nav_restatement_impact(data.raw.nav_history, data.transactions)


def coheld_fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far funds bought by the same investors hold the same stocks."""
    data = FundData(spark, data_dir)
    return portfolio.coheld_fund_overlap(data.transactions, data.raw.portfolio_holdings)


ANALYTICS_CTES = STUDY_CTES + f""",
labels AS (SELECT DISTINCT amfi_code, scheme_name, risk_grade FROM scheme_performance),
var_q AS (SELECT amfi_code, quantile_cont(daily_return, 0.05) AS v, count(*) AS n, min(date) AS s, max(date) AS e
          FROM obs_returns GROUP BY amfi_code),
var_t AS (SELECT q.amfi_code, avg(r.daily_return) AS cv, count(*) AS tn
          FROM var_q q JOIN obs_returns r ON r.amfi_code = q.amfi_code AND r.daily_return <= q.v GROUP BY q.amfi_code),
var_report AS (
  SELECT q.amfi_code, l.scheme_name, l.risk_grade, 95.0::DOUBLE AS var_confidence_pct,
         100 * q.v AS var_95_daily_return_pct, 100 * t.cv AS cvar_95_daily_return_pct, q.n AS observations,
         t.tn AS tail_observations, q.s AS start_date, q.e AS end_date
  FROM var_q q JOIN var_t t USING (amfi_code) LEFT JOIN labels l USING (amfi_code)
),
scheme_stats AS (
  SELECT amfi_code, avg(daily_return) AS daily_return_mean,
         CASE WHEN count(*) < 2 THEN NULL WHEN min(daily_return) = max(daily_return) THEN 0.0
              ELSE stddev_samp(daily_return) END AS daily_return_std,
         count(*) AS return_observations
  FROM obs_returns GROUP BY amfi_code
),
scheme_sharpe AS (
  SELECT s.amfi_code, s.daily_return_mean, s.daily_return_std, s.return_observations,
         CASE WHEN s.daily_return_std <> 0 THEN (s.daily_return_mean - {SIMPLE_DAILY_RF!r}) / s.daily_return_std * sqrt(252) END
           AS sharpe_ratio_daily,
         l.scheme_name, l.risk_grade
  FROM scheme_stats s LEFT JOIN labels l USING (amfi_code)
),
hhi_valid AS (
  SELECT DISTINCT * FROM portfolio_holdings WHERE sector IS NOT NULL AND (isfinite(weight_pct) OR isinf(weight_pct))
),
hhi_sectors AS (SELECT amfi_code, sector, sum(weight_pct) AS w, count(*) AS n FROM hhi_valid GROUP BY 1, 2),
hhi_funds AS (SELECT amfi_code, sum(w * w) AS hhi, count(*) AS sector_count, sum(n) AS holdings_count,
                     sum(w) AS disclosed_weight_pct FROM hhi_sectors GROUP BY amfi_code),
hhi AS (
  SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, h.hhi,
         coalesce(h.sector_count, 0) AS sector_count, CAST(coalesce(h.holdings_count, 0) AS BIGINT) AS holdings_count,
         h.disclosed_weight_pct,
         CASE WHEN h.holdings_count IS NOT NULL THEN 'Holdings available' ELSE 'No holdings rows' END AS coverage_status
  FROM dim_fund f LEFT JOIN hhi_funds h USING (amfi_code)
  WHERE lower(f.category) = 'equity'
),
sip_rows AS (SELECT investor_id, transaction_date AS d FROM tx WHERE transaction_type = 'SIP'),
continuity AS (
  SELECT investor_id, count(*) AS sip_transaction_count, min(d) AS first_sip_date, max(d) AS last_sip_date,
         avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days,
         CASE WHEN avg(gap) > 35 THEN 'At-risk' ELSE 'Continuing' END AS continuity_status
  FROM (SELECT investor_id, d, d - lag(d) OVER (PARTITION BY investor_id ORDER BY d) AS gap FROM sip_rows)
  GROUP BY investor_id HAVING count(*) >= 6
)
"""

VAR_CVAR_SQL = with_base("SELECT * FROM var_report", ANALYTICS_CTES)

ROLLING_SHARPE_SQL = with_base("""
SELECT amfi_code, date, daily_return,
       CASE WHEN n = 90 AND mn <> mx AND s <> 0 THEN m / s * sqrt(252) END AS rolling_sharpe_90d
FROM (SELECT *, count(*) OVER w AS n, avg(daily_return) OVER w AS m, stddev_samp(daily_return) OVER w AS s,
             min(daily_return) OVER w AS mn, max(daily_return) OVER w AS mx
      FROM obs_returns WINDOW w AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW))
""")

SHARPE_BY_SCHEME_SQL = with_base("SELECT * FROM scheme_sharpe", ANALYTICS_CTES)

FUND_RECOMMENDATION_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY sharpe_ratio_daily DESC NULLS LAST, scheme_name NULLS LAST, amfi_code) AS INTEGER) AS rank,
       amfi_code, scheme_name, risk_grade, sharpe_ratio_daily, daily_return_mean, daily_return_std, return_observations
FROM scheme_sharpe WHERE risk_grade IN ('Moderately High', 'High', 'Very High')
ORDER BY sharpe_ratio_daily DESC NULLS LAST, scheme_name NULLS LAST, amfi_code LIMIT 3
""", ANALYTICS_CTES)

FUND_RISK_PROFILE_SQL = with_base("""
SELECT f.amfi_code, f.scheme_name, f.risk_category, v.var_95_daily_return_pct, v.cvar_95_daily_return_pct,
       s.sharpe_ratio_daily, m.max_drawdown, h.hhi
FROM dim_fund f LEFT JOIN var_report v USING (amfi_code) LEFT JOIN scheme_sharpe s USING (amfi_code)
LEFT JOIN mdd m USING (amfi_code) LEFT JOIN hhi h USING (amfi_code)
""", ANALYTICS_CTES)

SECTOR_HHI_SQL = with_base("SELECT * FROM hhi", ANALYTICS_CTES)

INVESTOR_COHORTS_SQL = with_base("""
SELECT CAST(c.cohort_year AS INTEGER) AS cohort_year, c.investor_count, c.avg_sip_amount_inr, c.total_invested_inr,
       c.investment_transactions, b.scheme_name AS top_sip_fund, b.amfi_code, b.n AS sip_transaction_count
FROM cohort_stats c LEFT JOIN cohort_best b USING (cohort_year)
""", """
investor_years AS (SELECT investor_id, year(min(transaction_date)) AS cohort_year FROM tx GROUP BY investor_id),
cohort_stats AS (
  SELECT i.cohort_year, count(DISTINCT t.investor_id) AS investor_count,
         avg(t.amount_inr) FILTER (WHERE t.transaction_type = 'SIP') AS avg_sip_amount_inr,
         CAST(sum(t.amount_inr) FILTER (WHERE t.transaction_type IN ('SIP', 'Lumpsum')) AS BIGINT) AS total_invested_inr,
         count(*) FILTER (WHERE t.transaction_type IN ('SIP', 'Lumpsum')) AS investment_transactions
  FROM tx t JOIN investor_years i USING (investor_id) GROUP BY i.cohort_year
),
cohort_funds AS (
  SELECT i.cohort_year, t.amfi_code, count(*) AS n FROM tx t JOIN investor_years i USING (investor_id)
  WHERE t.transaction_type = 'SIP' GROUP BY 1, 2
),
cohort_best AS (
  SELECT cohort_year, amfi_code, scheme_name, n FROM (
    SELECT c.*, f.scheme_name,
           row_number() OVER (PARTITION BY c.cohort_year ORDER BY c.n DESC, f.scheme_name NULLS LAST, c.amfi_code) AS rn
    FROM cohort_funds c LEFT JOIN dim_fund f USING (amfi_code)) WHERE rn = 1
)
""")

SIP_CONTINUITY_SQL = with_base("SELECT * FROM continuity", ANALYTICS_CTES)

SIP_CONTINUITY_SUMMARY_SQL = with_base("""
SELECT count(*) AS eligible_investors, count(*) FILTER (WHERE continuity_status = 'At-risk') AS at_risk_investors,
       count(*) FILTER (WHERE continuity_status = 'Continuing') AS continuing_investors,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE continuity_status = 'Continuing') / count(*) END
         AS continuity_rate_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE continuity_status = 'At-risk') / count(*) END
         AS at_risk_pct
FROM continuity
""", ANALYTICS_CTES)

INVESTOR_SUMMARY_SQL = with_base("""
SELECT t.investor_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CAST(year(min(transaction_date)) AS INTEGER) AS cohort_year,
       count(*) FILTER (WHERE transaction_type = 'SIP') AS sip_count,
       CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'SIP'), 0) AS BIGINT) AS sip_amount_inr,
       count(*) FILTER (WHERE transaction_type = 'Lumpsum') AS lumpsum_count,
       CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Lumpsum'), 0) AS BIGINT) AS lumpsum_amount_inr,
       count(*) FILTER (WHERE transaction_type = 'Redemption') AS redemption_count,
       CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS BIGINT) AS redemption_amount_inr,
       CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0)
            - coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS BIGINT) AS net_invested_inr,
       count(DISTINCT amfi_code) AS funds, any_value(c.continuity_status) AS continuity_status
FROM tx t LEFT JOIN continuity c USING (investor_id) GROUP BY t.investor_id
""", ANALYTICS_CTES)

FUND_FLOW_BY_MONTH_SQL = with_base("""
SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'SIP'), 0) AS BIGINT) AS sip_inflow_inr,
       CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Lumpsum'), 0) AS BIGINT) AS lumpsum_inflow_inr,
       CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS BIGINT) AS redemption_outflow_inr,
       CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0)
            - coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS BIGINT) AS net_flow_inr,
       count(*) AS transactions
FROM tx GROUP BY 1, 2
""")

FUND_FLOW_CONCENTRATION_SQL = with_base("""
SELECT month, count(*) AS funds, CAST(sum(inflow) AS BIGINT) AS inflow_inr,
       arg_min(amfi_code, (-inflow, amfi_code)) AS top_fund, max(inflow) AS top_fund_inflow_inr,
       100.0 * max(inflow) / CAST(sum(inflow) AS DOUBLE) AS top_fund_share_pct,
       10000.0 * sum(CAST(inflow AS DOUBLE) * inflow) / (CAST(sum(inflow) AS DOUBLE) * CAST(sum(inflow) AS DOUBLE))
         AS flow_hhi
FROM (SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             CAST(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')) AS BIGINT) AS inflow
      FROM tx GROUP BY 1, 2)
WHERE inflow > 0
GROUP BY month
""")

NAV_RESTATEMENT_IMPACT_SQL = with_base("""
SELECT v.amfi_code, v.date, v.first_nav, v.final_nav, v.corrected_at, count(t.amount_inr) AS transactions,
       CAST(coalesce(sum(t.amount_inr) FILTER (WHERE t.transaction_type <> 'Redemption'), 0) AS BIGINT) AS purchases_inr,
       CAST(coalesce(sum(t.amount_inr) FILTER (WHERE t.transaction_type = 'Redemption'), 0) AS BIGINT) AS redemptions_inr,
       coalesce(sum(CASE t.transaction_type WHEN 'Redemption' THEN -t.amount_inr ELSE t.amount_inr END), 0)
         * (1 / v.final_nav - 1 / v.first_nav) AS units_due
FROM restated v LEFT JOIN tx t ON t.amfi_code = v.amfi_code AND t.transaction_date BETWEEN v.date AND v.last_day
GROUP BY v.amfi_code, v.date, v.first_nav, v.final_nav, v.corrected_at
""", """
first_versions AS (
  SELECT amfi_code, date, arg_min(nav, published_at) AS first_nav FROM nav_usable
  WHERE nav > 0 AND amfi_code IS NOT NULL AND date IS NOT NULL GROUP BY amfi_code, date
),
last_versions AS (
  SELECT amfi_code, date, max(published_at) AS corrected_at FROM nav_usable
  WHERE nav IS NOT NULL AND amfi_code IS NOT NULL AND date IS NOT NULL GROUP BY amfi_code, date
),
restated AS (
  SELECT s.amfi_code, s.obs_date AS date, f.first_nav, s.nav AS final_nav, l.corrected_at,
         CAST(s.obs_date + CAST(s.span_days - 1 AS INTEGER) AS DATE) AS last_day
  FROM nav_spans s JOIN first_versions f ON f.amfi_code = s.amfi_code AND f.date = s.obs_date
  JOIN last_versions l ON l.amfi_code = s.amfi_code AND l.date = s.obs_date
  WHERE f.first_nav <> s.nav
)
""")

COHELD_FUND_OVERLAP_SQL = with_base("""
SELECT p.fund_a, p.fund_b, p.common_investors, count(b.stock_symbol) AS common_stocks,
       coalesce(sum(least(a.weight_pct, b.weight_pct)) FILTER (WHERE b.stock_symbol IS NOT NULL), 0) AS overlap_pct
FROM coheld p JOIN disclosed a ON a.amfi_code = p.fund_a
LEFT JOIN disclosed b ON b.amfi_code = p.fund_b AND b.stock_symbol = a.stock_symbol
GROUP BY p.fund_a, p.fund_b, p.common_investors
""", """
disclosed AS (SELECT DISTINCT amfi_code, stock_symbol, weight_pct FROM portfolio_holdings
              WHERE weight_pct IS NOT NULL AND (isfinite(weight_pct) OR isinf(weight_pct))),
buyers AS (SELECT DISTINCT investor_id, amfi_code FROM tx WHERE transaction_type IN ('SIP', 'Lumpsum')
           AND amfi_code IN (SELECT amfi_code FROM disclosed)),
coheld AS (SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b, count(*) AS common_investors
           FROM buyers a JOIN buyers b ON a.investor_id = b.investor_id AND a.amfi_code < b.amfi_code GROUP BY 1, 2)
""")
