"""Jobs behind the dashboard tiles and charts and the report leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mfpulse.operators import reporting as ops
from mfpulse.plans.analytics import ANALYTICS_CTES
from mfpulse.plans.base_sql import with_base
from mfpulse.plans.context import FundData


def industry_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = FundData(spark, data_dir).raw
    return ops.industry_kpis(raw.aum_by_fund_house, raw.monthly_sip_inflows, raw.industry_folio_count)


def aum_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.aum_trend(FundData(spark, data_dir).raw.aum_by_fund_house)


def aum_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.aum_year_end(FundData(spark, data_dir).raw.aum_by_fund_house)


def aum_latest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.aum_latest_ranking(FundData(spark, data_dir).raw.aum_by_fund_house)


def fund_screen(spark: SparkSession, data_dir: str, house=None, category=None, plan=None) -> DataFrame:
    data = FundData(spark, data_dir)
    return ops.fund_screen(data.performance, data.dim_fund, house, category, plan)


def scorecard_view(spark: SparkSession, data_dir: str, house=None, category=None, plan=None, n=10) -> DataFrame:
    return ops.scorecard_view(FundData(spark, data_dir).scorecard, house, category, plan, n)


def _indexed_nav(data: FundData, funds: Sequence[int] | None, years: int | None) -> DataFrame:
    selection = (ops.default_nav_selection(data.screen) if funds is None else
                 data.spark.createDataFrame([(code,) for code in funds], "amfi_code bigint"))
    return ops.indexed_nav(data.nav_filled, selection, data.dim_fund, years)


def indexed_nav(spark: SparkSession, data_dir: str, funds: Sequence[int] | None = None,
                years: int | None = 3) -> DataFrame:
    """``funds`` are fund codes; the default is the five with the highest reported 3-year return."""
    return _indexed_nav(FundData(spark, data_dir), funds, years)


def indexed_benchmarks(spark: SparkSession, data_dir: str, names: Sequence[str] = ("NIFTY50", "NIFTY100"),
                       funds: Sequence[int] | None = None, years: int | None = 3) -> DataFrame:
    """Indices over the window that :func:`indexed_nav` shows for the same funds and years."""
    data = FundData(spark, data_dir)
    return ops.indexed_benchmarks(data.raw.benchmark_indices, ops.nav_window(_indexed_nav(data, funds, years)), names)


def investor_kpis(spark: SparkSession, data_dir: str, states=None, ages=None, tiers=None) -> DataFrame:
    filtered = ops.filter_investors(FundData(spark, data_dir).transactions, states, ages, tiers)
    return ops.investor_kpis(filtered)


def sip_by_state(spark: SparkSession, data_dir: str, n: int = 15, states=None, ages=None, tiers=None) -> DataFrame:
    filtered = ops.filter_investors(FundData(spark, data_dir).transactions, states, ages, tiers)
    return ops.sip_by_state(filtered, n)


def transaction_mix(spark: SparkSession, data_dir: str, states=None, ages=None, tiers=None) -> DataFrame:
    filtered = ops.filter_investors(FundData(spark, data_dir).transactions, states, ages, tiers)
    return ops.transaction_mix(filtered)


def avg_sip_by_age(spark: SparkSession, data_dir: str, states=None, ages=None, tiers=None) -> DataFrame:
    filtered = ops.filter_investors(FundData(spark, data_dir).transactions, states, ages, tiers)
    return ops.avg_sip_by_age(filtered)


def sip_box_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sip_box_by_age(FundData(spark, data_dir).transactions)


def monthly_volume_by_type(spark: SparkSession, data_dir: str, states=None, ages=None, tiers=None) -> DataFrame:
    filtered = ops.filter_investors(FundData(spark, data_dir).transactions, states, ages, tiers)
    return ops.monthly_volume_by_type(filtered)


def monthly_volume_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_volume_dense(FundData(spark, data_dir).transactions)


def sip_vs_index(spark: SparkSession, data_dir: str, index: str = "NIFTY50") -> DataFrame:
    raw = FundData(spark, data_dir).raw
    return ops.sip_vs_index(raw.monthly_sip_inflows, raw.benchmark_indices, index)


def peak_sip_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.peak_sip_month(FundData(spark, data_dir).raw.monthly_sip_inflows)


def category_flow_pivot(spark: SparkSession, data_dir: str, first_month="2024-04", last_month="2025-03") -> DataFrame:
    return ops.category_flow_pivot(FundData(spark, data_dir).raw.category_inflows, first_month, last_month)


def top_categories_fy(spark: SparkSession, data_dir: str, first_month="2024-04", last_month="2025-03",
                      n: int = 5) -> DataFrame:
    return ops.top_categories_fy(FundData(spark, data_dir).raw.category_inflows, first_month, last_month, n)


def folio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.folio_trend(FundData(spark, data_dir).raw.industry_folio_count)


def folio_milestones(spark: SparkSession, data_dir: str, levels=(15, 20, 25)) -> DataFrame:
    return ops.folio_milestones(FundData(spark, data_dir).raw.industry_folio_count, levels)


def report_leaders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    data = FundData(spark, data_dir)
    return ops.report_leaders(data.scorecard, data.var, data.hhi, n)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return ops.filter_options(data.screen, data.transactions)


_FILTERED = "tx_f AS (SELECT * FROM tx WHERE state IS NOT NULL AND age_group IS NOT NULL AND city_tier IS NOT NULL)"

DASHBOARD_CTES = ANALYTICS_CTES + ",\n" + _FILTERED + """,
screen AS (
  SELECT p.amfi_code, coalesce(f.scheme_name, p.scheme_name) AS scheme_name,
         coalesce(f.fund_house, p.fund_house) AS fund_house, coalesce(f.category, p.category) AS category,
         coalesce(f.plan, p.plan) AS plan, p.return_3yr_pct, p.std_dev_ann_pct, p.aum_crore, p.expense_ratio_pct,
         p.sharpe_ratio
  FROM perf p LEFT JOIN dim_fund f USING (amfi_code)
),
nav_pick AS (
  SELECT amfi_code FROM screen
  ORDER BY CASE WHEN isfinite(return_3yr_pct) OR isinf(return_3yr_pct) THEN return_3yr_pct END DESC NULLS LAST, amfi_code
  LIMIT 5
),
nav_indexed AS (
  SELECT amfi_code, date, 100.0 * nav / first_value(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS indexed_value
  FROM nav_filled WHERE amfi_code IN (SELECT amfi_code FROM nav_pick)
),
nav_cut AS (
  SELECT * FROM nav_indexed
  WHERE date >= CAST((SELECT max(date) FROM nav_indexed) - INTERVAL 3 YEAR AS DATE)
),
scorecard AS (
  SELECT s.score_rank, s.amfi_code, s.scheme_name, f.fund_house, s.fund_score, c.cagr_3yr, s.sharpe_ratio,
         m.annualized_alpha, m.expense_ratio_pct, m.max_drawdown
  FROM score s JOIN dim_fund f USING (amfi_code) JOIN metrics m USING (amfi_code) LEFT JOIN cagr c USING (amfi_code)
)
"""

INDUSTRY_KPIS_SQL = with_base("""
SELECT (SELECT max(date) FROM aum_by_fund_house) AS latest_aum_date,
       (SELECT sum(aum_lakh_crore) FROM (SELECT DISTINCT * FROM aum_by_fund_house)
          WHERE date = (SELECT max(date) FROM aum_by_fund_house)) AS total_aum_lakh_crore,
       (SELECT CAST(sum(num_schemes) AS BIGINT) FROM (SELECT DISTINCT * FROM aum_by_fund_house)
          WHERE date = (SELECT max(date) FROM aum_by_fund_house)) AS total_schemes,
       (SELECT max(month) FROM valid_sip) AS latest_sip_month,
       (SELECT arg_max(sip_inflow_crore, month) FROM valid_sip) AS latest_sip_inflow_crore,
       (SELECT max(month) FROM valid_folios) AS latest_folio_month,
       (SELECT arg_max(total_folios_crore, month) FROM valid_folios) AS latest_total_folios_crore
""")

AUM_TREND_SQL = with_base("""
SELECT date, sum(aum_lakh_crore) AS aum_lakh_crore, CAST(sum(aum_crore) AS BIGINT) AS aum_crore, count(*) AS houses
FROM (SELECT DISTINCT * FROM aum_by_fund_house) GROUP BY date
""")

AUM_YEAR_END_SQL = with_base("""
SELECT CAST(year(date) AS INTEGER) AS year, fund_house, max(date) AS date,
       arg_max(aum_lakh_crore, date) AS aum_lakh_crore, arg_max(aum_crore, date) AS aum_crore,
       arg_max(num_schemes, date) AS num_schemes
FROM (SELECT DISTINCT * FROM aum_by_fund_house) GROUP BY 1, 2
""")

AUM_LATEST_RANKING_SQL = with_base("""
SELECT fund_house, date, aum_lakh_crore, aum_crore, num_schemes,
       CAST(row_number() OVER (ORDER BY aum_crore DESC, fund_house) AS INTEGER) AS aum_rank,
       CAST(row_number() OVER (ORDER BY num_schemes DESC, fund_house) AS INTEGER) AS scheme_rank
FROM (SELECT DISTINCT * FROM aum_by_fund_house) WHERE date = (SELECT max(date) FROM aum_by_fund_house)
""")

FUND_SCREEN_SQL = with_base("SELECT * FROM screen", DASHBOARD_CTES)

SCORECARD_VIEW_SQL = with_base("""
SELECT CAST(score_rank AS INTEGER) AS score_rank, amfi_code, scheme_name, fund_house, fund_score, cagr_3yr,
       sharpe_ratio, annualized_alpha, expense_ratio_pct
FROM scorecard ORDER BY score_rank LIMIT 10
""", DASHBOARD_CTES)

INDEXED_NAV_SQL = with_base("""
SELECT n.amfi_code, f.scheme_name, n.date, n.indexed_value FROM nav_cut n LEFT JOIN dim_fund f USING (amfi_code)
""", DASHBOARD_CTES)

INDEXED_BENCHMARKS_SQL = with_base("""
SELECT index_name, date,
       100.0 * close_value / first_value(close_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS indexed_value
FROM (SELECT DISTINCT * FROM benchmark_indices WHERE index_name IN ('NIFTY50', 'NIFTY100'))
WHERE date BETWEEN (SELECT min(date) FROM nav_cut) AND (SELECT max(date) FROM nav_cut)
""", DASHBOARD_CTES)

INVESTOR_KPIS_SQL = with_base("""
SELECT count(*) AS filtered_rows,
       coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'SIP'), 0) / 1e7 AS sip_amount_crore,
       coalesce(avg(amount_inr) FILTER (WHERE transaction_type = 'SIP'), 0.0) AS avg_sip_amount_inr
FROM tx_f
""", _FILTERED)

SIP_BY_STATE_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY amount_crore DESC, state) AS INTEGER) AS rank, state, amount_crore
FROM (SELECT state, sum(amount_inr) / 1e7 AS amount_crore FROM tx_f WHERE transaction_type = 'SIP' GROUP BY state)
ORDER BY amount_crore DESC, state LIMIT 15
""", _FILTERED)

TRANSACTION_MIX_SQL = with_base("""
SELECT transaction_type, CAST(sum(amount_inr) AS BIGINT) AS amount_inr,
       100.0 * sum(amount_inr) / sum(sum(amount_inr)) OVER () AS share_pct
FROM tx_f GROUP BY transaction_type
""", _FILTERED)

AVG_SIP_BY_AGE_SQL = with_base("""
SELECT age_group, avg(amount_inr) AS avg_sip_amount_inr, count(*) AS sip_rows FROM tx_f
WHERE transaction_type = 'SIP' GROUP BY age_group
""", _FILTERED)

SIP_BOX_BY_AGE_SQL = with_base("""
SELECT q.age_group, q.observations, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.lw AS lower_whisker,
       w.uw AS upper_whisker,
       (SELECT count(*) FROM age_vals v WHERE v.age_group = q.age_group AND (v.v < w.lw OR v.v > w.uw)) AS outliers,
       CAST(row_number() OVER (ORDER BY q.median, q.age_group) AS INTEGER) AS median_order
FROM age_q q JOIN age_w w USING (age_group)
""", """
age_vals AS (SELECT age_group, amount_inr / 1e5 AS v FROM tx WHERE transaction_type = 'SIP' AND age_group IS NOT NULL),
age_q AS (SELECT age_group, count(*) AS observations, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.75) AS q3 FROM age_vals GROUP BY age_group),
age_w AS (SELECT q.age_group, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lw,
                 max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS uw
          FROM age_vals JOIN age_q q USING (age_group) GROUP BY q.age_group)
""")

MONTHLY_VOLUME_BY_TYPE_SQL = with_base("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_type, count(*) AS transactions
FROM tx_f GROUP BY 1, 2
""", _FILTERED)

MONTHLY_VOLUME_DENSE_SQL = with_base("""
SELECT m.month, coalesce(c.n, 0) AS transactions
FROM (SELECT CAST(unnest(generate_series(min(mo), max(mo), INTERVAL 1 MONTH)) AS DATE) AS month FROM tx_months) m
LEFT JOIN (SELECT mo, count(*) AS n FROM tx_months GROUP BY mo) c ON c.mo = m.month
""", "tx_months AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS mo FROM tx)")

SIP_VS_INDEX_SQL = with_base("""
SELECT s.month, s.sip_inflow_crore, c.month_close
FROM valid_sip s JOIN (
  SELECT strftime(date, '%Y-%m') AS month, arg_max(close_value, date) AS month_close FROM benchmark_indices
  WHERE index_name = 'NIFTY50' AND close_value IS NOT NULL GROUP BY 1) c USING (month)
""")

PEAK_SIP_MONTH_SQL = with_base(
    "SELECT month, sip_inflow_crore FROM valid_sip ORDER BY sip_inflow_crore DESC, month LIMIT 1")

CATEGORY_FLOW_PIVOT_SQL = with_base("""
SELECT c.category, m.month, coalesce(s.total, 0.0) AS net_inflow_crore
FROM (SELECT DISTINCT category FROM category_inflows) c
CROSS JOIN (SELECT strftime(unnest(generate_series(DATE '2024-04-01', DATE '2025-03-01', INTERVAL 1 MONTH)), '%Y-%m') AS month) m
LEFT JOIN (SELECT category, month, sum(net_inflow_crore) AS total FROM (SELECT DISTINCT * FROM category_inflows)
           GROUP BY 1, 2) s ON s.category = c.category AND s.month = m.month
""")

TOP_CATEGORIES_FY_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY net_inflow_crore DESC NULLS LAST, category) AS INTEGER) AS rank, category,
       net_inflow_crore
FROM (SELECT category, sum(net_inflow_crore) AS net_inflow_crore FROM (SELECT DISTINCT * FROM category_inflows)
      WHERE regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$') AND month BETWEEN '2024-04' AND '2025-03'
      GROUP BY category)
ORDER BY net_inflow_crore DESC NULLS LAST, category LIMIT 5
""")

FOLIO_TREND_SQL = with_base("""
SELECT month, month_start, total_folios_crore, month = (SELECT min(month) FROM valid_folios) AS is_first,
       month = (SELECT max(month) FROM valid_folios) AS is_last
FROM valid_folios
""")

FOLIO_MILESTONES_SQL = with_base("""
SELECT level, month, total_folios_crore FROM (
  SELECT l.level, arg_min(f.month, (abs(f.total_folios_crore - l.level), f.month)) AS month,
         arg_min(f.total_folios_crore, (abs(f.total_folios_crore - l.level), f.month)) AS total_folios_crore
  FROM valid_folios f CROSS JOIN (SELECT unnest([15.0, 20.0, 25.0]::DOUBLE[]) AS level) l GROUP BY l.level)
WHERE total_folios_crore >= level
""")

REPORT_LEADERS_SQL = with_base("""
SELECT * FROM (
  SELECT 'best_score' AS board, CAST(row_number() OVER (ORDER BY score_rank, amfi_code) AS INTEGER) AS position,
         amfi_code, scheme_name, fund_score AS value FROM scorecard
  UNION ALL
  SELECT 'worst_var', CAST(row_number() OVER (ORDER BY var_95_daily_return_pct, amfi_code) AS INTEGER), amfi_code,
         scheme_name, var_95_daily_return_pct FROM var_report
  UNION ALL
  SELECT 'highest_hhi', CAST(row_number() OVER (ORDER BY hhi DESC, amfi_code) AS INTEGER), amfi_code, scheme_name, hhi
  FROM hhi WHERE hhi IS NOT NULL
  UNION ALL
  SELECT 'deepest_drawdown', CAST(row_number() OVER (ORDER BY max_drawdown, amfi_code) AS INTEGER), amfi_code,
         scheme_name, max_drawdown FROM scorecard)
WHERE position <= 10
""", DASHBOARD_CTES)

FILTER_OPTIONS_SQL = with_base("""
SELECT filter, value, CAST(row_number() OVER (PARTITION BY filter ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT filter, value FROM (
  SELECT 'fund_house' AS filter, fund_house AS value FROM screen
  UNION ALL SELECT 'category', category FROM screen
  UNION ALL SELECT 'plan', plan FROM screen
  UNION ALL SELECT 'state', state FROM tx
  UNION ALL SELECT 'age_group', age_group FROM tx
  UNION ALL SELECT 'city_tier', city_tier FROM tx) WHERE value IS NOT NULL)
""", DASHBOARD_CTES)
