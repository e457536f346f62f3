"""Performance-study jobs on the market calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mfpulse.functions.stats import COMPOUNDED_DAILY_RF
from mfpulse.operators import performance as ops
from mfpulse.operators import quality
from mfpulse.plans.base_sql import half_even, with_base
from mfpulse.plans.context import FundData


def market_aligned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).aligned_returns


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_distribution(FundData(spark, data_dir).aligned_returns)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_return_quantiles(FundData(spark, data_dir).aligned_returns)


def return_summary_across_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_summary_across_funds(FundData(spark, data_dir).aligned_returns)


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 120) -> DataFrame:
    return ops.return_histogram(FundData(spark, data_dir).aligned_returns, bins)


def return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_box_stats(FundData(spark, data_dir).aligned_returns)


def trailing_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).cagr


def sharpe_effective_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).sharpe


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).sortino


def alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).regression


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).drawdowns


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).max_drawdown


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).scorecard


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    card = FundData(spark, data_dir).scorecard
    return card.select("amfi_code", *ops.SCORE_WEIGHTS)


def ratio_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    card = FundData(spark, data_dir).scorecard
    return card.select("amfi_code", "sharpe_ratio", "sharpe_rank", "sortino_ratio", "sortino_rank")


def tracking_error(spark: SparkSession, data_dir: str, top: int = 5, years: int = 3,
                   min_dates: int = 500) -> DataFrame:
    data = FundData(spark, data_dir)
    series, _ = data.tracking_series(top, years, min_dates)
    return ops.tracking_error(series, data.dim_fund)


def rebased_comparison(spark: SparkSession, data_dir: str, top: int = 5, years: int = 3,
                       min_dates: int = 500) -> DataFrame:
    series, _ = FundData(spark, data_dir).tracking_series(top, years, min_dates)
    return ops.rebased_comparison(series)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return quality.panel_coverage(data.calendar, data.panel, data.aligned_returns, data.raw.benchmark_indices)


def nav_staleness(spark: SparkSession, data_dir: str, max_lag: int = 5) -> DataFrame:
    """Market days each fund's latest NAV lags the market calendar; stale beyond ``max_lag``."""
    data = FundData(spark, data_dir)
    return quality.nav_staleness(data.panel, data.calendar, data.dim_fund, max_lag)


def result_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    return quality.result_sanity_checks(data.aligned_returns, data.scorecard)


# ---------------------------------------------------------- relational form

_RF = repr(COMPOUNDED_DAILY_RF)


def _avg_rank(col: str, descending: bool = False) -> str:
    order = f"{col} DESC" if descending else col
    return (f"CASE WHEN isfinite({col}) THEN 100.0 * (rank() OVER (PARTITION BY isfinite({col}) ORDER BY {order})"
            f" + (count(*) OVER (PARTITION BY isfinite({col}), {col}) - 1) / 2.0)"
            f" / sum(CASE WHEN isfinite({col}) THEN 1 ELSE 0 END) OVER () END")


def _min_rank(col: str) -> str:
    return f"CASE WHEN isfinite({col}) THEN CAST(rank() OVER (PARTITION BY isfinite({col}) ORDER BY {col} DESC) AS INTEGER) END"


STUDY_CTES = f"""
as_of AS (SELECT max(date) AS as_of_date FROM panel),
cagr_parts AS (
  SELECT amfi_code, max(date) AS end_date, arg_max(nav, date) AS end_nav,
    max(date) FILTER (WHERE date <= CAST(as_of_date - INTERVAL 1 YEAR AS DATE)) AS s1,
    arg_max(nav, date) FILTER (WHERE date <= CAST(as_of_date - INTERVAL 1 YEAR AS DATE)) AS n1,
    max(date) FILTER (WHERE date <= CAST(as_of_date - INTERVAL 3 YEAR AS DATE)) AS s3,
    arg_max(nav, date) FILTER (WHERE date <= CAST(as_of_date - INTERVAL 3 YEAR AS DATE)) AS n3,
    max(date) FILTER (WHERE date <= CAST(as_of_date - INTERVAL 5 YEAR AS DATE)) AS s5,
    arg_max(nav, date) FILTER (WHERE date <= CAST(as_of_date - INTERVAL 5 YEAR AS DATE)) AS n5
  FROM panel, as_of GROUP BY amfi_code
),
cagr AS (
  SELECT amfi_code,
    CASE WHEN end_date - s1 > 0 THEN pow(end_nav / n1, 365.2425::DOUBLE / (end_date - s1)) - 1 END AS cagr_1yr, s1 AS cagr_1yr_start_date,
    CASE WHEN end_date - s3 > 0 THEN pow(end_nav / n3, 365.2425::DOUBLE / (end_date - s3)) - 1 END AS cagr_3yr, s3 AS cagr_3yr_start_date,
    CASE WHEN end_date - s5 > 0 THEN pow(end_nav / n5, 365.2425::DOUBLE / (end_date - s5)) - 1 END AS cagr_5yr, s5 AS cagr_5yr_start_date
  FROM cagr_parts
),
excess AS (SELECT amfi_code, fund_return, fund_return - {_RF} AS x, CASE WHEN fund_return - {_RF} < 0 THEN fund_return - {_RF} END AS neg FROM aligned),
sharpe AS (
  SELECT amfi_code,
    CASE WHEN count(*) >= 2 AND min(x) <> max(x) THEN avg(x) / stddev_samp(x) * sqrt(252) END AS sharpe_ratio,
    avg(fund_return) AS daily_return_mean,
    CASE WHEN count(*) < 2 THEN NULL WHEN min(fund_return) = max(fund_return) THEN 0.0 ELSE stddev_samp(fund_return) END AS daily_return_std,
    count(*) AS observations
  FROM excess GROUP BY amfi_code
),
sortino AS (
  SELECT amfi_code,
    CASE WHEN count(neg) >= 2 AND min(neg) <> max(neg) THEN avg(x) / stddev_samp(neg) * sqrt(252) END AS sortino_ratio,
    count(neg) AS negative_observations
  FROM excess GROUP BY amfi_code
),
idx_closes AS (SELECT DISTINCT date, close_value FROM benchmark_indices WHERE index_name = 'NIFTY100'),
idx_ret AS (
  SELECT date, CASE WHEN close_value IS NOT NULL AND prev IS NOT NULL THEN close_value / prev - 1 END AS x
  FROM (SELECT m.date, c.close_value, lag(c.close_value) OVER (ORDER BY m.date) AS prev
        FROM market_dates m LEFT JOIN idx_closes c USING (date))
),
reg AS (
  SELECT a.amfi_code, regr_count(a.fund_return, i.x) AS n, regr_intercept(a.fund_return, i.x) AS a0
  FROM aligned a LEFT JOIN idx_ret i USING (date) GROUP BY a.amfi_code
),
alpha AS (SELECT amfi_code, CASE WHEN n >= 30 THEN a0 * 252 END AS annualized_alpha FROM reg),
dds AS (
  SELECT amfi_code, date, nav, running_peak, nav / running_peak - 1 AS drawdown
  FROM (SELECT amfi_code, date, nav, max(nav) OVER (PARTITION BY amfi_code ORDER BY date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak FROM panel)
),
tr1 AS (SELECT amfi_code, min(drawdown) AS max_drawdown FROM dds GROUP BY amfi_code),
tr2 AS (SELECT d.amfi_code, t.max_drawdown, min(d.date) AS trough_date
        FROM dds d JOIN tr1 t ON d.amfi_code = t.amfi_code AND d.drawdown = t.max_drawdown GROUP BY 1, 2),
tr3 AS (SELECT t.*, d.running_peak AS peak FROM tr2 t JOIN dds d ON d.amfi_code = t.amfi_code AND d.date = t.trough_date),
mdd AS (
  SELECT t.amfi_code, t.max_drawdown,
    max(d.date) FILTER (WHERE d.date <= t.trough_date AND d.nav = t.peak) AS drawdown_peak_date,
    t.trough_date AS drawdown_trough_date,
    min(d.date) FILTER (WHERE d.date >= t.trough_date AND d.nav >= t.peak) AS drawdown_recovery_date
  FROM tr3 t JOIN dds d USING (amfi_code) GROUP BY t.amfi_code, t.max_drawdown, t.trough_date
),
metrics AS (
  SELECT s.amfi_code, f.scheme_name, c.cagr_3yr, s.sharpe_ratio, so.sortino_ratio, al.annualized_alpha,
         m.max_drawdown, f.expense_ratio_pct
  FROM sharpe s JOIN dim_fund f USING (amfi_code) LEFT JOIN cagr c USING (amfi_code)
  LEFT JOIN sortino so USING (amfi_code) LEFT JOIN alpha al USING (amfi_code) LEFT JOIN mdd m USING (amfi_code)
),
ranks AS (
  SELECT amfi_code, scheme_name, sharpe_ratio, sortino_ratio,
    {_avg_rank('cagr_3yr')} AS score_3yr_return_rank,
    {_avg_rank('sharpe_ratio')} AS score_sharpe_rank,
    {_avg_rank('annualized_alpha')} AS score_alpha_rank,
    {_avg_rank('expense_ratio_pct', True)} AS score_expense_rank,
    {_avg_rank('max_drawdown')} AS score_drawdown_rank,
    {_min_rank('sharpe_ratio')} AS sharpe_rank,
    {_min_rank('sortino_ratio')} AS sortino_rank
  FROM metrics
),
scored AS (
  SELECT *, {half_even('0.30::DOUBLE * score_3yr_return_rank + 0.25::DOUBLE * score_sharpe_rank + 0.20::DOUBLE * score_alpha_rank + 0.15::DOUBLE * score_expense_rank + 0.10::DOUBLE * score_drawdown_rank', 2)} AS fund_score
  FROM ranks
),
score AS (
  SELECT *, row_number() OVER (ORDER BY fund_score DESC NULLS LAST, scheme_name, amfi_code) AS score_rank FROM scored
),
top_funds AS (SELECT amfi_code FROM score WHERE score_rank <= 5),
te_fund_dates AS (
  SELECT date FROM panel WHERE amfi_code IN (SELECT amfi_code FROM top_funds)
  GROUP BY date HAVING count(*) = (SELECT count(*) FROM top_funds)
),
te_closes AS (
  SELECT DISTINCT date, index_name, close_value FROM benchmark_indices
  WHERE index_name IN ('NIFTY50', 'NIFTY100') AND close_value IS NOT NULL
),
te_index_dates AS (SELECT date FROM te_closes GROUP BY date HAVING count(DISTINCT index_name) = 2),
te_common AS (
  SELECT date FROM market_dates
  WHERE date IN (SELECT date FROM te_fund_dates) AND date IN (SELECT date FROM te_index_dates)
),
te_kept AS (
  SELECT date FROM te_common WHERE date >= CAST((SELECT max(date) FROM te_common) - INTERVAL 3 YEAR AS DATE)
    AND (SELECT count(*) FROM te_common
         WHERE date >= CAST((SELECT max(date) FROM te_common) - INTERVAL 3 YEAR AS DATE)) >= 500
),
te_series AS (
  SELECT CAST(amfi_code AS VARCHAR) AS series, amfi_code, date, nav AS value FROM panel
  WHERE amfi_code IN (SELECT amfi_code FROM top_funds) AND date IN (SELECT date FROM te_kept)
  UNION ALL
  SELECT index_name, CAST(NULL AS BIGINT), date, close_value FROM te_closes WHERE date IN (SELECT date FROM te_kept)
)
"""

MARKET_ALIGNED_RETURNS_SQL = with_base("SELECT amfi_code, date, nav, fund_return FROM aligned")

_PCTS = (("p0_1", 0.001), ("p1", 0.01), ("p5", 0.05), ("p50", 0.5), ("p95", 0.95), ("p99", 0.99), ("p99_9", 0.999))

RETURN_DISTRIBUTION_SQL = with_base(f"""
SELECT count(*) AS observations,
       avg(fund_return) FILTER (WHERE isfinite(fund_return)) AS mean,
       stddev_samp(fund_return) FILTER (WHERE isfinite(fund_return)) AS std,
       min(fund_return) FILTER (WHERE isfinite(fund_return)) AS min,
       max(fund_return) FILTER (WHERE isfinite(fund_return)) AS max,
       {", ".join(f"quantile_cont(fund_return, {p}) FILTER (WHERE isfinite(fund_return)) AS {k}" for k, p in _PCTS)},
       count(*) FILTER (WHERE fund_return IS NOT NULL AND NOT isfinite(fund_return)) AS nonfinite
FROM aligned
""")

RETURN_HISTOGRAM_SQL = with_base("""
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 120) AS bin_start,
       b.lo + g.bin * ((b.hi - b.lo) / 120) AS bin_end, coalesce(c.n, 0) AS observations
FROM hist_bounds b CROSS JOIN range(1, 121) g(bin) LEFT JOIN hist_counts c ON c.bin = g.bin
""", """
hist_vals AS (SELECT 100 * fund_return AS v FROM aligned WHERE isfinite(100 * fund_return)),
hist_bounds AS (SELECT min(v) AS lo, max(v) AS hi FROM hist_vals),
hist_counts AS (
  SELECT CAST(CASE WHEN (hi - lo) / 120 > 0 THEN least(floor((v - lo) / ((hi - lo) / 120)) + 1, 120) ELSE 1 END AS BIGINT) AS bin,
         count(*) AS n
  FROM hist_vals, hist_bounds GROUP BY 1
)
""")

RETURN_BOX_STATS_SQL = with_base("""
SELECT q.amfi_code, q.observations, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.lw AS lower_whisker,
       w.uw AS upper_whisker,
       (SELECT count(*) FROM box_vals v WHERE v.amfi_code = q.amfi_code AND (v.v < w.lw OR v.v > w.uw)) AS outliers
FROM box_q q JOIN box_w w USING (amfi_code)
""", """
box_vals AS (SELECT amfi_code, 100 * fund_return AS v FROM aligned),
box_q AS (SELECT amfi_code, count(*) AS observations, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.75) AS q3 FROM box_vals GROUP BY amfi_code),
box_w AS (SELECT q.amfi_code, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lw,
                 max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS uw
          FROM box_vals JOIN box_q q USING (amfi_code) GROUP BY q.amfi_code)
""")

RETURN_SUMMARY_ACROSS_FUNDS_SQL = with_base(f"""
SELECT statistic, count(value) AS funds,
       {half_even('avg(value)', 5)} AS mean, {half_even('stddev_samp(value)', 5)} AS std,
       {half_even('min(value)', 5)} AS min, {half_even('quantile_cont(value, 0.25)', 5)} AS q25,
       {half_even('quantile_cont(value, 0.5)', 5)} AS q50, {half_even('quantile_cont(value, 0.75)', 5)} AS q75,
       {half_even('max(value)', 5)} AS max
FROM summary_long GROUP BY statistic
""", """
summary_per_fund AS (
  SELECT amfi_code, CAST(count(fund_return) AS DOUBLE) AS "count", avg(fund_return) AS mean,
         stddev_samp(fund_return) AS std, min(fund_return) AS "min",
         quantile_cont(fund_return, 0.01) AS p1, quantile_cont(fund_return, 0.05) AS p5,
         quantile_cont(fund_return, 0.5) AS p50, quantile_cont(fund_return, 0.95) AS p95,
         quantile_cont(fund_return, 0.99) AS p99, max(fund_return) AS "max"
  FROM aligned GROUP BY amfi_code
),
summary_long AS (
  UNPIVOT summary_per_fund ON "count", mean, std, "min", p1, p5, p50, p95, p99, "max"
  INTO NAME statistic VALUE value
)
""")

TRAILING_CAGR_SQL = with_base("SELECT * FROM cagr", STUDY_CTES)

SHARPE_EFFECTIVE_RF_SQL = with_base("SELECT * FROM sharpe", STUDY_CTES)

SORTINO_RATIO_SQL = with_base("SELECT * FROM sortino", STUDY_CTES)

DRAWDOWN_SERIES_SQL = with_base("SELECT amfi_code, date, nav, running_peak, drawdown FROM dds", STUDY_CTES)

MAX_DRAWDOWN_SQL = with_base("""
SELECT amfi_code, max_drawdown, drawdown_peak_date, drawdown_trough_date, drawdown_recovery_date,
       drawdown_recovery_date IS NOT NULL AS drawdown_recovered
FROM mdd
""", STUDY_CTES)

PERCENTILE_RANKS_SQL = with_base("""
SELECT amfi_code, score_3yr_return_rank, score_sharpe_rank, score_alpha_rank, score_expense_rank,
       score_drawdown_rank FROM ranks
""", STUDY_CTES)

RATIO_RANKS_SQL = with_base("""
SELECT amfi_code, CASE WHEN isfinite(sharpe_ratio) THEN sharpe_ratio END AS sharpe_ratio, sharpe_rank,
       CASE WHEN isfinite(sortino_ratio) THEN sortino_ratio END AS sortino_ratio, sortino_rank
FROM ranks
""", STUDY_CTES)

TRACKING_ERROR_SQL = with_base("""
SELECT f.amfi_code, d.scheme_name, i.series AS benchmark,
       stddev_samp(f.ret - i.ret) * sqrt(252) AS tracking_error_annualized,
       avg(f.ret - i.ret) * 252 AS annualized_active_return_arithmetic, count(*) AS observations
FROM te_rets f JOIN te_rets i ON f.date = i.date AND f.amfi_code IS NOT NULL AND i.amfi_code IS NULL
LEFT JOIN dim_fund d ON d.amfi_code = f.amfi_code
GROUP BY f.amfi_code, d.scheme_name, i.series
""", STUDY_CTES + """,
te_rets AS (
  SELECT series, amfi_code, date, value / prev - 1 AS ret
  FROM (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY date) AS prev FROM te_series)
  WHERE prev IS NOT NULL
)""")

REBASED_COMPARISON_SQL = with_base("""
SELECT series, amfi_code, date, 100.0 * value / first_value(value) OVER (PARTITION BY series ORDER BY date) AS rebased
FROM te_series
""", STUDY_CTES)

PANEL_COVERAGE_SQL = with_base("""
SELECT (SELECT count(DISTINCT amfi_code) FROM aligned) AS funds,
       (SELECT count(*) FROM market_dates) AS market_dates,
       (SELECT min(n) FROM (SELECT count(*) AS n FROM aligned GROUP BY amfi_code)) AS min_return_observations,
       (SELECT min(date) FROM panel) AS nav_start, (SELECT max(date) FROM panel) AS nav_end,
       (SELECT list_sort(list(DISTINCT index_name)) FROM benchmark_indices) AS index_names
""")

RESULT_SANITY_CHECKS_SQL = with_base("""
SELECT 'returns_finite' AS check_name, CAST(count(*) FILTER (WHERE NOT coalesce(isfinite(fund_return), false)) AS DOUBLE) AS observed,
       count(*) FILTER (WHERE NOT coalesce(isfinite(fund_return), false)) = 0 AS passed FROM aligned
UNION ALL
SELECT 'abs_return_p999', quantile_cont(abs(fund_return), 0.999) FILTER (WHERE isfinite(fund_return)),
       coalesce(quantile_cont(abs(fund_return), 0.999) FILTER (WHERE isfinite(fund_return)) < 0.25, false) FROM aligned
UNION ALL
SELECT 'one_row_per_fund', CAST(count(*) - count(DISTINCT amfi_code) AS DOUBLE), count(*) = count(DISTINCT amfi_code) FROM score
UNION ALL
SELECT 'score_range', CAST(count(*) FILTER (WHERE fund_score < 0 OR fund_score > 100) AS DOUBLE),
       count(*) FILTER (WHERE fund_score < 0 OR fund_score > 100) = 0 FROM score
UNION ALL
SELECT 'sharpe_rank_range', CAST(max(sharpe_rank) AS DOUBLE),
       coalesce(min(sharpe_rank) = 1 AND max(sharpe_rank) <= count(sharpe_ratio), false) FROM score
""", STUDY_CTES)

NAV_STALENESS_SQL = with_base("""
SELECT amfi_code, f.scheme_name, l.d AS latest_nav_date, (SELECT max(date) FROM market_dates) AS last_market_date,
       CASE WHEN l.d IS NOT NULL THEN (SELECT count(*) FROM market_dates m WHERE m.date > l.d) END AS market_days_behind,
       l.d IS NULL OR (SELECT count(*) FROM market_dates m WHERE m.date > l.d) > 5 AS stale
FROM (SELECT amfi_code, max(date) AS d FROM panel GROUP BY amfi_code) l
FULL JOIN (SELECT * FROM dim_fund WHERE amfi_code IS NOT NULL) f USING (amfi_code)
""")
