"""Performance study on the market calendar: returns, growth, ratios,
regression, drawdown, percentile scoring and benchmark tracking.

The panel stays long (fund, date, nav); funds are never pivoted into
columns.  Per-fund work runs on windows and aggregates partitioned by fund,
and the market calendar and index series (bounded by the number of market
days, not by the data) are the only broadcast sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfpulse.functions.ordering import exact_quantiles, metric_ranks, with_row_numbers
from mfpulse.functions.stats import (
    ANNUAL_RISK_FREE, COMPOUNDED_DAILY_RF, SQRT_TRADING_DAYS, TRADING_DAYS, flat_safe_std, is_finite,
    nan_to_null, round_half_even, safe_ratio, slope_p_value,
)
from mfpulse.operators.cleaning import fund_window

CALENDAR_INDEX = "NIFTY50"
REGRESSION_INDEX = "NIFTY100"
TRACKED_INDICES = ("NIFTY50", "NIFTY100")
CAGR_DAYS_PER_YEAR = 365.2425

# Scorecard weights of the five percentile ranks.
SCORE_WEIGHTS = {
    "score_3yr_return_rank": 0.30,
    "score_sharpe_rank": 0.25,
    "score_alpha_rank": 0.20,
    "score_expense_rank": 0.15,
    "score_drawdown_rank": 0.10,
}

POOLED_PERCENTILES = {"p0_1": 0.001, "p1": 0.01, "p5": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99,
                      "p99_9": 0.999}


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Broadcast a one-row aggregate onto every row of ``df``."""
    return df.join(F.broadcast(scalars), how="cross")


# ------------------------------------------------------------------ panel

def market_dates(benchmarks: DataFrame, calendar_index: str = CALENDAR_INDEX) -> DataFrame:
    """Dates on which the calendar index has a close (bounded by market days)."""
    return (benchmarks.filter((F.col("index_name") == calendar_index) & F.col("close_value").isNotNull())
            .select("date").distinct())


def panel_nav(filled_nav: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar-filled NAV on market dates; the calendar side is broadcast."""
    return filled_nav.join(F.broadcast(calendar), "date", "left_semi").select("amfi_code", "date", "nav")


def market_aligned_returns(panel: DataFrame) -> DataFrame:
    """Return between consecutive panel dates of each fund (first date dropped)."""
    prev = F.lag("nav").over(fund_window())
    return (panel.select("amfi_code", "date", "nav", prev.alias("_prev"))
            .filter(F.col("_prev").isNotNull())
            .select("amfi_code", "date", "nav", (F.col("nav") / F.col("_prev") - 1).alias("fund_return")))


def as_of_date(panel: DataFrame) -> DataFrame:
    return panel.agg(F.max("date").alias("as_of_date"))


# ----------------------------------------------------------------- growth

def _cagr_aggs(years) -> list:
    point = F.struct("date", "nav")
    aggs = [F.max(point).alias("_end")]
    for n in years:
        target = F.add_months(F.col("as_of_date"), -12 * n)
        aggs.append(F.max(F.when(F.col("date") <= target, point)).alias(f"_start{n}"))
    return aggs


def _cagr_columns(years) -> list:
    cols = []
    for n in years:
        start = F.col(f"_start{n}")
        days = F.datediff(F.col("_end.date"), start.getField("date"))
        growth = F.when(start.isNotNull() & (days > 0),
                        F.pow(F.col("_end.nav") / start.getField("nav"), CAGR_DAYS_PER_YEAR / days) - 1)
        cols += [growth.alias(f"cagr_{n}yr"), start.getField("date").alias(f"cagr_{n}yr_start_date")]
    return cols


def trailing_cagr(panel: DataFrame, years=(1, 3, 5)) -> DataFrame:
    """Growth from the last panel NAV on or before each anniversary to the fund's last NAV.

    The as-of lookup is a conditional ``max`` of (date, nav) structs, so
    each fund is reduced in one aggregation with no join to a calendar.
    """
    staged = attach_scalars(panel, as_of_date(panel))
    return staged.groupBy("amfi_code").agg(*_cagr_aggs(years)).select("amfi_code", *_cagr_columns(years))


# ----------------------------------------------------------------- ratios

def _sharpe_aggs(r: F.Column, x: F.Column) -> list:
    return [(safe_ratio(F.avg(x), flat_safe_std(x)) * SQRT_TRADING_DAYS).alias("sharpe_ratio"),
            F.avg(r).alias("daily_return_mean"), flat_safe_std(r).alias("daily_return_std"),
            F.count(r).alias("observations")]


def _sortino_aggs(x: F.Column) -> list:
    negative = F.when(x < 0, x)
    return [(safe_ratio(F.avg(x), flat_safe_std(negative)) * SQRT_TRADING_DAYS).alias("sortino_ratio"),
            F.count(negative).alias("negative_observations")]


def sharpe_effective_rf(returns: DataFrame, daily_rf: float = COMPOUNDED_DAILY_RF) -> DataFrame:
    r = F.col("fund_return")
    return returns.groupBy("amfi_code").agg(*_sharpe_aggs(r, r - F.lit(daily_rf)))


def sortino_ratio(returns: DataFrame, daily_rf: float = COMPOUNDED_DAILY_RF) -> DataFrame:
    """Mean excess return over the sample std of only the negative excess returns."""
    return returns.groupBy("amfi_code").agg(*_sortino_aggs(F.col("fund_return") - F.lit(daily_rf)))


def index_returns(benchmarks: DataFrame, calendar: DataFrame, index_name: str = REGRESSION_INDEX) -> DataFrame:
    """Index return on each market date against the previous market date.

    The series is one row per market date, so its unpartitioned window is
    bounded by the calendar, not by the fund data.
    """
    closes = (benchmarks.filter(F.col("index_name") == index_name)
              .select("date", "close_value").distinct())
    on_calendar = calendar.join(closes, "date", "left")
    prev = F.lag("close_value").over(Window.orderBy("date"))
    return (on_calendar.select("date", "close_value", prev.alias("_prev"))
            .select("date", F.when(F.col("close_value").isNotNull() & F.col("_prev").isNotNull(),
                                   F.col("close_value") / F.col("_prev") - 1).alias("index_return")))


def _with_index(returns: DataFrame, index_ret: DataFrame) -> DataFrame:
    """Fund returns with the same-date index return (NULL when missing); the index side is broadcast."""
    return returns.join(F.broadcast(index_ret.select("date", F.col("index_return").alias("_x"))), "date", "left")


def _regression_aggs(y: F.Column, x: F.Column) -> list:
    paired_y = F.when(x.isNotNull(), y)
    return [F.regr_count(y, x).alias("_n"), F.regr_slope(y, x).alias("_beta"),
            F.regr_intercept(y, x).alias("_alpha"), F.regr_r2(y, x).alias("_r2"),
            F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
            (F.min(paired_y) == F.max(paired_y)).alias("_flat_y")]


REGRESSION_COLUMNS = ("beta", "daily_alpha", "annualized_alpha", "regression_r_squared", "regression_p_value",
                      "beta_std_err", "observations")


def _regression_columns(min_obs: int, observations: str = "observations") -> list:
    n = F.col("_n")
    enough = n >= min_obs
    r2 = F.when(enough & ~F.col("_flat_y"), F.col("_r2"))
    sse = F.greatest(F.col("_syy") * (1 - F.col("_r2")), F.lit(0.0))
    se = F.when(enough & (n > 2) & (F.col("_sxx") > 0), F.sqrt(sse / F.col("_sxx") / (n - 2)))
    return [F.when(enough, F.col("_beta")).alias("beta"),
            F.when(enough, F.col("_alpha")).alias("daily_alpha"),
            F.when(enough, F.col("_alpha") * TRADING_DAYS).alias("annualized_alpha"),
            r2.alias("regression_r_squared"),
            slope_p_value(r2, n).alias("regression_p_value"),
            se.alias("beta_std_err"),
            n.cast("long").alias(observations)]


def alpha_beta(returns: DataFrame, index_ret: DataFrame, funds: DataFrame, min_obs: int = 30) -> DataFrame:
    """OLS of fund return on index return per fund, with fit quality and significance."""
    pairs = _with_index(returns.select("amfi_code", "date", "fund_return"), index_ret)
    stats = pairs.groupBy("amfi_code").agg(*_regression_aggs(F.col("fund_return"), F.col("_x")))
    fitted = stats.select("amfi_code", *_regression_columns(min_obs))
    attrs = funds.select("amfi_code", "scheme_name", "fund_house", "category", "plan")
    return fitted.join(attrs, "amfi_code", "left").select(
        "amfi_code", "scheme_name", "fund_house", "category", "plan", *REGRESSION_COLUMNS)


def return_metrics(returns: DataFrame, index_ret: DataFrame, daily_rf: float = COMPOUNDED_DAILY_RF,
                   min_obs: int = 30) -> DataFrame:
    """Sharpe, Sortino and regression statistics of every fund in one aggregation."""
    r = F.col("fund_return")
    x = r - F.lit(daily_rf)
    pairs = _with_index(returns.select("amfi_code", "date", "fund_return"), index_ret)
    stats = pairs.groupBy("amfi_code").agg(*_sharpe_aggs(r, x), *_sortino_aggs(x),
                                           *_regression_aggs(r, F.col("_x")))
    return stats.select("amfi_code", "sharpe_ratio", "daily_return_mean", "daily_return_std", "sortino_ratio",
                        *_regression_columns(min_obs))


# --------------------------------------------------------------- drawdown

def drawdown_series(panel: DataFrame) -> DataFrame:
    running = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("nav").over(running)
    return panel.select("amfi_code", "date", "nav", peak.alias("running_peak")).withColumn(
        "drawdown", F.col("nav") / F.col("running_peak") - 1)


def _with_trough(series: DataFrame) -> DataFrame:
    """Add each fund's trough (least drawdown, first date, peak) on the existing fund partitioning."""
    whole = Window.partitionBy("amfi_code")
    return series.withColumn("_t", F.min(F.struct("drawdown", "date", "running_peak")).over(whole))


def _drawdown_aggs() -> list:
    t_date, peak = F.col("_t.date"), F.col("_t.running_peak")
    return [F.first("_t").alias("_t"),
            F.max(F.when((F.col("date") <= t_date) & (F.col("nav") == peak), F.col("date"))).alias("drawdown_peak_date"),
            F.min(F.when((F.col("date") >= t_date) & (F.col("nav") >= peak), F.col("date")))
            .alias("drawdown_recovery_date")]


def _drawdown_columns() -> list:
    return [F.col("_t.drawdown").alias("max_drawdown"), "drawdown_peak_date",
            F.col("_t.date").alias("drawdown_trough_date"), "drawdown_recovery_date",
            F.col("drawdown_recovery_date").isNotNull().alias("drawdown_recovered")]


def max_drawdown(series: DataFrame) -> DataFrame:
    """Deepest drawdown with peak, trough and recovery dates, one pass per fund.

    The trough is found with a whole-fund window on the existing fund
    partitioning, so the final aggregation needs no second shuffle.
    """
    return (_with_trough(series).groupBy("amfi_code").agg(*_drawdown_aggs())
            .select("amfi_code", *_drawdown_columns()))


def panel_metrics(panel: DataFrame, as_of: DataFrame, years=(1, 3, 5)) -> DataFrame:
    """Trailing CAGR and deepest drawdown of every fund in one aggregation over the panel."""
    staged = attach_scalars(_with_trough(drawdown_series(panel)), as_of)
    return (staged.groupBy("amfi_code").agg(*_cagr_aggs(years), *_drawdown_aggs())
            .select("amfi_code", *_cagr_columns(years), *_drawdown_columns()))


# ---------------------------------------------------------------- scoring

PERCENTILE_METRICS = {
    "score_3yr_return_rank": ("cagr_3yr", False),
    "score_sharpe_rank": ("sharpe_ratio", False),
    "score_alpha_rank": ("annualized_alpha", False),
    "score_expense_rank": ("expense_ratio_pct", True),
    "score_drawdown_rank": ("max_drawdown", False),
}
RATIO_METRICS = {"sharpe_rank": ("sharpe_ratio", True), "sortino_rank": ("sortino_ratio", True)}


def _score_ranks(ranked: DataFrame) -> list:
    return [(100.0 * F.col(f"{name}_avg") / F.col(f"{name}_n")).alias(name) for name in PERCENTILE_METRICS]


def _ratio_ranks(ranked: DataFrame) -> list:
    return [F.col(f"{name}_min").cast("int").alias(name) for name in RATIO_METRICS]


def percentile_ranks(metrics: DataFrame) -> DataFrame:
    """100 * average position / count per metric, best value highest; NULL stays NULL.

    ``metrics`` has amfi_code, cagr_3yr, sharpe_ratio, annualized_alpha,
    max_drawdown (higher is better) and expense_ratio_pct (lower is better).
    Position 1 is the worst value; tied values share their mean position.
    """
    ranked = metric_ranks(metrics, ["amfi_code"], PERCENTILE_METRICS)
    return ranked.select("amfi_code", *_score_ranks(ranked))


def ratio_ranks(ratios: DataFrame) -> DataFrame:
    """1 + the number of funds with a strictly greater ratio; NULL/NaN ratios get NULL."""
    ranked = metric_ranks(ratios, ["amfi_code"], RATIO_METRICS)
    clean = ratios.select("amfi_code", nan_to_null(F.col("sharpe_ratio")).alias("sharpe_ratio"),
                          nan_to_null(F.col("sortino_ratio")).alias("sortino_ratio"))
    return clean.join(ranked.select("amfi_code", *_ratio_ranks(ranked)), "amfi_code").select(
        "amfi_code", "sharpe_ratio", "sharpe_rank", "sortino_ratio", "sortino_rank")


def scorecard_metrics(funds: DataFrame, panel_stats: DataFrame, return_stats: DataFrame) -> DataFrame:
    """Per-fund growth, drawdown, regression and ratio metrics joined one-to-one.

    ``panel_stats`` comes from :func:`panel_metrics` and ``return_stats``
    from :func:`return_metrics`.  The population is the funds with returns
    that are in the fund dimension; every input has one row per fund.
    """
    attrs = funds.select("amfi_code", "scheme_name", "fund_house", "category", "plan", "expense_ratio_pct")
    return (return_stats.join(attrs, "amfi_code").join(panel_stats, "amfi_code", "left"))


SCORECARD_COLUMNS = (
    "amfi_code", "scheme_name", "fund_house", "category", "plan", "expense_ratio_pct",
    "cagr_1yr", "cagr_1yr_start_date", "cagr_3yr", "cagr_3yr_start_date", "cagr_5yr", "cagr_5yr_start_date",
    "max_drawdown", "drawdown_peak_date", "drawdown_trough_date", "drawdown_recovery_date",
    "drawdown_recovered", "beta", "daily_alpha", "annualized_alpha", "regression_r_squared",
    "regression_p_value", "beta_std_err", "observations", "sharpe_ratio", "sortino_ratio",
    "daily_return_mean", "daily_return_std", "annual_risk_free_rate", "as_of_date",
    *SCORE_WEIGHTS, "fund_score", "sharpe_rank", "sortino_rank", "score_rank")


def score_funds(metrics: DataFrame, as_of: DataFrame) -> DataFrame:
    """Percentile ranks, weighted score and score/ratio ranks of per-fund metrics."""
    ranked = metric_ranks(metrics, ["amfi_code"], {**PERCENTILE_METRICS, **RATIO_METRICS})
    ranks = ranked.select("amfi_code", *_score_ranks(ranked), *_ratio_ranks(ranked))
    weighted = sum(F.col(name) * w for name, w in SCORE_WEIGHTS.items())
    scored = (attach_scalars(metrics.join(ranks, "amfi_code"), as_of)
              .withColumn("annual_risk_free_rate", F.lit(ANNUAL_RISK_FREE))
              .withColumn("fund_score", round_half_even(weighted, 2)))
    ranked = with_row_numbers(scored, [F.col("fund_score").desc_nulls_last(), F.col("scheme_name").asc(),
                                       F.col("amfi_code").asc()], "score_rank")
    return ranked.withColumn("score_rank", F.col("score_rank").cast("int")).select(*SCORECARD_COLUMNS)


def fund_scorecard(funds: DataFrame, panel: DataFrame, returns: DataFrame, index_ret: DataFrame,
                   as_of: DataFrame) -> DataFrame:
    """One row per fund with returns that is in the fund dimension, scored and ranked."""
    metrics = scorecard_metrics(funds, panel_metrics(panel, as_of), return_metrics(returns, index_ret))
    return score_funds(metrics, as_of)


# --------------------------------------------------------------- tracking

def tracking_window(panel: DataFrame, benchmarks: DataFrame, calendar: DataFrame, top_funds: DataFrame,
                    years: int = 3, min_dates: int = 500,
                    indices=TRACKED_INDICES) -> tuple[DataFrame, DataFrame]:
    """Fund and index values on the common dates of the last ``years`` years.

    ``top_funds`` holds the selected amfi_codes (a handful of rows).  A
    window shorter than ``min_dates`` fails the job when the rows are
    computed.  Returns (series values, kept dates).
    """
    chosen = F.broadcast(top_funds.select("amfi_code").distinct())
    fund_values = panel.join(chosen, "amfi_code", "left_semi")
    wanted = chosen.agg(F.count(F.lit(1)).alias("_k"))
    fund_dates = attach_scalars(fund_values.groupBy("date").agg(F.count(F.lit(1)).alias("_c")), wanted) \
        .filter(F.col("_c") == F.col("_k")).select("date")
    closes = (benchmarks.filter(F.col("index_name").isin(*indices) & F.col("close_value").isNotNull())
              .select("date", "index_name", "close_value").distinct())
    index_dates = (closes.groupBy("date").agg(F.count_distinct("index_name").alias("_c"))
                   .filter(F.col("_c") == len(indices)).select("date"))
    common = calendar.join(fund_dates, "date").join(index_dates, "date")
    end = common.agg(F.max("date").alias("_end"))
    kept = attach_scalars(common, end).filter(F.col("date") >= F.add_months(F.col("_end"), -12 * years)).select("date")
    size = kept.agg(F.count(F.lit(1)).alias("_kept"))
    # the count has one row even where no date is left, so this fails for an empty window too
    too_few = size.filter(F.col("_kept") < min_dates).select(F.raise_error(
        F.lit(f"fewer than {min_dates} common dates in the tracking window")).cast("date").alias("date"))
    kept = kept.unionByName(too_few)
    funds_on = fund_values.join(F.broadcast(kept), "date").select(
        F.col("amfi_code").cast("string").alias("series"), "amfi_code", "date", F.col("nav").alias("value"))
    index_on = closes.join(F.broadcast(kept), "date").select(
        F.col("index_name").alias("series"), F.lit(None).cast("long").alias("amfi_code"), "date",
        F.col("close_value").alias("value"))
    return funds_on.unionByName(index_on), kept


def tracking_error(series: DataFrame, funds: DataFrame) -> DataFrame:
    """Annualised std and mean of active returns for each (fund, index) pair."""
    w = Window.partitionBy("series").orderBy("date")
    rets = (series.withColumn("_prev", F.lag("value").over(w)).filter(F.col("_prev").isNotNull())
            .withColumn("ret", F.col("value") / F.col("_prev") - 1))
    fund_ret = rets.filter(F.col("amfi_code").isNotNull()).select("amfi_code", "date", F.col("ret").alias("_f"))
    index_ret = rets.filter(F.col("amfi_code").isNull()).select(
        F.col("series").alias("benchmark"), "date", F.col("ret").alias("_i"))
    active = fund_ret.join(index_ret, "date").withColumn("_a", F.col("_f") - F.col("_i"))
    stats = active.groupBy("amfi_code", "benchmark").agg(
        (F.stddev_samp("_a") * SQRT_TRADING_DAYS).alias("tracking_error_annualized"),
        (F.avg("_a") * TRADING_DAYS).alias("annualized_active_return_arithmetic"),
        F.count(F.lit(1)).alias("observations"))
    return stats.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "left").select(
        "amfi_code", "scheme_name", "benchmark", "tracking_error_annualized",
        "annualized_active_return_arithmetic", "observations")


def rebased_comparison(series: DataFrame) -> DataFrame:
    first = F.first("value").over(Window.partitionBy("series").orderBy("date"))
    return series.select("series", "amfi_code", "date", (100.0 * F.col("value") / first).alias("rebased"))


# ------------------------------------------------------------ distributions

def return_distribution(returns: DataFrame) -> DataFrame:
    """Pooled moments and exact percentiles of all fund returns.

    Percentiles come from a distributed global numbering, so no task holds
    the whole pooled sample.
    """
    r = F.col("fund_return")
    finite = F.when(is_finite(r), r)
    moments = returns.agg(
        F.count(F.lit(1)).alias("observations"), F.avg(finite).alias("mean"),
        F.stddev_samp(finite).alias("std"), F.min(finite).alias("min"), F.max(finite).alias("max"),
        F.count_if(r.isNotNull() & ~is_finite(r)).alias("nonfinite"))
    quantiles = exact_quantiles(returns, "fund_return", POOLED_PERCENTILES).drop("observations")
    return attach_scalars(moments, quantiles).select(
        "observations", "mean", "std", "min", "max", *POOLED_PERCENTILES, "nonfinite")


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Pooled percentiles from a mergeable quantile sketch (rank error <= n/accuracy)."""
    r = F.col("fund_return")
    finite = returns.filter(is_finite(r))
    probs = list(POOLED_PERCENTILES.values())
    q = finite.agg(F.count(F.lit(1)).alias("observations"),
                   F.percentile_approx(r, probs, accuracy).alias("_q"))
    return q.select("observations", *[F.col("_q")[i].alias(k) for i, k in enumerate(POOLED_PERCENTILES)])


def return_histogram(returns: DataFrame, bins: int = 120) -> DataFrame:
    """Equal-width bins of percent returns from min to max; the last bin includes the max."""
    v = (100 * F.col("fund_return")).alias("v")
    values = returns.select(v).filter(is_finite(F.col("v")))
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    idx = F.when(width > 0, F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins))).otherwise(1)
    counts = attach_scalars(values, bounds).groupBy(idx.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("observations"))
    grid = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_end"),
                    F.coalesce("observations", F.lit(0)).cast("long").alias("observations")))


def box_stats(values: DataFrame, groups: list[str], value: str = "v",
              quartiles: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts per group.

    Quartiles default to exact per-group percentiles; pass ``quartiles``
    (groups, q1, median, q3, observations) computed another way for groups
    too large for one task.
    """
    v = F.col(value)
    if quartiles is None:
        quartiles = values.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("observations"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q")).select(
            *groups, "observations", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"))
    quartiles = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # A value lies outside the whiskers exactly when it lies outside the fences
    # (each whisker is the most extreme value inside its fence), so one pass
    # finds both the whiskers and the outliers.
    # Equal values are counted first, so a large group reaches the join as its distinct values.
    counted = values.groupBy(*groups, v).agg(F.count(F.lit(1)).alias("_times"))
    outside = F.when((v < lo_fence) | (v > hi_fence), F.col("_times")).otherwise(0)
    whiskers = counted.join(quartiles, groups).groupBy(*groups).agg(
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"), F.sum(outside).alias("outliers"))
    return quartiles.join(whiskers, groups).select(
        *groups, "observations", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def return_box_stats(returns: DataFrame) -> DataFrame:
    values = returns.select("amfi_code", (100 * F.col("fund_return")).alias("v"))
    return box_stats(values, ["amfi_code"])


SUMMARY_STATISTICS = ("count", "mean", "std", "min", "p1", "p5", "p50", "p95", "p99", "max")


def return_summary_across_funds(returns: DataFrame) -> DataFrame:
    """Describe each fund's returns, then each statistic across funds (5 dp, half to even)."""
    r = F.col("fund_return")
    per_fund = returns.groupBy("amfi_code").agg(
        F.count(r).cast("double").alias("count"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"),
        F.min(r).alias("min"),
        F.percentile(r, F.array(*[F.lit(p) for p in (0.01, 0.05, 0.5, 0.95, 0.99)])).alias("_p"),
        F.max(r).alias("max"))
    per_fund = per_fund.select("amfi_code", "count", "mean", "std", "min",
                               *[F.col("_p")[i].alias(k) for i, k in enumerate(("p1", "p5", "p50", "p95", "p99"))],
                               "max")
    long = per_fund.unpivot("amfi_code", list(SUMMARY_STATISTICS), "statistic", "value").filter(
        F.col("value").isNotNull())
    moments = long.groupBy("statistic").agg(
        F.count(F.lit(1)).alias("funds"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["statistic"]) \
        .drop("observations")
    out = moments.join(quartiles, "statistic", "left")
    return out.select("statistic", "funds", *[round_half_even(F.col(c), 5).alias(c)
                                              for c in ("mean", "std", "min", "q25", "q50", "q75", "max")])
