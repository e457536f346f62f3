"""Risk on observed returns: VaR/CVaR, rolling and per-scheme Sharpe,
recommendations and a combined per-fund risk profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfpulse.functions.stats import SIMPLE_DAILY_RF, SQRT_TRADING_DAYS, flat_safe_std, safe_ratio

# Risk grades suited to each stated risk appetite.
APPETITE_GRADES = {
    "Low": ("Low",),
    "Moderate": ("Moderate",),
    "High": ("Moderately High", "High", "Very High"),
}


def scheme_labels(performance: DataFrame) -> DataFrame:
    """Name and risk grade per fund from the snapshot, exact repeats counted once."""
    return performance.select("amfi_code", "scheme_name", "risk_grade").distinct()


def var_cvar(returns: DataFrame, performance: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Historical VaR (interpolated percentile) and CVaR (mean of returns <= VaR) per fund.

    Each fund's returns are bounded by its trading history, so the exact
    per-fund percentile buffers at most a few thousand values per group.
    """
    r = F.col("daily_return")
    level = 1 - confidence
    per_fund = returns.groupBy("amfi_code").agg(
        F.percentile(r, F.lit(level)).alias("_var"), F.count(F.lit(1)).alias("observations"),
        F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    tail = returns.select("amfi_code", "daily_return").join(per_fund.select("amfi_code", "_var"), "amfi_code") \
        .groupBy("amfi_code").agg(F.avg(F.when(r <= F.col("_var"), r)).alias("_cvar"),
                                  F.count_if(r <= F.col("_var")).alias("tail_observations"))
    out = per_fund.join(tail, "amfi_code").join(scheme_labels(performance), "amfi_code", "left")
    return out.select(
        "amfi_code", "scheme_name", "risk_grade",
        F.lit(confidence * 100).alias("var_confidence_pct"),
        (100 * F.col("_var")).alias("var_95_daily_return_pct"),
        (100 * F.col("_cvar")).alias("cvar_95_daily_return_pct"),
        "observations", "tail_observations", "start_date", "end_date",
    ).orderBy(F.col("var_95_daily_return_pct").asc(), "amfi_code")


def rolling_sharpe(returns: DataFrame, window: int = 90) -> DataFrame:
    """mean / std * sqrt(252) over each fund's last ``window`` returns; NULL until full or flat."""
    frame = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(1 - window, 0)
    r = F.col("daily_return")
    full = (F.count(r).over(frame) == window) & (F.min(r).over(frame) < F.max(r).over(frame))
    ratio = F.when(full, F.avg(r).over(frame) / F.stddev_samp(r).over(frame) * SQRT_TRADING_DAYS)
    return returns.select("amfi_code", "date", "daily_return", ratio.alias("rolling_sharpe_90d"))


def sharpe_by_scheme(returns: DataFrame, performance: DataFrame, daily_rf: float = SIMPLE_DAILY_RF) -> DataFrame:
    r = F.col("daily_return")
    stats = returns.groupBy("amfi_code").agg(
        F.avg(r).alias("daily_return_mean"), flat_safe_std(r).alias("daily_return_std"),
        F.count(F.lit(1)).alias("return_observations"))
    sharpe = safe_ratio(F.col("daily_return_mean") - daily_rf, F.col("daily_return_std")) * SQRT_TRADING_DAYS
    return (stats.withColumn("sharpe_ratio_daily", sharpe)
            .join(scheme_labels(performance), "amfi_code", "left")
            .select("amfi_code", "daily_return_mean", "daily_return_std", "return_observations",
                    "sharpe_ratio_daily", "scheme_name", "risk_grade"))


def appetite_grades(appetite: str) -> tuple[str, ...]:
    """Risk grades for a stated appetite (trimmed, title-cased); unknown is an error."""
    key = (appetite or "").strip().title()
    if key not in APPETITE_GRADES:
        raise ValueError(f"unknown risk appetite {appetite!r}; expected one of {sorted(APPETITE_GRADES)}")
    return APPETITE_GRADES[key]


def recommend_funds(sharpe: DataFrame, appetite: str = "High", limit: int = 3) -> DataFrame:
    """Top funds by Sharpe among the grades that suit the appetite (a distributed top-k)."""
    grades = appetite_grades(appetite)
    order = [F.col("sharpe_ratio_daily").desc_nulls_last(), F.col("scheme_name").asc_nulls_last(),
             F.col("amfi_code").asc()]
    top = sharpe.filter(F.col("risk_grade").isin(*grades)).orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "amfi_code", "scheme_name", "risk_grade", "sharpe_ratio_daily",
                         "daily_return_mean", "daily_return_std", "return_observations")


def fund_risk_profile(funds: DataFrame, var: DataFrame, sharpe: DataFrame, drawdown: DataFrame,
                      hhi: DataFrame) -> DataFrame:
    """One row per fund joining tail risk, Sharpe, drawdown and sector concentration."""
    return (funds.select("amfi_code", "scheme_name", "risk_category")
            .join(var.select("amfi_code", "var_95_daily_return_pct", "cvar_95_daily_return_pct"), "amfi_code", "left")
            .join(sharpe.select("amfi_code", "sharpe_ratio_daily"), "amfi_code", "left")
            .join(drawdown.select("amfi_code", "max_drawdown"), "amfi_code", "left")
            .join(hhi.select("amfi_code", "hhi"), "amfi_code", "left"))
