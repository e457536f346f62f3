"""Tables behind the dashboard tiles and charts and the report leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfpulse.functions.ordering import exact_quantiles, with_row_numbers
from mfpulse.functions.stats import nan_to_null
from mfpulse.operators.cleaning import with_valid_month
from mfpulse.operators.performance import attach_scalars, box_stats

DASHBOARD_FUND_FILTERS = ("fund_house", "category", "plan")
DASHBOARD_INVESTOR_FILTERS = ("state", "age_group", "city_tier")


def _top(df: DataFrame, order: list, n: int, name: str = "rank") -> DataFrame:
    """Distributed top-k, then the k rows numbered 1..k."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- industry

def industry_kpis(aum: DataFrame, sip: DataFrame, folios: DataFrame) -> DataFrame:
    latest = aum.agg(F.max("date").alias("latest_aum_date"))
    on_latest = aum.distinct().join(F.broadcast(latest), aum["date"] == latest["latest_aum_date"])
    totals = on_latest.groupBy("latest_aum_date").agg(
        F.sum("aum_lakh_crore").alias("total_aum_lakh_crore"), F.sum("num_schemes").alias("total_schemes"))
    sip_latest = with_valid_month(sip).agg(
        F.max("month").alias("latest_sip_month"),
        F.max_by("sip_inflow_crore", "month").alias("latest_sip_inflow_crore"))
    folio_latest = with_valid_month(folios).agg(
        F.max("month").alias("latest_folio_month"),
        F.max_by("total_folios_crore", "month").alias("latest_total_folios_crore"))
    return attach_scalars(attach_scalars(latest.join(totals, "latest_aum_date", "left"), sip_latest), folio_latest)


def aum_trend(aum: DataFrame) -> DataFrame:
    return aum.distinct().groupBy("date").agg(
        F.sum("aum_lakh_crore").alias("aum_lakh_crore"), F.sum("aum_crore").alias("aum_crore"),
        F.count(F.lit(1)).alias("houses"))


def aum_year_end(aum: DataFrame) -> DataFrame:
    last = aum.distinct().groupBy(F.year("date").alias("year"), "fund_house").agg(
        F.max_by(F.struct("date", "aum_lakh_crore", "aum_crore", "num_schemes"), "date").alias("_r"))
    return last.select("year", "fund_house", "_r.date", "_r.aum_lakh_crore", "_r.aum_crore", "_r.num_schemes")


def aum_latest_ranking(aum: DataFrame) -> DataFrame:
    latest = aum.agg(F.max("date").alias("date"))
    rows = aum.distinct().join(F.broadcast(latest), "date", "left_semi")
    ranked = with_row_numbers(rows, [F.col("aum_crore").desc(), F.col("fund_house").asc()], "aum_rank")
    ranked = with_row_numbers(ranked, [F.col("num_schemes").desc(), F.col("fund_house").asc()], "scheme_rank")
    return ranked.select("fund_house", "date", "aum_lakh_crore", "aum_crore", "num_schemes",
                         F.col("aum_rank").cast("int").alias("aum_rank"),
                         F.col("scheme_rank").cast("int").alias("scheme_rank"))


# ------------------------------------------------------------------- funds

def _equal_filters(df: DataFrame, filters: dict) -> DataFrame:
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def fund_screen(performance: DataFrame, funds: DataFrame, house: str | None = None,
                category: str | None = None, plan: str | None = None) -> DataFrame:
    """Snapshot metrics per fund with master attributes preferred, optionally filtered."""
    snap = performance.distinct()
    master = funds.select("amfi_code", *[F.col(c).alias(f"_m_{c}")
                                         for c in ("scheme_name", "fund_house", "category", "plan")])
    joined = snap.join(master, "amfi_code", "left")
    attrs = [F.coalesce(F.col(f"_m_{c}"), F.col(c)).alias(c) for c in ("scheme_name", "fund_house", "category", "plan")]
    screened = joined.select("amfi_code", *attrs, "return_3yr_pct", "std_dev_ann_pct", "aum_crore",
                             "expense_ratio_pct", "sharpe_ratio")
    return _equal_filters(screened, {"fund_house": house, "category": category, "plan": plan})


def scorecard_view(scorecard: DataFrame, house: str | None = None, category: str | None = None,
                   plan: str | None = None, n: int | None = 10) -> DataFrame:
    """Best scored funds under the screen's filters; ranks keep their unfiltered values."""
    view = _equal_filters(scorecard, {"fund_house": house, "category": category, "plan": plan})
    view = view.orderBy("score_rank")
    if n is not None:
        view = view.limit(n)
    return view.select("score_rank", "amfi_code", "scheme_name", "fund_house", "fund_score", "cagr_3yr",
                       "sharpe_ratio", "annualized_alpha", "expense_ratio_pct")


def default_nav_selection(screen: DataFrame, n: int = 5) -> DataFrame:
    """The n funds with the highest reported 3-year return (NULL and NaN last)."""
    ranked = screen.select("amfi_code", nan_to_null(F.col("return_3yr_pct")).alias("_r"))
    return ranked.orderBy(F.col("_r").desc_nulls_last(), F.col("amfi_code").asc()).limit(n).select("amfi_code")


def indexed_nav(filled_nav: DataFrame, selection: DataFrame, funds: DataFrame, years: int | None = 3) -> DataFrame:
    """100 * NAV / first-ever NAV per selected fund, then cut to the last ``years`` years."""
    chosen = filled_nav.join(F.broadcast(selection.select("amfi_code").distinct()), "amfi_code", "left_semi")
    first = F.first("nav").over(Window.partitionBy("amfi_code").orderBy("date"))
    indexed = chosen.select("amfi_code", "date", (100.0 * F.col("nav") / first).alias("indexed_value"))
    if years is not None:
        end = indexed.agg(F.max("date").alias("_end"))
        indexed = attach_scalars(indexed, end).filter(
            F.col("date") >= F.add_months(F.col("_end"), -12 * years)).drop("_end")
    return indexed.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "left").select(
        "amfi_code", "scheme_name", "date", "indexed_value")


def nav_window(indexed: DataFrame) -> DataFrame:
    """(start, end) of an indexed NAV view: its first and last dates."""
    return indexed.agg(F.min("date").alias("start"), F.max("date").alias("end"))


def indexed_benchmarks(benchmarks: DataFrame, window: DataFrame, names: Sequence[str] = ("NIFTY50", "NIFTY100")) -> DataFrame:
    """Cut to the inclusive window, then 100 * close / first non-null close per index."""
    rows = attach_scalars(benchmarks.filter(F.col("index_name").isin(*names)).distinct(), window) \
        .filter((F.col("date") >= F.col("start")) & (F.col("date") <= F.col("end")))
    whole = Window.partitionBy("index_name").orderBy("date").rowsBetween(Window.unboundedPreceding,
                                                                         Window.unboundedFollowing)
    first = F.first("close_value", ignorenulls=True).over(whole)
    return rows.select("index_name", "date", (100.0 * F.col("close_value") / first).alias("indexed_value"))


# --------------------------------------------------------------- investors

def filter_investors(clean_tx: DataFrame, states=None, ages=None, tiers=None) -> DataFrame:
    """Rows whose state, age group and tier are in their lists (default: any non-NULL value)."""
    out = clean_tx
    for column, values in (("state", states), ("age_group", ages), ("city_tier", tiers)):
        out = out.filter(F.col(column).isNotNull() if values is None else F.col(column).isin(*values))
    return out


def _sip(df: DataFrame) -> DataFrame:
    return df.filter(F.col("transaction_type") == "SIP")


def investor_kpis(filtered: DataFrame) -> DataFrame:
    sip_amount = F.when(F.col("transaction_type") == "SIP", F.col("amount_inr"))
    return filtered.agg(
        F.count(F.lit(1)).alias("filtered_rows"),
        (F.coalesce(F.sum(sip_amount), F.lit(0)) / 1e7).alias("sip_amount_crore"),
        F.coalesce(F.avg(sip_amount), F.lit(0.0)).alias("avg_sip_amount_inr"))


def sip_by_state(filtered: DataFrame, n: int = 15) -> DataFrame:
    totals = _sip(filtered).groupBy("state").agg((F.sum("amount_inr") / 1e7).alias("amount_crore"))
    return _top(totals, [F.col("amount_crore").desc(), F.col("state").asc()], n).select("rank", "state", "amount_crore")


def transaction_mix(filtered: DataFrame) -> DataFrame:
    """Amount and share per type; the share window runs over the few per-type rows."""
    per_type = filtered.groupBy("transaction_type").agg(F.sum("amount_inr").alias("amount_inr"))
    total = F.sum("amount_inr").over(Window.partitionBy())
    return per_type.select("transaction_type", "amount_inr", (100.0 * F.col("amount_inr") / total).alias("share_pct"))


def avg_sip_by_age(filtered: DataFrame) -> DataFrame:
    return _sip(filtered).groupBy("age_group").agg(
        F.avg("amount_inr").alias("avg_sip_amount_inr"), F.count(F.lit(1)).alias("sip_rows"))


def sip_box_by_age(clean_tx: DataFrame) -> DataFrame:
    """Box-plot statistics of SIP amounts in lakh per age group, ordered by median.

    An age group holds a large share of all rows, so quartiles come from the
    distributed exact-quantile numbering rather than a per-group buffer.
    """
    values = _sip(clean_tx).filter(F.col("age_group").isNotNull()).select(
        "age_group", (F.col("amount_inr") / 1e5).alias("v"))
    quartiles = exact_quantiles(values, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["age_group"])
    stats = box_stats(values, ["age_group"], "v", quartiles)
    order = Window.orderBy(F.col("median").asc(), F.col("age_group").asc())
    return stats.withColumn("median_order", F.row_number().over(order).cast("int"))


def monthly_volume_by_type(filtered: DataFrame) -> DataFrame:
    return filtered.groupBy(F.trunc("transaction_date", "month").alias("month"), "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"))


def monthly_volume_dense(clean_tx: DataFrame) -> DataFrame:
    counts = clean_tx.groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(counts, "month", "left").select(
        "month", F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"))


# ---------------------------------------------------------- industry flows

def sip_vs_index(sip: DataFrame, benchmarks: DataFrame, index: str = "NIFTY50") -> DataFrame:
    closes = benchmarks.filter((F.col("index_name") == index) & F.col("close_value").isNotNull())
    month_close = closes.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.max_by("close_value", "date").alias("month_close"))
    return with_valid_month(sip).select("month", "sip_inflow_crore").join(month_close, "month")


def peak_sip_month(sip: DataFrame) -> DataFrame:
    return (with_valid_month(sip).orderBy(F.col("sip_inflow_crore").desc(), F.col("month").asc())
            .limit(1).select("month", "sip_inflow_crore"))


def _month_keys(first_month: str, last_month: str) -> F.Column:
    months = F.sequence(F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")),
                        F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))


def category_flow_pivot(flows: DataFrame, first_month: str = "2024-04", last_month: str = "2025-03") -> DataFrame:
    """Category x month net inflows for a month range with gaps as 0 (long form)."""
    grid = flows.select("category").distinct().select("category", F.explode(_month_keys(first_month, last_month)).alias("month"))
    sums = flows.distinct().groupBy("category", "month").agg(F.sum("net_inflow_crore").alias("_s"))
    return grid.join(sums, ["category", "month"], "left").select(
        "category", "month", F.coalesce("_s", F.lit(0.0)).alias("net_inflow_crore"))


def top_categories_fy(flows: DataFrame, first_month: str = "2024-04", last_month: str = "2025-03",
                      n: int = 5) -> DataFrame:
    in_range = with_valid_month(flows.distinct()).filter(F.col("month").between(first_month, last_month))
    totals = in_range.groupBy("category").agg(F.sum("net_inflow_crore").alias("net_inflow_crore"))
    return _top(totals, [F.col("net_inflow_crore").desc_nulls_last(), F.col("category").asc()], n).select(
        "rank", "category", "net_inflow_crore")


def folio_trend(folios: DataFrame) -> DataFrame:
    valid = with_valid_month(folios)
    bounds = valid.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    return attach_scalars(valid, bounds).select(
        "month", "month_start", "total_folios_crore", (F.col("month") == F.col("_lo")).alias("is_first"),
        (F.col("month") == F.col("_hi")).alias("is_last"))


def folio_milestones(folios: DataFrame, levels: Sequence[float] = (15, 20, 25)) -> DataFrame:
    """Nearest observation to each level, kept only when it has reached the level."""
    valid = with_valid_month(folios).select("month", "total_folios_crore")
    per_level = valid.select("*", F.explode(F.array(*[F.lit(float(x)) for x in levels])).alias("level"))
    nearest = per_level.groupBy("level").agg(F.min_by(
        F.struct("month", "total_folios_crore"),
        F.struct(F.abs(F.col("total_folios_crore") - F.col("level")).alias("d"), F.col("month"))).alias("_n"))
    return (nearest.select("level", "_n.month", "_n.total_folios_crore")
            .filter(F.col("total_folios_crore") >= F.col("level")))


# ------------------------------------------------------------------ report

def report_leaders(scorecard: DataFrame, var: DataFrame, hhi: DataFrame, n: int = 10) -> DataFrame:
    boards = [
        ("best_score", scorecard, F.col("score_rank").asc(), "fund_score"),
        ("worst_var", var, F.col("var_95_daily_return_pct").asc(), "var_95_daily_return_pct"),
        ("highest_hhi", hhi.filter(F.col("hhi").isNotNull()), F.col("hhi").desc(), "hhi"),
        ("deepest_drawdown", scorecard, F.col("max_drawdown").asc(), "max_drawdown"),
    ]
    parts = []
    for board, frame, order, value in boards:
        top = _top(frame, [order, F.col("amfi_code").asc()], n, "position")
        parts.append(top.select(F.lit(board).alias("board"), "position", "amfi_code", "scheme_name",
                                F.col(value).cast("double").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def filter_options(screen: DataFrame, clean_tx: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each dashboard filter, numbered in code-point order."""
    fund_vals = screen.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("filter"), F.col(c).alias("value")) for c in DASHBOARD_FUND_FILTERS])).alias("_f"))
    tx_vals = clean_tx.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("filter"), F.col(c).alias("value")) for c in DASHBOARD_INVESTOR_FILTERS])).alias("_f"))
    values = fund_vals.unionByName(tx_vals).select("_f.filter", "_f.value").filter(
        F.col("value").isNotNull()).distinct()
    # Binary collation compares UTF-8 bytes, which orders like code points.
    w = Window.partitionBy("filter").orderBy("value")
    return values.withColumn("position", F.row_number().over(w).cast("int"))
