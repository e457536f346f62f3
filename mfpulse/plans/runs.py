"""Multi-stage runs: warehouse load, analytics and study reports, dashboard
exports, report figures and the full refresh that chains them.

Each run writes into a fresh folder (by default a new run folder under the
shared checkpoint root) and returns a small summary DataFrame.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.operators import cleaning, investors, quality, reporting, validation, warehouse
from mfpulse.operators import performance as perf_ops
from mfpulse.operators import risk as risk_ops
from mfpulse.plans import quality as quality_jobs
from mfpulse.plans.base_sql import with_base
from mfpulse.plans.context import FundData
from mfpulse.plans.quality import STAR_CTES
from mfpulse.session import run_folder
from mfpulse.sources.sinks import VersionedTables, counted_write, export_reports

class RunFailed(RuntimeError):
    """A stage of a run found data that must not be published."""


# ------------------------------------------------------------ warehouse load

SOURCE_AS_GIVEN = ("fund_master", "portfolio_holdings", "aum_by_fund_house", "benchmark_indices",
                   "monthly_sip_inflows", "category_inflows", "industry_folio_count")
LOAD_SCHEMA = "table_name string, rows bigint, orphan_rows bigint, constraint_violations bigint, loaded boolean"


def reconcile_counts(expected: dict[str, int], written: dict[str, int]) -> None:
    """Fail where a table holds another number of rows than went into it."""
    differing = {name: (rows, written.get(name)) for name, rows in expected.items() if written.get(name) != rows}
    if differing:
        raise RunFailed(f"tables with other row counts than expected: {differing}")


def load_warehouse(spark: SparkSession, data_dir: str, warehouse_root: str) -> DataFrame:
    """Clean, model, verify and publish the warehouse, all tables or none.

    Every table is written into a new version folder first: the cleaned
    sources, then the star schema built from what was just written, so each raw
    table is cleaned once.  Row counts observed while writing are reconciled
    with the written files, foreign keys and constraints are checked on the
    written star tables, and the version is committed only when every count is
    zero.
    """
    data = FundData(spark, data_dir)
    raw = data.raw
    transactions = data.materialize(cleaning.classify_transactions(raw.investor_transactions))
    tables = VersionedTables(spark, warehouse_root)
    version = tables.new_version()
    written, expected = {}, {}

    def write(frames: dict[str, DataFrame]) -> None:
        for name, df in frames.items():
            path = tables.table_path(version, name)
            expected[name] = counted_write(df, path, "parquet")
            written[name] = spark.read.schema(df.schema).parquet(path)

    write({
        "src_nav_history": data.nav_filled,
        "src_investor_transactions": cleaning.kept_transactions(transactions),
        "src_scheme_performance": cleaning.flag_performance(raw.scheme_performance),
        **{f"src_{name}": getattr(raw, name) for name in SOURCE_AS_GIVEN},
    })
    if not expected["src_nav_history"]:
        raise validation.DataValidationError("clean NAV history is empty")
    star = warehouse.star_schema({name.removeprefix("src_"): df for name, df in written.items()})
    write(star)
    counted_write(cleaning.rejected_rows(transactions),
                   f"{warehouse_root}/quarantine/{version}/rejected_transactions", "parquet")
    counted_write(validation.cleaning_errors(raw.investor_transactions, raw.scheme_performance, raw.all()),
                   f"{warehouse_root}/quarantine/{version}/cleaning_errors", "parquet")
    counts = {name: df.count() for name, df in written.items()}
    reconcile_counts(expected, counts)
    written_star = {name: written[name] for name in star}
    orphans: dict[str, int] = {}
    for row in quality.foreign_key_check(written_star).collect():
        orphans[row["child_table"]] = orphans.get(row["child_table"], 0) + row["orphan_rows"]
    violations: dict[str, int] = {}
    for row in quality.constraint_check(written_star).collect():
        violations[row["table_name"]] = violations.get(row["table_name"], 0) + row["violations"]
    summary = [(name, counts[name], orphans.get(name, 0), violations.get(name, 0)) for name in expected]
    loaded = all(o == 0 and v == 0 for _, _, o, v in summary)
    if loaded:
        tables.commit(version)
    return spark.createDataFrame([(*row, loaded) for row in summary], LOAD_SCHEMA)


def clean_and_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_warehouse(spark, data_dir, run_folder(spark, "warehouse"))


_SRC_ROWS = [
    ("src_nav_history", "SELECT count(*) FROM nav_filled"),
    ("src_investor_transactions", "SELECT count(*) FROM tx"),
    ("src_scheme_performance", "SELECT count(*) FROM perf_flagged"),
    *[(f"src_{t}", f"SELECT count(*) FROM {t}") for t in SOURCE_AS_GIVEN],
    ("dim_fund", "SELECT count(*) FROM dim_fund"), ("dim_date", "SELECT count(*) FROM s_dim_date"),
    ("fact_nav", "SELECT count(*) FROM s_fact_nav"), ("fact_transactions", "SELECT count(*) FROM s_fact_tx"),
    ("fact_performance", "SELECT count(*) FROM s_fact_perf"), ("fact_aum", "SELECT count(*) FROM s_fact_aum"),
]

CLEAN_AND_LOAD_WAREHOUSE_SQL = with_base(f"""
SELECT table_name, rows, orphan_rows, constraint_violations,
       (SELECT sum(orphan_rows) + sum(constraint_violations) FROM load_rows) = 0 AS loaded
FROM load_rows
""", STAR_CTES + """,
fk AS (""" + quality_jobs.FOREIGN_KEY_CHECK_SQL.split(STAR_CTES.strip())[1].strip() + """),
cc AS (""" + quality_jobs.CONSTRAINT_CHECK_SQL.split(STAR_CTES.strip())[1].strip() + """),
load_rows AS (
  SELECT t.table_name, t.rows, CAST(coalesce((SELECT sum(orphan_rows) FROM fk WHERE child_table = t.table_name), 0) AS BIGINT)
           AS orphan_rows,
         CAST(coalesce((SELECT sum(violations) FROM cc WHERE cc.table_name = t.table_name), 0) AS BIGINT)
           AS constraint_violations
  FROM (""" + "\n    UNION ALL ".join(f"SELECT '{n}' AS table_name, ({q}) AS rows" for n, q in _SRC_ROWS) + """) t
)""")


# ------------------------------------------------------------- report runs

def analytics_reports(data: FundData) -> dict[str, DataFrame]:
    """The risk and investor reports; what several of them read is cleaned and written once."""
    tx = data.materialize(data.transactions.select(
        "investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr"))
    returns = data.materialize(data.observed_returns)
    continuity = data.materialize(investors.sip_continuity(tx))
    return {
        "daily_returns": returns,
        "var_cvar": risk_ops.var_cvar(returns, data.performance),
        "rolling_sharpe": risk_ops.rolling_sharpe(returns),
        "investor_cohorts": investors.investor_cohorts(tx, data.dim_fund),
        "sip_continuity": continuity,
        "sip_continuity_summary": investors.sip_continuity_summary(continuity),
        "sector_hhi": data.hhi,
        "sharpe_by_scheme": risk_ops.sharpe_by_scheme(returns, data.performance),
    }


def risk_and_investor_analytics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every risk and investor report; returns (report, rows, path)."""
    data = FundData(spark, data_dir)
    return export_reports(spark, analytics_reports(data), output_dir or run_folder(spark, "analytics"))


def study_reports(data: FundData, min_dates: int = 500) -> dict[str, DataFrame]:
    series, _ = data.tracking_series(min_dates=min_dates)
    return {
        "market_aligned_returns": data.aligned_returns,
        "trailing_cagr": data.cagr,
        "sharpe_effective_rf": data.sharpe,
        "sortino_ratio": data.sortino,
        "alpha_beta": data.regression,
        "max_drawdown": data.max_drawdown,
        "fund_scorecard": data.scorecard,
        "tracking_error": perf_ops.tracking_error(series, data.dim_fund),
        "rebased_comparison": perf_ops.rebased_comparison(series),
    }


def performance_scorecard_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                 min_dates: int = 500) -> DataFrame:
    """Export the performance study; fails when a sanity assertion does not hold."""
    data = FundData(spark, data_dir)
    checks = quality.result_sanity_checks(data.aligned_returns, data.scorecard).collect()
    failed = [c["check_name"] for c in checks if not c["passed"]]
    if failed:
        raise RunFailed(f"performance sanity checks failed: {failed}")
    return export_reports(spark, study_reports(data, min_dates), output_dir or run_folder(spark, "performance"))


def dashboard_tables(data: FundData) -> dict[str, DataFrame]:
    raw, tx = data.raw, data.transactions
    filtered = reporting.filter_investors(tx)
    return {
        "industry_kpis": reporting.industry_kpis(raw.aum_by_fund_house, raw.monthly_sip_inflows,
                                                 raw.industry_folio_count),
        "aum_trend": reporting.aum_trend(raw.aum_by_fund_house),
        "aum_latest_ranking": reporting.aum_latest_ranking(raw.aum_by_fund_house),
        "scorecard_top10": reporting.scorecard_view(data.scorecard, n=10),
        "indexed_nav_top10": reporting.indexed_nav(
            data.nav_filled, data.scorecard.filter(F.col("score_rank") <= 10), data.dim_fund, years=None),
        "indexed_benchmarks": reporting.indexed_benchmarks(
            raw.benchmark_indices, raw.benchmark_indices.agg(F.min("date").alias("start"), F.max("date").alias("end"))),
        "sip_by_state": reporting.sip_by_state(filtered, 12),
        "transaction_mix": reporting.transaction_mix(filtered),
        "sip_box_by_age": reporting.sip_box_by_age(tx),
        "monthly_volume_dense": reporting.monthly_volume_dense(tx),
        "sip_vs_index": reporting.sip_vs_index(raw.monthly_sip_inflows, raw.benchmark_indices),
        "peak_sip_month": reporting.peak_sip_month(raw.monthly_sip_inflows),
        "category_flow_pivot": reporting.category_flow_pivot(raw.category_inflows),
        "top_categories_fy": reporting.top_categories_fy(raw.category_inflows, n=8),
        "folio_trend": reporting.folio_trend(raw.industry_folio_count),
    }


def dashboard_datasets_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    data = FundData(spark, data_dir)
    return export_reports(spark, dashboard_tables(data), output_dir or run_folder(spark, "dashboard"))


FIGURES_SCHEMA = "section string, item string, value double, text string"


def _figure(item: str, value, text=None) -> F.Column:
    text = F.lit(None).cast("string") if text is None else text
    return F.struct(F.lit(item).alias("item"), value.cast("double").alias("value"), text.alias("text"))


def report_figures(data: FundData) -> DataFrame:
    """Headline figures, leaderboards and data-quality counts as (section, item, value, text)."""
    raw = data.raw
    kpis = reporting.industry_kpis(raw.aum_by_fund_house, raw.monthly_sip_inflows, raw.industry_folio_count)
    kpi_rows = kpis.select(F.lit("industry").alias("section"), F.inline(F.array(
        _figure("total_aum_lakh_crore", F.col("total_aum_lakh_crore"), F.col("latest_aum_date").cast("string")),
        _figure("total_schemes", F.col("total_schemes")),
        _figure("latest_sip_inflow_crore", F.col("latest_sip_inflow_crore"), F.col("latest_sip_month")),
        _figure("latest_total_folios_crore", F.col("latest_total_folios_crore"), F.col("latest_folio_month")))))
    leaders = reporting.report_leaders(data.scorecard, data.var, data.hhi, 10).select(
        F.concat(F.lit("leaders:"), "board").alias("section"), F.col("position").cast("string").alias("item"),
        "value", F.concat_ws(" ", F.col("amfi_code").cast("string"), "scheme_name").alias("text"))
    continuity = investors.sip_continuity_summary(data.continuity).select(
        F.lit("investors").alias("section"), F.inline(F.array(*[
            _figure(c, F.col(c)) for c in ("eligible_investors", "at_risk_investors", "continuing_investors", "continuity_rate_pct",
                      "at_risk_pct")])))
    audit = cleaning.cleaning_audit(raw.nav_history, raw.investor_transactions, raw.scheme_performance)
    audit_rows = audit.select(F.lit("data_quality").alias("section"), F.inline(F.array(*[
        _figure(c, F.col(c)) for c in audit.columns])))
    coverage = quality_jobs.dataset_coverage(data.spark, data.data_dir).select(
        F.lit("coverage").alias("section"), F.col("dataset").alias("item"), F.col("rows").cast("double").alias("value"),
        F.concat_ws(" .. ", F.col("first_date").cast("string"), F.col("last_date").cast("string")).alias("text"))
    return kpi_rows.unionByName(leaders).unionByName(continuity).unionByName(audit_rows).unionByName(coverage)


def final_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_figures(FundData(spark, data_dir))


# ------------------------------------------------------------- full refresh

RUN_SCHEMA = "stage string, status string, detail string, path string"


def full_refresh_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile, clean and load, analyse, score and export, stopping at the first failure.

    A load whose checks find orphans or violations is a failure: nothing is
    published and the later stages are skipped.  Returns one row per stage.
    """
    root = output_dir or run_folder(spark, "full-refresh")
    data = FundData(spark, data_dir)
    stages = [
        ("source_profile", lambda path: export_reports(spark, {
            "raw_source_profile": quality.raw_source_profile(data.raw.all()),
            **quality_jobs.code_reports(data)}, path)),
        ("clean_and_load", lambda path: _require_loaded(load_warehouse(spark, data_dir, path))),
        ("analytics", lambda path: export_reports(spark, analytics_reports(data), path)),
        ("performance", lambda path: performance_scorecard_report(spark, data_dir, path)),
        ("dashboard", lambda path: export_reports(spark, dashboard_tables(data), path)),
    ]
    results, failed = [], False
    for stage, action in stages:
        path = f"{root}/{stage}"
        if failed:
            results.append((stage, "skipped", None, None))
            continue
        try:
            summary = action(path)
            results.append((stage, "ok", f"{summary.count()} outputs", path))
        except (RunFailed, ValueError, PySparkException) as exc:
            failed = True
            results.append((stage, "failed", str(exc), path))
    return spark.createDataFrame(results, RUN_SCHEMA)


def _require_loaded(summary: DataFrame) -> DataFrame:
    rows = summary.collect()
    if not all(r["loaded"] for r in rows):
        bad = [r["table_name"] for r in rows if r["orphan_rows"] or r["constraint_violations"]]
        raise RunFailed(f"warehouse checks failed for {bad}; nothing was published")
    return summary
