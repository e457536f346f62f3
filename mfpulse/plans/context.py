"""Derived DataFrames shared by the jobs, built lazily once per data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.operators import cleaning, investors, performance, portfolio, reporting, risk, warehouse
from mfpulse.session import run_folder
from mfpulse.sources import payloads
from mfpulse.sources.tables import RawTables


class FundData:
    """Raw tables of one folder plus every derived DataFrame the jobs share.

    Properties are lazy plans, except the scorecard path: the panel, the
    per-fund metrics and the scorecard are written once (see
    :meth:`materialize`) because many later plans read them.  A caller that
    reuses another derived frame across several actions can ``persist`` it
    (or write it) itself.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir)
        self._run_dir: str | None = None
        self._materialized = 0

    def materialize(self, df: DataFrame) -> DataFrame:
        """Cut the lineage of a result that many later plans reuse.

        The rows are written once to the shared checkpoint folder
        (``spark.checkpoint.dir``), so later plans read them back instead of
        re-deriving them, and a lost executor re-reads files rather than
        recomputing the whole chain.
        """
        if self._run_dir is None:
            self._run_dir = run_folder(self.spark, "intermediate")
        self._materialized += 1
        path = f"{self._run_dir}/part{self._materialized:03d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # cleaning
    @cached_property
    def nav_clean(self) -> DataFrame:
        return cleaning.nav_dedup(self.raw.nav_history)

    @cached_property
    def nav_filled(self) -> DataFrame:
        return cleaning.nav_calendar_fill(self.nav_clean)

    @cached_property
    def observed_returns(self) -> DataFrame:
        return cleaning.daily_returns(self.nav_clean)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw.investor_transactions)

    @cached_property
    def performance(self) -> DataFrame:
        return self.raw.scheme_performance

    # star schema
    @cached_property
    def dim_fund(self) -> DataFrame:
        return warehouse.dim_fund(self.raw.fund_master)

    @cached_property
    def dim_date(self) -> DataFrame:
        raw = self.raw
        months = [cleaning.with_valid_month(getattr(raw, t)).select("month_start")
                  for t in cleaning.MONTHLY_TABLES]
        return warehouse.dim_date([
            raw.fund_master.select("launch_date"),
            self.nav_clean.select("date"),
            self.transactions.select("transaction_date"),
            raw.portfolio_holdings.select("portfolio_date"),
            raw.aum_by_fund_house.select("date"),
            raw.benchmark_indices.select("date"),
            *months])

    @cached_property
    def fact_nav(self) -> DataFrame:
        return warehouse.fact_nav(self.nav_filled)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return warehouse.fact_transactions(self.transactions)

    @cached_property
    def fact_performance(self) -> DataFrame:
        return warehouse.fact_performance(self.performance)

    @cached_property
    def fact_aum(self) -> DataFrame:
        return warehouse.fact_aum(self.raw.aum_by_fund_house)

    def star_tables(self) -> dict[str, DataFrame]:
        return {"dim_fund": self.dim_fund, "dim_date": self.dim_date, "fact_nav": self.fact_nav,
                "fact_transactions": self.fact_transactions, "fact_performance": self.fact_performance,
                "fact_aum": self.fact_aum}

    def stored_star_tables(self) -> dict[str, DataFrame]:
        """The star schema written once, for checks that read every table several times."""
        return {name: self.materialize(df) for name, df in self.star_tables().items()}

    # performance study
    @cached_property
    def calendar(self) -> DataFrame:
        return performance.market_dates(self.raw.benchmark_indices)

    @cached_property
    def panel(self) -> DataFrame:
        return performance.panel_nav(self.nav_filled, self.calendar)

    @cached_property
    def aligned_returns(self) -> DataFrame:
        return performance.market_aligned_returns(self.panel)

    @cached_property
    def as_of(self) -> DataFrame:
        return performance.as_of_date(self.panel)

    @cached_property
    def cagr(self) -> DataFrame:
        return performance.trailing_cagr(self.panel)

    @cached_property
    def sharpe(self) -> DataFrame:
        return performance.sharpe_effective_rf(self.aligned_returns)

    @cached_property
    def sortino(self) -> DataFrame:
        return performance.sortino_ratio(self.aligned_returns)

    @cached_property
    def index_returns(self) -> DataFrame:
        return performance.index_returns(self.raw.benchmark_indices, self.calendar)

    @cached_property
    def regression(self) -> DataFrame:
        return performance.alpha_beta(self.aligned_returns, self.index_returns, self.dim_fund)

    @cached_property
    def drawdowns(self) -> DataFrame:
        return performance.drawdown_series(self.panel)

    @cached_property
    def max_drawdown(self) -> DataFrame:
        return performance.max_drawdown(self.drawdowns)

    @cached_property
    def stored_panel(self) -> DataFrame:
        """The panel written once, for plans that read it several times."""
        return self.materialize(self.panel)

    @cached_property
    def scorecard(self) -> DataFrame:
        panel = self.stored_panel
        as_of = self.materialize(performance.as_of_date(panel))
        metrics = self.materialize(performance.scorecard_metrics(
            self.dim_fund, performance.panel_metrics(panel, as_of),
            performance.return_metrics(performance.market_aligned_returns(panel), self.index_returns)))
        return self.materialize(performance.score_funds(metrics, as_of))

    def tracking_series(self, top: int = 5, years: int = 3, min_dates: int = 500):
        chosen = self.scorecard.filter(F.col("score_rank") <= top).select("amfi_code")
        return performance.tracking_window(self.stored_panel, self.raw.benchmark_indices, self.calendar, chosen,
                                           years=years, min_dates=min_dates)

    # risk, investors, portfolio
    @cached_property
    def var(self) -> DataFrame:
        return risk.var_cvar(self.observed_returns, self.performance)

    @cached_property
    def sharpe_by_scheme(self) -> DataFrame:
        return risk.sharpe_by_scheme(self.observed_returns, self.performance)

    @cached_property
    def hhi(self) -> DataFrame:
        return portfolio.sector_hhi(self.raw.portfolio_holdings, self.dim_fund)

    @cached_property
    def continuity(self) -> DataFrame:
        return investors.sip_continuity(self.transactions)

    @cached_property
    def payloads(self) -> DataFrame:
        return payloads.parse_payloads(self.raw.nav_payloads)

    # dashboard
    @cached_property
    def screen(self) -> DataFrame:
        return reporting.fund_screen(self.performance, self.dim_fund)
