"""Investor analytics over clean transactions: cohorts, SIP continuity,
per-investor summaries and fund flows.

Any single investor or fund may carry a large share of all rows, so every
operator first reduces with map-side-combined aggregations (investor, fund
or investor-date grain) and only orders data at the distinct-date grain,
which is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfpulse.functions.dates import first_of_month


def _typed_amount(kind: str) -> F.Column:
    return F.when(F.col("transaction_type") == kind, F.col("amount_inr"))


def investor_cohort_years(clean_tx: DataFrame) -> DataFrame:
    return clean_tx.groupBy("investor_id").agg(F.year(F.min("transaction_date")).alias("cohort_year"))


def investor_cohorts(clean_tx: DataFrame, funds: DataFrame) -> DataFrame:
    """Per first-transaction year: investors, SIP habits, money invested and the top SIP fund.

    One map-side-combined pass reduces the transactions to (investor, fund)
    pairs; investor cohorts and per-cohort SIP counts of each fund are both
    derived from that pair table.
    """
    invest = F.col("transaction_type").isin("SIP", "Lumpsum")
    pairs = clean_tx.groupBy("investor_id", "amfi_code").agg(
        F.min("transaction_date").alias("_first"),
        F.sum(_typed_amount("SIP")).alias("_sip_sum"),
        F.count(_typed_amount("SIP")).alias("_sip_n"),
        F.sum(F.when(invest, F.col("amount_inr"))).alias("_inv_sum"),
        F.count(F.when(invest, F.lit(1))).alias("_inv_n"))
    per_investor = pairs.groupBy("investor_id").agg(
        F.year(F.min("_first")).alias("cohort_year"),
        F.sum("_sip_sum").alias("_sip_sum"), F.sum("_sip_n").alias("_sip_n"),
        F.sum("_inv_sum").alias("_inv_sum"), F.sum("_inv_n").alias("_inv_n"))
    cohorts = per_investor.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("investor_count"),
        (F.sum("_sip_sum") / F.when(F.sum("_sip_n") > 0, F.sum("_sip_n"))).alias("avg_sip_amount_inr"),
        F.sum("_inv_sum").alias("total_invested_inr"),
        F.sum("_inv_n").alias("investment_transactions"))
    fund_counts = (pairs.filter(F.col("_sip_n") > 0).select("investor_id", "amfi_code", "_sip_n")
                   .join(per_investor.select("investor_id", "cohort_year"), "investor_id")
                   .groupBy("cohort_year", "amfi_code").agg(F.sum("_sip_n").alias("_n")))
    named = fund_counts.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "left")
    best = named.groupBy("cohort_year").agg(F.min(F.struct(
        (-F.col("_n")).alias("neg_n"), F.col("scheme_name").isNull().alias("no_name"),
        F.col("scheme_name").alias("name"), F.col("amfi_code").alias("code"))).alias("_b"))
    return cohorts.join(best, "cohort_year", "left").select(
        F.col("cohort_year").cast("int").alias("cohort_year"), "investor_count", "avg_sip_amount_inr",
        "total_invested_inr", F.col("investment_transactions").cast("long").alias("investment_transactions"),
        F.col("_b.name").alias("top_sip_fund"), F.col("_b.code").alias("amfi_code"),
        (-F.col("_b.neg_n")).alias("sip_transaction_count"))


def sip_continuity(clean_tx: DataFrame, min_sips: int = 6, gap_days: int = 35) -> DataFrame:
    """Gap statistics of investors with at least ``min_sips`` SIP rows.

    The mean of consecutive gaps telescopes to (last - first) / (rows - 1),
    so only the largest gap needs an ordered pass, and that pass runs over
    distinct SIP dates per investor (same-day rows only add zero gaps).
    """
    sips = clean_tx.filter(F.col("transaction_type") == "SIP")
    per_day = sips.groupBy("investor_id", "transaction_date").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("investor_id").orderBy("transaction_date")
    gaps = per_day.withColumn("_gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    per_investor = gaps.groupBy("investor_id").agg(
        F.sum("_rows").alias("sip_transaction_count"),
        F.min("transaction_date").alias("first_sip_date"),
        F.max("transaction_date").alias("last_sip_date"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("max_gap_days"))
    eligible = per_investor.filter(F.col("sip_transaction_count") >= min_sips)
    avg_gap = F.datediff("last_sip_date", "first_sip_date") / (F.col("sip_transaction_count") - 1)
    return eligible.select(
        "investor_id", F.col("sip_transaction_count").cast("long").alias("sip_transaction_count"),
        "first_sip_date", "last_sip_date", avg_gap.cast("double").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
        F.when(avg_gap > gap_days, F.lit("At-risk")).otherwise(F.lit("Continuing")).alias("continuity_status"))


def sip_continuity_summary(continuity: DataFrame) -> DataFrame:
    status = F.col("continuity_status")
    counts = continuity.agg(
        F.count(F.lit(1)).alias("eligible_investors"),
        F.count_if(status == "At-risk").alias("at_risk_investors"),
        F.count_if(status == "Continuing").alias("continuing_investors"))
    eligible = F.col("eligible_investors")
    return counts.select(
        "eligible_investors", "at_risk_investors", "continuing_investors",
        F.when(eligible > 0, 100.0 * F.col("continuing_investors") / eligible).alias("continuity_rate_pct"),
        F.when(eligible > 0, 100.0 * F.col("at_risk_investors") / eligible).alias("at_risk_pct"))


def investor_summary(clean_tx: DataFrame, continuity: DataFrame) -> DataFrame:
    """One row per investor: span, cohort, amounts per type, net investment and funds used."""
    zero = F.lit(0).cast("long")
    per_investor = clean_tx.groupBy("investor_id").agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        *[agg for kind, label in (("SIP", "sip"), ("Lumpsum", "lumpsum"), ("Redemption", "redemption"))
          for agg in (F.count(_typed_amount(kind)).alias(f"{label}_count"),
                      F.coalesce(F.sum(_typed_amount(kind)), zero).alias(f"{label}_amount_inr"))],
        F.count_distinct("amfi_code").alias("funds"))
    net = F.col("sip_amount_inr") + F.col("lumpsum_amount_inr") - F.col("redemption_amount_inr")
    return (per_investor.join(continuity.select("investor_id", "continuity_status"), "investor_id", "left")
            .select("investor_id", "first_date", "last_date", F.year("first_date").alias("cohort_year"),
                    "sip_count", "sip_amount_inr", "lumpsum_count", "lumpsum_amount_inr",
                    "redemption_count", "redemption_amount_inr", net.alias("net_invested_inr"),
                    "funds", "continuity_status"))


def fund_flow_by_month(clean_tx: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    flows = clean_tx.groupBy("amfi_code", first_of_month(F.col("transaction_date")).alias("month")).agg(
        F.coalesce(F.sum(_typed_amount("SIP")), zero).alias("sip_inflow_inr"),
        F.coalesce(F.sum(_typed_amount("Lumpsum")), zero).alias("lumpsum_inflow_inr"),
        F.coalesce(F.sum(_typed_amount("Redemption")), zero).alias("redemption_outflow_inr"),
        F.count(F.lit(1)).alias("transactions"))
    net = F.col("sip_inflow_inr") + F.col("lumpsum_inflow_inr") - F.col("redemption_outflow_inr")
    return flows.select("amfi_code", "month", "sip_inflow_inr", "lumpsum_inflow_inr", "redemption_outflow_inr",
                        net.alias("net_flow_inr"), "transactions")


def approx_distinct_investors_by_state(clean_tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact transactions and HyperLogLog++ distinct investors per state."""
    return clean_tx.groupBy("state").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("investor_id", rsd).cast("long").alias("approx_investors"))


def fund_flow_concentration(flows: DataFrame) -> DataFrame:
    """How concentrated each month's investor inflows (SIP + lump sum) are across funds.

    ``flows`` is the output of :func:`fund_flow_by_month`.  Per month: funds
    with inflows, total inflow, the largest fund (smallest code on ties) and
    its share, and the Herfindahl index of fund shares (0-10,000).  Every
    figure is one partially aggregated reduction per month, so no task
    gathers all funds of a month.
    """
    inflow = (F.col("sip_inflow_inr") + F.col("lumpsum_inflow_inr")).alias("inflow")
    positive = flows.select("amfi_code", "month", inflow).filter(F.col("inflow") > 0)
    per_month = positive.groupBy("month").agg(
        F.count(F.lit(1)).alias("funds"),
        F.sum("inflow").alias("inflow_inr"),
        F.sum(F.col("inflow").cast("double") * F.col("inflow")).alias("_sq"),
        F.min(F.struct((-F.col("inflow")).alias("neg"), F.col("amfi_code").alias("code"))).alias("_top"))
    total = F.col("inflow_inr").cast("double")
    return per_month.select(
        "month", "funds", "inflow_inr", F.col("_top.code").alias("top_fund"),
        (-F.col("_top.neg")).alias("top_fund_inflow_inr"),
        (100.0 * -F.col("_top.neg") / total).alias("top_fund_share_pct"),
        (10000.0 * F.col("_sq") / (total * total)).alias("flow_hhi"))
