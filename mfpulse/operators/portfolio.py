"""Portfolio concentration of disclosed holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfpulse.functions.stats import is_number
from mfpulse.functions.text import casefold


def sector_hhi(holdings: DataFrame, funds: DataFrame, level: str = "sector") -> DataFrame:
    """Herfindahl index of sector weights (0-10,000) for every equity fund.

    Holdings reduce to (fund, sector) weights before joining the fund list,
    and funds without valid holdings stay with NULL HHI and zero counts.
    """
    equity = funds.filter(casefold(F.col("category")) == "equity").select(
        "amfi_code", "scheme_name", "fund_house", "category")
    valid = holdings.filter(F.col("sector").isNotNull() & F.col(level).isNotNull()
                            & is_number(F.col("weight_pct"))).distinct()
    by_sector = valid.groupBy("amfi_code", level).agg(F.sum("weight_pct").alias("_w"),
                                                      F.count(F.lit(1)).alias("_rows"))
    per_fund = by_sector.groupBy("amfi_code").agg(
        F.sum(F.col("_w") * F.col("_w")).alias("hhi"), F.count(F.lit(1)).alias("sector_count"),
        F.sum("_rows").alias("holdings_count"), F.sum("_w").alias("disclosed_weight_pct"))
    joined = equity.join(per_fund, "amfi_code", "left")
    has = F.col("holdings_count").isNotNull()
    return joined.select(
        "amfi_code", "scheme_name", "fund_house", "category", "hhi",
        F.coalesce("sector_count", F.lit(0)).cast("long").alias("sector_count"),
        F.coalesce("holdings_count", F.lit(0)).cast("long").alias("holdings_count"),
        "disclosed_weight_pct",
        F.when(has, F.lit("Holdings available")).otherwise(F.lit("No holdings rows")).alias("coverage_status"))


def coheld_fund_overlap(clean_tx: DataFrame, holdings: DataFrame) -> DataFrame:
    """For each two funds that some investor bought both of, how far their portfolios hold the same stocks.

    A fund's disclosed holdings travel as one map, so each pair of funds is
    compared once and stocks held by many funds are never joined.
    """
    weight = F.col("weight_pct")
    stocks = holdings.filter(weight.isNotNull() & ~F.isnan(weight)).groupBy("amfi_code", "stock_symbol").agg(
        F.max(weight).alias("weight"))
    portfolios = stocks.groupBy("amfi_code").agg(
        F.map_from_entries(F.collect_list(F.struct("stock_symbol", "weight"))).alias("stocks"))
    bought = (clean_tx.filter(F.col("transaction_type").isin("SIP", "Lumpsum")).select("investor_id", "amfi_code")
              .distinct().join(portfolios.select("amfi_code"), "amfi_code", "left_semi"))
    first = bought.withColumnRenamed("amfi_code", "fund_a")
    second = bought.withColumnRenamed("amfi_code", "fund_b")
    pairs = (first.join(second, "investor_id").filter(F.col("fund_a") < F.col("fund_b"))
             .groupBy("fund_a", "fund_b").agg(F.count(F.lit(1)).alias("common_investors")))
    both = F.map_zip_with("stocks_a", "stocks_b", lambda _, a, b: F.when(a.isNotNull() & b.isNotNull(), F.least(a, b)))
    common = (pairs.join(portfolios.select(F.col("amfi_code").alias("fund_a"), F.col("stocks").alias("stocks_a")), "fund_a")
              .join(portfolios.select(F.col("amfi_code").alias("fund_b"), F.col("stocks").alias("stocks_b")), "fund_b")
              .withColumn("common", F.filter(F.map_values(both), lambda w: w.isNotNull())))
    return common.select("fund_a", "fund_b", "common_investors", F.size("common").cast("long").alias("common_stocks"),
                         F.aggregate("common", F.lit(0.0), lambda total, w: total + w).alias("overlap_pct"))
