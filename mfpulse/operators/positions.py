"""What investors hold, what it earned, and what they are likely to do next.

Rows are first combined per investor, fund and date.  A group is then bounded
by the calendar, however many transactions one investor or fund has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfpulse.functions.stats import money_weighted_return, round_half_up
from mfpulse.operators.performance import attach_scalars

PLAN = ["investor_id", "amfi_code"]


def with_nav(clean_tx: DataFrame, filled_nav: DataFrame) -> DataFrame:
    """Transactions with the ``nav`` of their day and the fund's ``latest`` (date, nav); both null without a NAV."""
    latest = F.max(F.struct("date", "nav")).over(Window.partitionBy("amfi_code"))
    navs = filled_nav.select("amfi_code", F.col("date").alias("transaction_date"), "nav", latest.alias("latest"))
    return clean_tx.select(*PLAN, "transaction_date", "transaction_type", "amount_inr").join(
        navs, ["amfi_code", "transaction_date"], "left")


def investor_capital_gains(clean_tx: DataFrame, filled_nav: DataFrame) -> DataFrame:
    """Holdings, their cost and value, and realised gains per investor and fund, oldest units sold first.

    Sales take units in the order of purchase, so a plan's sales together take
    its first units.  Two running totals therefore replace the matching of
    lots: units bought, and units that sales could not cover.  Units are
    counted in whole thousandths.
    """
    units = F.round(round_half_up(F.col("amount_inr") / F.col("nav"), 3) * 1000).cast("long")
    sale = F.col("transaction_type") == "Redemption"
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    days = with_nav(clean_tx, filled_nav).groupBy(*PLAN, "transaction_date").agg(
        F.max("nav").alias("nav"), F.max("latest").alias("latest"),
        total(F.when(~sale, units)).alias("bought"), total(F.when(sale, units)).alias("sold"),
        F.count_if(F.col("nav").isNull()).alias("unpriced"))

    whole = Window.partitionBy(*PLAN)
    ordered = whole.orderBy("transaction_date")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    short = days.select("*", F.sum(F.col("sold") - F.col("bought")).over(so_far).alias("short"),
                        F.coalesce(F.sum("bought").over(before), F.lit(0)).alias("bought_before"))
    uncovered = short.select("*", F.greatest(F.max("short").over(so_far), F.lit(0)).alias("uncovered"),
                             F.greatest(F.max("short").over(before), F.lit(0)).alias("uncovered_before"))
    taken = uncovered.withColumn("taken", F.sum("sold").over(whole) - F.max("uncovered").over(whole))
    used = F.greatest(F.least(F.col("taken") - F.col("bought_before"), F.col("bought")), F.lit(0))
    covered = F.col("sold") - (F.col("uncovered") - F.col("uncovered_before"))
    held = F.col("bought") - used
    money = lambda c: F.coalesce(F.sum(c * F.col("nav")), F.lit(0.0)) / 1000
    return taken.groupBy(*PLAN).agg(
        (F.sum(held) / 1000).alias("units_held"), money(held).alias("cost_inr"),
        F.coalesce(F.sum(held) * F.max("latest")["nav"] / 1000, F.lit(0.0)).alias("current_value_inr"),
        money(covered - used).alias("realised_gain_inr"),
        (F.max("uncovered") / 1000).alias("uncovered_units"), F.sum("unpriced").alias("unpriced_rows"))


def sip_plan_return(clean_tx: DataFrame, filled_nav: DataFrame) -> DataFrame:
    """Money-weighted annual return of each investor's SIP instalments in a fund, as if all units were kept."""
    sips = with_nav(clean_tx.filter(F.col("transaction_type") == "SIP"), filled_nav).filter(F.col("nav").isNotNull())
    days = sips.groupBy(*PLAN, "transaction_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_inr").alias("paid"), F.max("nav").alias("nav"),
        F.max("latest").alias("latest"))
    worth = F.col("paid") / F.col("nav") * F.col("latest")["nav"]
    years = F.datediff(F.col("latest")["date"], F.col("transaction_date")) / 365
    flow = F.struct(years.alias("years"), F.col("paid").cast("double").alias("paid"), worth.alias("worth"))
    plans = days.groupBy(*PLAN).agg(
        F.sum("rows").alias("instalments"), F.sum("paid").alias("invested_inr"),
        F.max("latest")["date"].alias("end_date"), F.sum(worth).alias("current_value_inr"),
        F.collect_list(F.when((years > 0) & (F.col("paid") > 0), flow)).alias("flows"))
    return plans.select(*PLAN, "instalments", "invested_inr", "end_date", "current_value_inr",
                        money_weighted_return(F.col("flows")).alias("annual_return"))


def sip_miss_forecast(clean_tx: DataFrame, min_sips: int = 6, training_months: int = 12) -> DataFrame:
    """The chance that each regular SIP investor misses the latest month, and whether they did.

    Every month in which an investor paid is an example: the share of months
    missed until then, and whether the next month was missed too.  A straight
    line through the examples of the months before gives the chance, so the
    latest month has no part in its own forecast.  Without examples the chance is the
    investor's own share.
    """
    month = (F.year("transaction_date") * 12 + F.month("transaction_date")).alias("month")
    paid = (clean_tx.filter(F.col("transaction_type") == "SIP").groupBy("investor_id", month)
            .agg(F.count(F.lit(1)).alias("rows")))
    ordered = Window.partitionBy("investor_id").orderBy("month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    examples = paid.select(
        "investor_id", "month", F.sum("rows").over(so_far).alias("sips"),
        (1 - F.count(F.lit(1)).over(so_far) / (F.col("month") - F.min("month").over(so_far) + 1)).alias("share"),
        (~F.lead("month").over(ordered).eqNullSafe(F.col("month") + 1)).alias("missed")
    ).filter(F.col("sips") >= min_sips)
    dated = attach_scalars(examples, paid.agg(F.max("month").alias("latest")))
    missed = F.col("missed").cast("double")
    line = dated.filter((F.col("month") < F.col("latest") - 1)
                        & (F.col("month") >= F.col("latest") - 1 - training_months)).agg(
        F.regr_slope(missed, F.col("share")).alias("slope"), F.avg("share").alias("mean_share"),
        F.avg(missed).alias("mean_missed"))
    chance = (F.coalesce("mean_missed", "share")
              + F.coalesce("slope", F.lit(0.0)) * (F.col("share") - F.coalesce("mean_share", "share")))
    return attach_scalars(dated.filter(F.col("month") == F.col("latest") - 1), line).select(
        "investor_id", F.greatest(F.least(chance, F.lit(1.0)), F.lit(0.0)).alias("miss_probability"), "missed")
