"""Cleaning of the raw feeds: NAVs, transactions and the performance snapshot.

Every operator is lazy.  Where a rule rejects input, the rejected rows stay
available as a DataFrame (with a reason) instead of being silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfpulse.functions import with_computed_once
from mfpulse.functions.dates import parse_mixed_date, month_start, valid_month
from mfpulse.functions.stats import is_number
from mfpulse.functions.text import category_token, decimal_value, lookup
from mfpulse.sources.schemas import PERFORMANCE_METRICS

# Canonical transaction types by cleaned token.
TRANSACTION_TYPE_TOKENS = {
    "sip": "SIP",
    "systematicinvestmentplan": "SIP",
    "lumpsum": "Lumpsum",
    "lump sum": "Lumpsum",
    "onetime": "Lumpsum",
    "onetimeinvestment": "Lumpsum",
    "redemption": "Redemption",
    "redeem": "Redemption",
}

# Canonical KYC states by cleaned token.
KYC_STATUS_TOKENS = {
    "verified": "Verified",
    "approved": "Verified",
    "pending": "Pending",
}

TRANSACTION_COLUMNS = ("investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr",
                       "state", "city", "city_tier", "age_group", "gender", "annual_income_lakh",
                       "payment_mode", "kyc_status", "received_at")

def fund_window() -> Window:
    """Each fund's rows in date order."""
    return Window.partitionBy("amfi_code").orderBy("date")


# --------------------------------------------------------------------- NAV

def nav_usable(nav_history: DataFrame) -> DataFrame:
    """Rows with a fund, a date and a readable NAV, with the NAV as a double."""
    return (with_computed_once(nav_history, ["amfi_code", "date", "published_at"], nav=decimal_value(F.col("nav")))
            .select("amfi_code", "date", "nav", "published_at")
            .filter(F.col("amfi_code").isNotNull() & F.col("date").isNotNull() & F.col("nav").isNotNull()))


def nav_latest_versions(nav_history: DataFrame) -> DataFrame:
    """The latest published readable version per (fund, date), positive or not, and how many ``versions`` there were.

    Rows are clustered by fund once; the aggregation and every later
    per-fund window reuse that partitioning instead of shuffling again.
    """
    return (nav_usable(nav_history)
            .repartition("amfi_code")
            .groupBy("amfi_code", "date")
            .agg(F.max_by("nav", "published_at").alias("nav"), F.count(F.lit(1)).alias("versions")))


def nav_dedup(nav_history: DataFrame) -> DataFrame:
    """Clean NAV: latest version per (fund, date), then non-positive NAVs dropped.

    A bad latest version removes the date even when an earlier version was
    positive, because versions are resolved before the positivity rule.
    """
    return positive_navs(nav_latest_versions(nav_history))


def positive_navs(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("nav") > 0).select("amfi_code", "date", "nav")


def nav_restatement_impact(nav_history: DataFrame, clean_tx: DataFrame) -> DataFrame:
    """NAVs corrected after their first publication, and the units that investors' accounts are off by.

    A NAV also prices the days without one that follow it.  Transactions are
    summed per fund and day before they meet those days.
    """
    good = F.col("nav") > 0
    versions = nav_usable(nav_history).repartition("amfi_code").groupBy("amfi_code", "date").agg(
        F.min_by("nav", F.when(good, F.col("published_at"))).alias("first_nav"),
        F.max_by("nav", "published_at").alias("final_nav"), F.max("published_at").alias("corrected_at"))
    priced = versions.filter(F.col("final_nav") > 0).withColumn("_next", F.lead("date").over(fund_window()))
    last_day = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    days = priced.filter(F.col("first_nav") != F.col("final_nav")).select(
        "amfi_code", "date", "first_nav", "final_nav", "corrected_at",
        F.explode(F.sequence("date", last_day)).alias("transaction_date"))
    sale = F.col("transaction_type") == "Redemption"
    traded = clean_tx.groupBy("amfi_code", "transaction_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(~sale, F.col("amount_inr"))).alias("bought"),
        F.sum(F.when(sale, F.col("amount_inr"))).alias("sold"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    key = ["amfi_code", "date", "first_nav", "final_nav", "corrected_at"]
    sums = days.join(traded, ["amfi_code", "transaction_date"], "left").groupBy(*key).agg(
        total("rows").alias("transactions"), total("bought").alias("purchases_inr"),
        total("sold").alias("redemptions_inr"))
    return sums.withColumn("units_due", (F.col("purchases_inr") - F.col("redemptions_inr"))
                           * (1 / F.col("final_nav") - 1 / F.col("first_nav")))


def nav_calendar_fill(clean_nav: DataFrame) -> DataFrame:
    """Every calendar day between each fund's first and last date, NAV carried forward.

    Each observed row expands to the days up to the next observation, so no
    calendar join and no per-fund loop is needed.  A NAV that is missing or
    not positive fails the job when the rows are computed.
    """
    nxt = F.lead("date").over(fund_window())
    spans = clean_nav.select("amfi_code", "date", "nav", nxt.alias("_next"))
    days = F.sequence(F.col("date"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date")))
    checked = F.when(F.col("nav").isNull() | (F.col("nav") <= 0),
                     F.raise_error(F.lit("filled NAV is missing or not positive"))).otherwise(F.col("nav"))
    return (spans.select("amfi_code", F.explode(days).alias("day"), "date", checked.alias("nav"))
            .select("amfi_code", F.col("day").alias("date"), "nav",
                    (F.col("day") != F.col("date")).alias("is_filled")))


def daily_returns(clean_nav: DataFrame) -> DataFrame:
    """Return between consecutive observed NAV dates of each fund (first date dropped)."""
    prev = F.lag("nav").over(fund_window())
    return (clean_nav.select("amfi_code", "date", "nav", prev.alias("_prev"))
            .filter(F.col("_prev").isNotNull())
            .select("amfi_code", "date", "nav", (F.col("nav") / F.col("_prev") - 1).alias("daily_return")))


def nav_cleaning_counts(nav_history: DataFrame) -> DataFrame:
    """One row: rows in, unusable, older duplicates, non-positive, rows out and filled days."""
    raw = nav_history.agg(F.count(F.lit(1)).alias("nav_rows_in"))
    good = F.col("nav") > 0
    per_fund = nav_latest_versions(nav_history).groupBy("amfi_code").agg(
        F.sum("versions").alias("_usable"), F.count(F.lit(1)).alias("_keys"), F.count_if(good).alias("_rows"),
        (F.datediff(F.max(F.when(good, F.col("date"))), F.min(F.when(good, F.col("date")))) + 1).alias("_span"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    out = raw.crossJoin(per_fund.agg(
        total(F.col("_usable")).alias("_usable"), total(F.col("_keys")).alias("_keys"),
        total(F.col("_keys") - F.col("_rows")).alias("nav_nonpositive"),
        total(F.col("_span") - F.col("_rows")).alias("nav_filled")))
    return out.select(
        "nav_rows_in",
        (F.col("nav_rows_in") - F.col("_usable")).alias("nav_unusable"),
        (F.col("_usable") - F.col("_keys")).alias("nav_duplicates"),
        "nav_nonpositive",
        (F.col("_keys") - F.col("nav_nonpositive")).alias("nav_rows_out"),
        F.col("nav_filled").cast("long").alias("nav_filled"))


# ------------------------------------------------------------ transactions

def parse_transaction_dates(transactions: DataFrame) -> DataFrame:
    """Each distinct raw date text with its parsed date and row count.

    Rows are counted per raw value first (map-side combined), so the parser
    runs once per distinct value, not once per row.
    """
    counted = transactions.groupBy(F.col("transaction_date").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    parsed = parse_mixed_date(F.col("raw_value"))
    return counted.select("raw_value", parsed.alias("parsed_date"),
                          parsed.isNotNull().alias("parseable"), "rows")


def normalize_categories(transactions: DataFrame) -> DataFrame:
    """Each distinct raw type and KYC spelling with its canonical value (NULL if unmapped)."""
    parts = []
    for column, mapping in (("transaction_type", TRANSACTION_TYPE_TOKENS),
                            ("kyc_status", KYC_STATUS_TOKENS)):
        counted = transactions.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(column).alias("column_name"), "raw_value",
                                    lookup(category_token(F.col("raw_value")), mapping).alias("canonical"),
                                    "rows"))
    return parts[0].unionByName(parts[1])


def classify_transactions(transactions: DataFrame) -> DataFrame:
    """Raw transactions with cleaned values and a rejection reason (NULL = kept)."""
    amount = decimal_value(F.col("amount_inr"))
    date = parse_mixed_date(F.col("transaction_date"))
    ttype = lookup(category_token(F.col("transaction_type")), TRANSACTION_TYPE_TOKENS)
    kyc = lookup(category_token(F.col("kyc_status")), KYC_STATUS_TOKENS)
    staged = with_computed_once(transactions, [F.col(c) for c in TRANSACTION_COLUMNS],
                                _amount=amount, _date=date, _type=ttype, _kyc=kyc)
    reason = (F.when(F.col("_amount").isNull() | (F.col("_amount") <= 0), F.lit("bad_amount"))
              .when(F.col("_date").isNull(), F.lit("bad_date"))
              .when(F.col("_type").isNull(), F.lit("unknown_type"))
              .when(F.col("_kyc").isNull(), F.lit("unknown_kyc")))
    return staged.withColumn("reject_reason", reason)


def kept_transactions(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNull()).select(
        "investor_id", F.col("_date").alias("transaction_date"), "amfi_code",
        F.col("_type").alias("transaction_type"), F.col("_amount").cast("long").alias("amount_inr"),
        "state", "city", "city_tier", "age_group", "gender", "annual_income_lakh", "payment_mode",
        F.col("_kyc").alias("kyc_status"), "received_at")


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Kept transactions: parsed date, canonical type and KYC, whole-rupee amount > 0 text.

    Repeated rows are kept: a double submission is still two rows.  The
    amount is truncated toward zero after the positivity test, so '0.5'
    passes as 0 (and is reported by the load's constraint check).
    """
    return kept_transactions(classify_transactions(transactions))


def rejected_transactions(transactions: DataFrame) -> DataFrame:
    """Raw rows that cleaning rejects, with the first failing rule."""
    return rejected_rows(classify_transactions(transactions))


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNotNull()).select(*TRANSACTION_COLUMNS, "reject_reason")


def transaction_cleaning_counts(transactions: DataFrame) -> DataFrame:
    classified = classify_transactions(transactions)
    reason = F.col("reject_reason")
    return classified.agg(
        F.count(F.lit(1)).alias("tx_rows_in"),
        F.count_if(reason == "bad_amount").alias("tx_bad_amount"),
        F.count_if(reason.isNotNull() & (reason != "bad_amount")).alias("tx_rejected"),
        F.count_if(reason.isNull()).alias("tx_rows_out"))


# ----------------------------------------------------------- monthly keys

MONTHLY_TABLES = ("monthly_sip_inflows", "category_inflows", "industry_folio_count")


def normalize_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Per monthly table and distinct raw month: the valid key and its first day."""
    parts = []
    for name in MONTHLY_TABLES:
        counted = tables[name].groupBy(F.col("month").alias("raw_month")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "raw_month",
                                    valid_month(F.col("raw_month")).alias("month"),
                                    month_start(F.col("raw_month")).alias("month_start"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_valid_month(df: DataFrame) -> DataFrame:
    """Rows whose ``month`` is a valid key, with its ``month_start``."""
    return df.filter(valid_month(F.col("month")).isNotNull()).withColumn("month_start", month_start(F.col("month")))


# ------------------------------------------------------------ performance

def validate_numeric(performance: DataFrame, columns=PERFORMANCE_METRICS) -> DataFrame:
    """Per metric column: rows whose value is NULL or NaN, and whether there are none."""
    counts = performance.agg(*[
        F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "invalid_values")
    return stacked.select("column_name", F.col("invalid_values").cast("long").alias("invalid_values"),
                          (F.col("invalid_values") == 0).alias("valid"))


def _flag_expression() -> F.Column:
    sharpe, sortino, expense = F.col("sharpe_ratio"), F.col("sortino_ratio"), F.col("expense_ratio_pct")
    in_range = is_number(expense) & (expense >= 0.1) & (expense <= 2.5)
    return F.concat_ws(
        "|",
        F.when(is_number(sharpe) & (sharpe > 3), F.lit("sharpe_ratio_above_3")),
        F.when(is_number(sortino) & (sortino > 3), F.lit("sortino_ratio_above_3")),
        F.when(~in_range, F.lit("expense_ratio_out_of_range")))


def flag_performance(performance: DataFrame) -> DataFrame:
    """The snapshot with exact repeats counted once and an ``anomaly_flags`` column added."""
    return performance.distinct().withColumn("anomaly_flags", _flag_expression())


def anomaly_flags(performance: DataFrame) -> DataFrame:
    return flag_performance(performance).select(
        "amfi_code", "sharpe_ratio", "sortino_ratio", "expense_ratio_pct", "anomaly_flags")


def cleaning_audit(nav_history: DataFrame, transactions: DataFrame, performance: DataFrame) -> DataFrame:
    """One row of counts: what NAV and transaction cleaning removed, filled and flagged."""
    perf = anomaly_flags(performance).agg(F.count_if(F.col("anomaly_flags") != "").alias("perf_flagged"))
    expense = performance.select(F.col("expense_ratio_pct").alias("e")).filter(is_number(F.col("e")))
    bounds = expense.agg(F.min("e").alias("expense_min"), F.max("e").alias("expense_max"))
    return (nav_cleaning_counts(nav_history).crossJoin(transaction_cleaning_counts(transactions))
            .crossJoin(perf).crossJoin(bounds))
