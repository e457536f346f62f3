"""Data-quality profiles and checks of raw tables, star tables and results.

Checks return violation counts as DataFrames; callers decide whether a
non-zero count fails a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from mfpulse.functions.ordering import exact_quantiles
from mfpulse.functions.stats import is_finite
from mfpulse.operators.performance import attach_scalars

FUND_ATTRIBUTES = ("fund_house", "category", "sub_category", "risk_category")


def _is_float(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- profiles

def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): type, rows, NULL (and NaN) count, blank texts and distinct values.

    Equal cells are counted before they are shuffled, and each is shuffled
    alone rather than with the rest of its row.  A cell carries the number of
    its column, as names would take more memory than most values.
    """
    columns, parts = [], []
    for table, df in tables.items():
        fields = df.schema.fields
        parts.append(df.select(F.inline(F.array(*[_cell(f, len(columns) + n) for n, f in enumerate(fields)]))))
        columns += [(len(columns) + n, table, f.name, f.dataType.simpleString()) for n, f in enumerate(fields)]
    equal = _union_all(parts).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cells"))
    value, total = F.col("value"), lambda c: F.coalesce(F.sum(c), F.lit(0))
    counts = equal.groupBy("column").agg(
        F.sum("cells").alias("rows"), total(F.when(value.isNull(), F.col("cells"))).alias("null_count"),
        F.count(value).alias("distinct_values"), total(F.when(F.trim(value) == "", F.col("cells"))).alias("empty_count"))
    listed = df.sparkSession.createDataFrame(columns, "column int, table_name string, column_name string, data_type string")
    return listed.join(counts, "column", "left").select(
        "table_name", "column_name", "data_type", *[F.coalesce(c, F.lit(0)).alias(c) for c in (
            "rows", "null_count", "empty_count", "distinct_values")])


def _cell(field: StructField, number: int) -> F.Column:
    """The column's number and its value as text, null for NaN too."""
    value = F.col(f"`{field.name}`")
    if _is_float(field.dataType):
        value = F.when(~F.isnan(value), value + F.lit(0.0))  # makes -0.0 equal 0.0
    return F.struct(F.lit(number).alias("column"), value.cast("string").alias("value"))


def raw_source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, missing cells and repeated rows (all columns compared).

    Rows are told apart by 128 bits of hashes, which take a fraction of the
    memory and shuffle of whole rows.
    """
    parts = []
    for table, df in tables.items():
        missing = []
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            if isinstance(field.dataType, StringType):
                missing.append(F.count_if(c.isNull() | (c == "")))
            elif _is_float(field.dataType):
                missing.append(F.count_if(c.isNull() | F.isnan(c)))
            else:
                missing.append(F.count_if(c.isNull()))
        cells = df.agg(F.count(F.lit(1)).alias("row_count"), sum(missing).alias("missing_cells"))
        distinct_rows = df.select(*_row_hashes(df)).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        parts.append(attach_scalars(cells, distinct_rows).select(
            F.lit(table).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"),
            F.col("missing_cells").cast("long").alias("missing_cells"),
            (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"),
            (F.col("row_count") == 0).alias("is_empty")))
    return _union_all(parts)


def _row_hashes(df: DataFrame) -> list[F.Column]:
    """Two independent hashes of a whole row.

    Spark's hash passes over nulls, so which cells are null is hashed as well.
    """
    cells = [F.col(f"`{f.name}`") + F.lit(0.0) if _is_float(f.dataType) else F.col(f"`{f.name}`")
             for f in df.schema.fields]  # makes -0.0 equal 0.0
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cells])
    return [F.xxhash64(F.lit(seed), nulls, *cells).alias(name) for seed, name in ((1, "_low"), (2, "_high"))]


def attribute_domains(master: DataFrame, attributes=FUND_ATTRIBUTES) -> DataFrame:
    values = master.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("_a")) \
        .select("_a.attribute", "_a.value").filter(F.col("value").isNotNull()).distinct()
    counts = values.groupBy("attribute").agg(F.count(F.lit(1)).alias("distinct_values"))
    return values.join(counts, "attribute")


def _distinct_codes(df: DataFrame, table: str) -> DataFrame:
    return df.select("amfi_code").filter(F.col("amfi_code").isNotNull()).distinct().withColumn(
        "table_name", F.lit(table))


def code_shape_profile(master: DataFrame, nav: DataFrame) -> DataFrame:
    codes = _distinct_codes(master, "fund_master").unionByName(_distinct_codes(nav, "nav_history"))
    return codes.groupBy("table_name", F.length(F.col("amfi_code").cast("string")).alias("code_length")).agg(
        F.count(F.lit(1)).alias("codes"), F.min("amfi_code").alias("min_code"),
        F.max("amfi_code").alias("max_code"))


def code_coverage(master: DataFrame, nav: DataFrame) -> DataFrame:
    m = _distinct_codes(master, "m").select("amfi_code", F.lit(True).alias("in_master"))
    n = _distinct_codes(nav, "n").select("amfi_code", F.lit(True).alias("in_nav"))
    both = m.join(n, "amfi_code", "full_outer").select(
        "amfi_code", F.coalesce("in_master", F.lit(False)).alias("in_master"),
        F.coalesce("in_nav", F.lit(False)).alias("in_nav"))
    status = (F.when(F.col("in_master") & F.col("in_nav"), F.lit("both"))
              .when(F.col("in_master"), F.lit("master_only")).otherwise(F.lit("nav_only")))
    return both.withColumn("status", status)


# ------------------------------------------------------------ star checks

# Foreign keys of the star schema: (child, column, parent, parent column).
STAR_FOREIGN_KEYS = (
    ("fact_nav", "amfi_code", "dim_fund", "amfi_code"),
    ("fact_transactions", "amfi_code", "dim_fund", "amfi_code"),
    ("fact_performance", "amfi_code", "dim_fund", "amfi_code"),
    ("fact_nav", "date_key", "dim_date", "date_key"),
    ("fact_transactions", "date_key", "dim_date", "date_key"),
    ("fact_aum", "date_key", "dim_date", "date_key"),
)

STAR_PRIMARY_KEYS = {
    "dim_fund": ("amfi_code",),
    "dim_date": ("date_key",),
    "fact_nav": ("amfi_code", "date_key"),
    "fact_transactions": ("transaction_id",),
    "fact_performance": ("amfi_code",),
    "fact_aum": ("date_key", "fund_house"),
}

STAR_UNIQUE = {"dim_date": ("full_date",)}

NOT_NULL_COLUMNS = {
    "dim_fund": ("fund_house", "scheme_name", "category", "sub_category", "plan"),
    "fact_transactions": ("investor_id", "amfi_code", "date_key", "transaction_type", "amount_inr", "state",
                          "city", "kyc_status"),
}
NOT_NULL_ALL_COLUMNS = ("dim_date", "fact_nav", "fact_performance", "fact_aum")


def _check_rules(table: str) -> list[tuple[str, F.Column]]:
    """CHECK rules as (column, condition that holds for a valid non-NULL value)."""
    c = F.col
    rules = {
        "dim_date": [("quarter", c("quarter").between(1, 4)), ("month", c("month").between(1, 12)),
                     ("day", c("day").between(1, 31)), ("is_weekend", c("is_weekend").isin(0, 1))],
        "fact_nav": [("nav", c("nav") > 0)],
        "fact_transactions": [("transaction_type", c("transaction_type").isin("SIP", "Lumpsum", "Redemption")),
                              ("amount_inr", c("amount_inr") > 0),
                              ("kyc_status", c("kyc_status").isin("Verified", "Pending"))],
        "fact_performance": [("expense_ratio_pct", (c("expense_ratio_pct") >= 0.1) & (c("expense_ratio_pct") <= 2.5)),
                             ("morningstar_rating", c("morningstar_rating").between(1, 5))],
    }
    return rules.get(table, [])


def foreign_key_check(star: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows per foreign key (NULL child values are not orphans)."""
    parts = []
    for child, column, parent, parent_column in STAR_FOREIGN_KEYS:
        keys = star[parent].select(F.col(parent_column).alias(column)).distinct()
        orphans = (star[child].select(column).filter(F.col(column).isNotNull())
                   .join(keys, column, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows")))
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                    F.lit(parent).alias("parent_table"), "orphan_rows"))
    return _union_all(parts)


def _duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Rows minus distinct key values (NULL keys grouped together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("violations"))


def constraint_check(star: dict[str, DataFrame]) -> DataFrame:
    """Violations per NOT NULL, primary key, UNIQUE and CHECK rule of each star table."""
    parts = []
    for table, df in star.items():
        rules = []
        if table in NOT_NULL_ALL_COLUMNS:
            not_null = df.columns
        else:
            not_null = NOT_NULL_COLUMNS.get(table, ())
        fields = {f.name: f.dataType for f in df.schema.fields}
        for column in not_null:
            c = F.col(column)
            bad = c.isNull() | F.isnan(c) if _is_float(fields[column]) else c.isNull()
            rules.append((f"not_null:{column}", F.count_if(bad)))
        for column, ok in _check_rules(table):
            c = F.col(column)
            present = c.isNotNull() & ~F.isnan(c) if _is_float(fields[column]) else c.isNotNull()
            rules.append((f"check:{column}", F.count_if(present & ~ok)))
        if rules:
            counts = df.agg(*[expr.alias(f"_r{i}") for i, (_, expr) in enumerate(rules)])
            stacked = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
                                for i, (name, _) in enumerate(rules)])
            parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(stacked)))
        parts.append(_duplicate_keys(df, STAR_PRIMARY_KEYS[table]).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
            F.col("violations").cast("long").alias("violations")))
        for column in STAR_UNIQUE.get(table, ()):
            parts.append(_duplicate_keys(df, [column]).select(
                F.lit(table).alias("table_name"), F.lit(f"unique:{column}").alias("rule"),
                F.col("violations").cast("long").alias("violations")))
    return _union_all(parts)


# --------------------------------------------------------- result checks

def panel_coverage(calendar: DataFrame, panel: DataFrame, returns: DataFrame, benchmarks: DataFrame) -> DataFrame:
    per_fund = returns.groupBy("amfi_code").agg(F.count(F.lit(1)).alias("_n"))
    funds = per_fund.agg(F.count(F.lit(1)).alias("funds"), F.min("_n").alias("min_return_observations"))
    dates = calendar.agg(F.count(F.lit(1)).alias("market_dates"))
    span = panel.agg(F.min("date").alias("nav_start"), F.max("date").alias("nav_end"))
    names = benchmarks.agg(F.array_sort(F.collect_set("index_name")).alias("index_names"))
    out = attach_scalars(attach_scalars(attach_scalars(funds, dates), span), names)
    return out.select("funds", "market_dates", F.col("min_return_observations").cast("long"),
                      "nav_start", "nav_end", "index_names")


def dataset_coverage(datasets: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Rows, distinct keys and dates, and date span of (name, frame, key, date column) inputs."""
    parts = []
    for name, df, key, date in datasets:
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.count_distinct(F.col(date)).alias("distinct_dates"), F.min(date).alias("first_date"),
            F.max(date).alias("last_date")).select(F.lit(name).alias("dataset"), "*"))
    return _union_all(parts)


def result_sanity_checks(returns: DataFrame, scorecard: DataFrame) -> DataFrame:
    """The performance study's assertions as (check, observed value, passed)."""
    r = F.col("fund_return")
    nonfinite = returns.agg(F.count_if(~is_finite(r)).cast("double").alias("observed")).select(
        F.lit("returns_finite").alias("check_name"), "observed", (F.col("observed") == 0).alias("passed"))
    p999 = exact_quantiles(returns.select(F.abs(r).alias("a")), "a", {"p": 0.999}).select(
        F.lit("abs_return_p999").alias("check_name"), F.col("p").alias("observed"),
        F.coalesce(F.col("p") < 0.25, F.lit(False)).alias("passed"))
    one_row = scorecard.agg((F.count(F.lit(1)) - F.count_distinct("amfi_code")).cast("double").alias("observed")) \
        .select(F.lit("one_row_per_fund").alias("check_name"), "observed", (F.col("observed") == 0).alias("passed"))
    score = F.col("fund_score")
    in_range = scorecard.agg(F.count_if(score.isNotNull() & ((score < 0) | (score > 100))).cast("double")
                             .alias("observed")).select(F.lit("score_range").alias("check_name"), "observed",
                                                        (F.col("observed") == 0).alias("passed"))
    ranks = scorecard.agg(F.max("sharpe_rank").cast("double").alias("observed"),
                          F.min("sharpe_rank").alias("_lo"), F.count("sharpe_ratio").alias("_n")).select(
        F.lit("sharpe_rank_range").alias("check_name"), "observed",
        F.coalesce((F.col("_lo") == 1) & (F.col("observed") <= F.col("_n")), F.lit(False)).alias("passed"))
    return nonfinite.unionByName(p999).unionByName(one_row).unionByName(in_range).unionByName(ranks)


def nav_staleness(panel: DataFrame, calendar: DataFrame, funds: DataFrame, max_lag: int = 5) -> DataFrame:
    """How many market days each fund's last NAV lags the market calendar.

    A fund's last panel date is the last market date carrying its NAV; its
    position in the numbered calendar (one row per market day, broadcast)
    gives the lag to the latest market date with an equi-join.  Funds more
    than ``max_lag`` market days behind are flagged stale, and so are listed
    funds without any NAV, whose date and lag are null.
    """
    numbered = calendar.select("date", F.row_number().over(Window.orderBy("date")).alias("_pos"))
    last = numbered.agg(F.max("_pos").alias("_last_pos"), F.max("date").alias("last_market_date"))
    per_fund = panel.groupBy("amfi_code").agg(F.max("date").alias("date"))
    listed = funds.filter(F.col("amfi_code").isNotNull()).select("amfi_code", "scheme_name")
    placed = attach_scalars(per_fund.join(F.broadcast(numbered), "date").join(listed, "amfi_code", "full"), last)
    behind = (F.col("_last_pos") - F.col("_pos")).cast("long")
    return placed.select(
        "amfi_code", "scheme_name", F.col("date").alias("latest_nav_date"), "last_market_date",
        behind.alias("market_days_behind"), F.coalesce(behind > max_lag, F.lit(True)).alias("stale"))


def fund_code(text: F.Column) -> F.Column:
    """A fund id as written in an export: white space around it removed, '123.00' read as '123', null if blank."""
    space = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"
    stripped = F.regexp_replace(text, rf"^{space}|{space}\z", "")
    return F.nullif(F.regexp_replace(stripped, r"^([0-9]+)\.0+\z", "$1"), F.lit(""))


def normalize_codes(df: DataFrame, column: str) -> DataFrame:
    """The distinct fund ids of a text column."""
    return df.select(fund_code(F.col(column).cast("string")).alias("code")).filter(F.col("code").isNotNull()).distinct()
