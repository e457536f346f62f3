"""Data-quality, star-schema check and NAV payload jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.operators import quality as ops
from mfpulse.plans.base_sql import date_key_sql, with_base
from mfpulse.plans.context import FundData
from mfpulse.session import run_folder
from mfpulse.sources import payloads
from mfpulse.sources.schemas import EXPORT_SCHEMAS, RAW_TABLES, column_types
from mfpulse.sources.sinks import SUMMARY_SCHEMA, counted_write, export_reports, write_parquet


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dataset_profile(FundData(spark, data_dir).raw.all())


def raw_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw table; the reports on fund attributes and codes are written beside it."""
    data = FundData(spark, data_dir)
    export_reports(spark, code_reports(data), run_folder(spark, "source-profile"))
    return ops.raw_source_profile(data.raw.all())


def code_reports(data: FundData) -> dict[str, DataFrame]:
    master, nav = data.raw.fund_master, data.raw.nav_history
    return {"attribute_domains": ops.attribute_domains(master), "code_shape_profile": ops.code_shape_profile(master, nav),
            "code_coverage": ops.code_coverage(master, nav)}


def attribute_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.attribute_domains(FundData(spark, data_dir).raw.fund_master)


def code_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = FundData(spark, data_dir).raw
    return ops.code_shape_profile(raw.fund_master, raw.nav_history)


def code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = FundData(spark, data_dir).raw
    return ops.code_coverage(raw.fund_master, raw.nav_history)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.foreign_key_check(FundData(spark, data_dir).stored_star_tables())


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.constraint_check(FundData(spark, data_dir).stored_star_tables())


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    data = FundData(spark, data_dir)
    raw = data.raw
    return ops.dataset_coverage([
        ("nav", data.nav_clean, "amfi_code", "date"),
        ("transactions", data.transactions, "investor_id", "transaction_date"),
        ("benchmarks", raw.benchmark_indices.distinct(), "index_name", "date"),
        ("aum", raw.aum_by_fund_house.distinct(), "fund_house", "date"),
        ("holdings", raw.portfolio_holdings.distinct(), "amfi_code", "portfolio_date"),
    ])


def nav_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.nav_payload_audit(FundData(spark, data_dir).payloads)


def scheme_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.scheme_name_match(FundData(spark, data_dir).payloads)


def nav_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the payloads in a new folder and return the NAV rows written there."""
    root = run_folder(spark, "nav-payloads")
    ingest_nav_payloads(spark, data_dir, root)
    return spark.read.schema(payloads.RECORD_SCHEMA).parquet(f"{root}/nav_records").select(
        *[c.split()[0] for c in payloads.RECORD_SCHEMA.split(", ")])


def ingest_nav_payloads(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land NAV service payloads: flattened rows in one folder per scheme,
    failed payloads quarantined with their first failure, and name
    mismatches written as warnings.  Returns (report, rows, path).
    """
    output_dir = output_dir or run_folder(spark, "nav-payloads")
    parsed = FundData(spark, data_dir).payloads
    records = payloads.nav_payload_records(parsed).hint("rebalance", "scheme_code")
    warnings = payloads.scheme_name_match(parsed).filter(~F.col("name_matches"))
    rows = []
    for report, df, folder, key in (("nav_records", records, "nav_records", "scheme_code"),
                                    ("failed_payloads", payloads.failed_payloads(parsed), "quarantine", None),
                                    ("name_warnings", warnings, "name_warnings", None)):
        path = f"{output_dir}/{folder}"
        rows.append((report, counted_write(df, path, "parquet", key), path))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def fetched_nav_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published NAVs merged with the fetched ones, written as a table of its own and read back."""
    data = FundData(spark, data_dir)
    merged = payloads.merge_fetched_navs(data.nav_clean, payloads.fetched_navs(data.payloads))
    return spark.read.parquet(write_parquet(merged, run_folder(spark, "merged-navs")))


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct fund ids in the text exports, to profile the code columns before they are typed."""
    raw = FundData(spark, data_dir).raw
    parts = [ops.normalize_codes(getattr(raw, name), "scheme_code").select(F.lit(name).alias("table_name"), "code")
             for name in EXPORT_SCHEMAS]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------- relational form

def _fields(table: str):
    return column_types(table)


def _is_nan(col: str) -> str:
    return f"NOT (isfinite({col}) OR isinf({col}))"


def _profile_select(table: str, column: str, dtype: str) -> str:
    nulls = f"{column} IS NULL" + (f" OR {_is_nan(column)}" if dtype == "double" else "")
    empty = f"count(*) FILTER (WHERE trim({column}) = '')" if dtype == "string" else "0"
    present = f"CASE WHEN NOT ({_is_nan(column)}) THEN {column} END" if dtype == "double" else column
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type, count(*) AS rows, "
            f"count(*) FILTER (WHERE {nulls}) AS null_count, CAST({empty} AS BIGINT) AS empty_count, "
            f"count(DISTINCT {present}) AS distinct_values FROM {table}")


DATASET_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_select(t, c, d) for t in RAW_TABLES for c, d in _fields(t))


def _missing(column: str, dtype: str) -> str:
    if dtype == "string":
        return f"count(*) FILTER (WHERE {column} IS NULL OR {column} = '')"
    if dtype == "double":
        return f"count(*) FILTER (WHERE {column} IS NULL OR {_is_nan(column)})"
    return f"count(*) FILTER (WHERE {column} IS NULL)"


RAW_SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(_fields(t))} AS column_count, "
    f"CAST({' + '.join(_missing(c, d) for c, d in _fields(t))} AS BIGINT) AS missing_cells, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, count(*) = 0 AS is_empty "
    f"FROM {t}" for t in RAW_TABLES)

ATTRIBUTE_DOMAINS_SQL = """
SELECT attribute, value, count(*) OVER (PARTITION BY attribute) AS distinct_values FROM (
  SELECT DISTINCT attribute, value FROM (
    SELECT 'fund_house' AS attribute, fund_house AS value FROM fund_master
    UNION ALL SELECT 'category', category FROM fund_master
    UNION ALL SELECT 'sub_category', sub_category FROM fund_master
    UNION ALL SELECT 'risk_category', risk_category FROM fund_master) WHERE value IS NOT NULL)
"""

CODE_SHAPE_PROFILE_SQL = """
SELECT table_name, CAST(length(CAST(amfi_code AS VARCHAR)) AS INTEGER) AS code_length, count(*) AS codes,
       min(amfi_code) AS min_code, max(amfi_code) AS max_code
FROM (SELECT DISTINCT 'fund_master' AS table_name, amfi_code FROM fund_master WHERE amfi_code IS NOT NULL
      UNION ALL SELECT DISTINCT 'nav_history', amfi_code FROM nav_history WHERE amfi_code IS NOT NULL)
GROUP BY 1, 2
"""

CODE_COVERAGE_SQL = """
SELECT coalesce(m.amfi_code, n.amfi_code) AS amfi_code, m.amfi_code IS NOT NULL AS in_master,
       n.amfi_code IS NOT NULL AS in_nav,
       CASE WHEN m.amfi_code IS NOT NULL AND n.amfi_code IS NOT NULL THEN 'both'
            WHEN m.amfi_code IS NOT NULL THEN 'master_only' ELSE 'nav_only' END AS status
FROM (SELECT DISTINCT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL) m
FULL OUTER JOIN (SELECT DISTINCT amfi_code FROM nav_history WHERE amfi_code IS NOT NULL) n USING (amfi_code)
"""

STAR_CTES = r"""
star_date_bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT launch_date AS d FROM fund_master UNION ALL SELECT date FROM nav_clean
    UNION ALL SELECT transaction_date FROM tx UNION ALL SELECT portfolio_date FROM portfolio_holdings
    UNION ALL SELECT date FROM aum_by_fund_house UNION ALL SELECT date FROM benchmark_indices
    UNION ALL SELECT month_start FROM valid_sip UNION ALL SELECT month_start FROM valid_folios
    UNION ALL SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) FROM category_inflows
      WHERE regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$'))
),
star_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM star_date_bounds),
s_dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, strftime(d, '%Y-%m-%d') AS full_date,
         year(d) AS year, quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name, day(d) AS day,
         dayname(d) AS day_of_week, CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM star_days
),
s_fact_nav AS (SELECT amfi_code, """ + date_key_sql("date") + r""" AS date_key, nav FROM nav_filled),
s_fact_tx AS (SELECT row_number() OVER () AS transaction_id, investor_id, amfi_code, """ + date_key_sql(
    "transaction_date") + r""" AS date_key, transaction_type, amount_inr, state, city, kyc_status FROM tx),
s_fact_perf AS (SELECT * FROM perf_flagged),
s_fact_aum AS (SELECT """ + date_key_sql("date") + r""" AS date_key, fund_house, aum_lakh_crore, aum_crore, num_schemes
               FROM aum_by_fund_house)
"""

_FK = [("fact_nav", "s_fact_nav", "amfi_code", "dim_fund", "dim_fund"),
       ("fact_transactions", "s_fact_tx", "amfi_code", "dim_fund", "dim_fund"),
       ("fact_performance", "s_fact_perf", "amfi_code", "dim_fund", "dim_fund"),
       ("fact_nav", "s_fact_nav", "date_key", "dim_date", "s_dim_date"),
       ("fact_transactions", "s_fact_tx", "date_key", "dim_date", "s_dim_date"),
       ("fact_aum", "s_fact_aum", "date_key", "dim_date", "s_dim_date")]

FOREIGN_KEY_CHECK_SQL = with_base("\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"count(*) AS orphan_rows FROM {cte} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {pcte} "
    f"WHERE {col} IS NOT NULL)" for child, cte, col, parent, pcte in _FK), STAR_CTES)

_NOT_NULL = {
    "dim_fund": ("dim_fund", ["fund_house", "scheme_name", "category", "sub_category", "plan"], {}),
    "dim_date": ("s_dim_date", ["date_key", "full_date", "year", "quarter", "month", "month_name", "day",
                                "day_of_week", "is_weekend"], {}),
    "fact_nav": ("s_fact_nav", ["amfi_code", "date_key", "nav"], {"nav"}),
    "fact_transactions": ("s_fact_tx", ["investor_id", "amfi_code", "date_key", "transaction_type", "amount_inr",
                                        "state", "city", "kyc_status"], set()),
    "fact_performance": ("s_fact_perf", ["amfi_code", "return_1yr_pct", "return_3yr_pct", "return_5yr_pct",
                                         "benchmark_3yr_pct", "alpha", "beta", "sharpe_ratio", "sortino_ratio",
                                         "std_dev_ann_pct", "max_drawdown_pct", "aum_crore", "expense_ratio_pct",
                                         "morningstar_rating", "anomaly_flags"],
                         {"return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct", "alpha", "beta",
                          "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct",
                          "expense_ratio_pct"}),
    "fact_aum": ("s_fact_aum", ["date_key", "fund_house", "aum_lakh_crore", "aum_crore", "num_schemes"],
                 {"aum_lakh_crore"}),
}
_CHECKS = {
    "dim_date": [("quarter", "quarter BETWEEN 1 AND 4"), ("month", "month BETWEEN 1 AND 12"),
                 ("day", "day BETWEEN 1 AND 31"), ("is_weekend", "is_weekend IN (0, 1)")],
    "fact_nav": [("nav", "nav > 0")],
    "fact_transactions": [("transaction_type", "transaction_type IN ('SIP', 'Lumpsum', 'Redemption')"),
                          ("amount_inr", "amount_inr > 0"), ("kyc_status", "kyc_status IN ('Verified', 'Pending')")],
    "fact_performance": [("expense_ratio_pct", "expense_ratio_pct >= 0.1 AND expense_ratio_pct <= 2.5"),
                         ("morningstar_rating", "morningstar_rating BETWEEN 1 AND 5")],
}
_PK = {"dim_fund": "amfi_code", "dim_date": "date_key", "fact_nav": "amfi_code, date_key",
       "fact_transactions": "transaction_id", "fact_performance": "amfi_code", "fact_aum": "date_key, fund_house"}


def _constraint_parts():
    parts = []
    for table, (cte, cols, floats) in _NOT_NULL.items():
        for c in cols:
            cond = f"{c} IS NULL" + (f" OR {_is_nan(c)}" if c in floats else "")
            parts.append(f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, count(*) FILTER (WHERE {cond}) "
                         f"AS violations FROM {cte}")
        for c, ok in _CHECKS.get(table, []):
            present = f"{c} IS NOT NULL" + (f" AND NOT ({_is_nan(c)})" if c in floats else "")
            parts.append(f"SELECT '{table}', 'check:{c}', count(*) FILTER (WHERE {present} AND NOT ({ok})) FROM {cte}")
        parts.append(f"SELECT '{table}', 'primary_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_PK[table]} "
                     f"FROM {cte})) FROM {cte}")
    parts.append("SELECT 'dim_date', 'unique:full_date', count(*) - count(DISTINCT full_date) FROM s_dim_date")
    return parts


CONSTRAINT_CHECK_SQL = with_base("\nUNION ALL\n".join(_constraint_parts()), STAR_CTES)

DATASET_COVERAGE_SQL = with_base("""
SELECT 'nav' AS dataset, count(*) AS rows, count(DISTINCT amfi_code) AS distinct_keys,
       count(DISTINCT date) AS distinct_dates, min(date) AS first_date, max(date) AS last_date FROM nav_clean
UNION ALL SELECT 'transactions', count(*), count(DISTINCT investor_id), count(DISTINCT transaction_date),
       min(transaction_date), max(transaction_date) FROM tx
UNION ALL SELECT 'benchmarks', count(*), count(DISTINCT index_name), count(DISTINCT date), min(date), max(date)
       FROM (SELECT DISTINCT * FROM benchmark_indices)
UNION ALL SELECT 'aum', count(*), count(DISTINCT fund_house), count(DISTINCT date), min(date), max(date)
       FROM (SELECT DISTINCT * FROM aum_by_fund_house)
UNION ALL SELECT 'holdings', count(*), count(DISTINCT amfi_code), count(DISTINCT portfolio_date), min(portfolio_date),
       max(portfolio_date) FROM (SELECT DISTINCT * FROM portfolio_holdings)
""")

PAYLOAD_CTES = r"""
pl_obj AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
           FROM nav_payloads),
pl_parts AS (
  SELECT *, CASE WHEN is_obj THEN json_type(json_extract(body, '$.meta')) END AS meta_t,
         CASE WHEN is_obj THEN json_type(json_extract(body, '$.data')) END AS data_t,
         CASE WHEN is_obj THEN json_extract_string(body, '$.meta.scheme_code') END AS code_txt,
         CASE WHEN is_obj THEN json_extract_string(body, '$.meta.scheme_name') END AS name_txt
  FROM pl_obj
),
pl_fields AS (
  SELECT *, CASE WHEN data_t = 'ARRAY' THEN json_array_length(json_extract(body, '$.data')) END AS records,
         CASE WHEN data_t = 'ARRAY' THEN list_bool_or([json_exists(r, '$.date') FOR r IN json_extract(body, '$.data[*]')]) END AS has_date,
         CASE WHEN data_t = 'ARRAY' THEN list_bool_or([json_exists(r, '$.nav') FOR r IN json_extract(body, '$.data[*]')]) END AS has_nav
  FROM pl_parts
),
pl_audit AS (
  SELECT payload_id, requested_code, requested_name, body, code_txt, name_txt,
    CASE WHEN NOT is_obj THEN 'not_object'
         WHEN coalesce(meta_t, '') <> 'OBJECT' OR coalesce(data_t, '') <> 'ARRAY' THEN 'no_meta_or_data'
         WHEN records = 0 THEN 'no_records'
         WHEN NOT coalesce(has_date, false) OR NOT coalesce(has_nav, false) THEN 'missing_fields'
         WHEN code_txt IS NULL OR NOT regexp_matches(code_txt, '^-?[0-9]+$')
              OR TRY_CAST(code_txt AS BIGINT) IS DISTINCT FROM requested_code THEN 'code_mismatch' END AS failure,
    CAST(records AS BIGINT) AS records
  FROM pl_fields
)
"""

NAV_PAYLOAD_AUDIT_SQL = with_base("SELECT payload_id, requested_code, failure, records FROM pl_audit", PAYLOAD_CTES)

SCHEME_NAME_MATCH_SQL = with_base("""
SELECT payload_id, requested_name, coalesce(name_txt, '') AS scheme_name,
       list_has_all(regexp_extract_all(lower(coalesce(name_txt, '')), '[a-z0-9]+'),
                    regexp_extract_all(lower(coalesce(requested_name, '')), '[a-z0-9]+')) AS name_matches
FROM pl_audit WHERE failure IS NULL
""", PAYLOAD_CTES)

NAV_PAYLOAD_INGEST_SQL = with_base(r"""
SELECT payload_id, CAST(code_txt AS BIGINT) AS scheme_code, requested_name AS requested_scheme_name,
       coalesce(name_txt, '') AS scheme_name,
       CASE WHEN regexp_matches(d, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END AS date,
       CASE WHEN regexp_matches(n, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(n AS DOUBLE) END AS nav
FROM (SELECT payload_id, code_txt, requested_name, name_txt,
             regexp_replace(json_extract_string(r, '$.date'), '^\s+|\s+$', '', 'g') AS d,
             regexp_replace(json_extract_string(r, '$.nav'), '^\s+|\s+$', '', 'g') AS n
      FROM (SELECT *, unnest(json_extract(body, '$.data[*]')) AS r FROM pl_audit WHERE failure IS NULL))
""", PAYLOAD_CTES)

FETCHED_NAV_MERGE_SQL = with_base("""
SELECT amfi_code, date, coalesce(h.nav, f.nav) AS nav, h.nav AS history_nav, f.nav AS fetched_nav,
       CASE WHEN f.nav IS NULL THEN 'history_only' WHEN h.nav IS NULL THEN 'fetched_only'
            WHEN abs(h.nav - f.nav) > 0.0001 * h.nav THEN 'differ' ELSE 'agree' END AS status
FROM nav_clean h FULL JOIN fetched f USING (amfi_code, date)
""", PAYLOAD_CTES.rstrip() + f""",
flattened AS ({NAV_PAYLOAD_INGEST_SQL}),
fetched AS (
  SELECT r.scheme_code AS amfi_code, r.date, r.nav
  FROM flattened r JOIN (SELECT DISTINCT payload_id, fetched_at FROM nav_payloads) p USING (payload_id)
  WHERE r.date IS NOT NULL AND r.nav > 0
  QUALIFY row_number() OVER (PARTITION BY r.scheme_code, r.date ORDER BY p.fetched_at DESC, payload_id DESC, r.nav DESC) = 1
)
""")

NORMALIZE_CODES_SQL = r"""
SELECT DISTINCT table_name, regexp_replace(code, '^([0-9]+)\.0+$', '\1') AS code
FROM (SELECT table_name, regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS code
      FROM (SELECT 'fund_master_export' AS table_name, scheme_code FROM fund_master_export
            UNION ALL SELECT 'nav_history_export', scheme_code FROM nav_history_export))
WHERE code <> ''
"""
