"""Relational definitions (DuckDB dialect) of the shared derived tables.

Each job's ``*_SQL`` constant is ``with_base(<final select>)``: the common
table expressions below define clean NAV, the calendar fill, observed and
market-aligned returns, clean transactions and the fund dimension over the
raw tables, registered as views under their own names.
"""

BASE_CTES = r"""
nav_usable AS (
  SELECT amfi_code, date, published_at,
         CASE WHEN regexp_matches(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS nav
  FROM nav_history
),
nav_versions AS (
  SELECT amfi_code, date, arg_max(nav, published_at) AS nav
  FROM nav_usable
  WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav IS NOT NULL
  GROUP BY amfi_code, date
),
nav_clean AS (SELECT amfi_code, date, nav FROM nav_versions WHERE nav > 0),
nav_spans AS (
  SELECT amfi_code, date AS obs_date, nav,
         coalesce(lead(date) OVER (PARTITION BY amfi_code ORDER BY date) - date, 1) AS span_days
  FROM nav_clean
),
nav_filled AS (
  SELECT amfi_code, CAST(obs_date + CAST(i AS INTEGER) AS DATE) AS date, nav, i > 0 AS is_filled
  FROM (SELECT amfi_code, obs_date, nav, unnest(range(0, span_days)) AS i FROM nav_spans)
),
obs_returns AS (
  SELECT amfi_code, date, nav, nav / prev - 1 AS daily_return
  FROM (SELECT amfi_code, date, nav, lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS prev FROM nav_clean)
  WHERE prev IS NOT NULL
),
market_dates AS (
  SELECT DISTINCT date FROM benchmark_indices WHERE index_name = 'NIFTY50' AND close_value IS NOT NULL
),
panel AS (
  SELECT f.amfi_code, f.date, f.nav FROM nav_filled f WHERE f.date IN (SELECT date FROM market_dates)
),
aligned AS (
  SELECT amfi_code, date, nav, nav / prev - 1 AS fund_return
  FROM (SELECT amfi_code, date, nav, lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS prev FROM panel)
  WHERE prev IS NOT NULL
),
tx_text AS (
  SELECT *, regexp_replace(transaction_date, '^\s+|\s+$', '', 'g') AS d_txt,
         regexp_replace(amount_inr, '^\s+|\s+$', '', 'g') AS a_txt,
         regexp_replace(lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')), '[^a-z0-9 ]', '', 'g') AS t_tok,
         regexp_replace(lower(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g')), '[^a-z0-9 ]', '', 'g') AS k_tok
  FROM investor_transactions
),
tx_staged AS (
  SELECT *,
    CASE WHEN regexp_matches(a_txt, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(a_txt AS DOUBLE) END AS amount_val,
    coalesce(
      CASE WHEN regexp_matches(d_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(d_txt, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches(d_txt, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(d_txt, '%d-%m-%Y') AS DATE) END,
      CASE WHEN regexp_matches(d_txt, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(d_txt, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_matches(d_txt, '^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$') THEN CAST(try_strptime(d_txt, '%d %b %Y') AS DATE) END
    ) AS date_val,
    CASE t_tok WHEN 'sip' THEN 'SIP' WHEN 'systematicinvestmentplan' THEN 'SIP'
               WHEN 'lumpsum' THEN 'Lumpsum' WHEN 'lump sum' THEN 'Lumpsum' WHEN 'onetime' THEN 'Lumpsum'
               WHEN 'onetimeinvestment' THEN 'Lumpsum'
               WHEN 'redemption' THEN 'Redemption' WHEN 'redeem' THEN 'Redemption' END AS type_val,
    CASE k_tok WHEN 'verified' THEN 'Verified' WHEN 'approved' THEN 'Verified' WHEN 'pending' THEN 'Pending' END AS kyc_val
  FROM tx_text
),
tx_classified AS (
  SELECT *, CASE WHEN amount_val IS NULL OR amount_val <= 0 THEN 'bad_amount'
                 WHEN date_val IS NULL THEN 'bad_date'
                 WHEN type_val IS NULL THEN 'unknown_type'
                 WHEN kyc_val IS NULL THEN 'unknown_kyc' END AS reject_reason
  FROM tx_staged
),
tx AS (
  SELECT investor_id, date_val AS transaction_date, amfi_code, type_val AS transaction_type,
         CAST(trunc(amount_val) AS BIGINT) AS amount_inr, state, city, city_tier, age_group, gender,
         annual_income_lakh, payment_mode, kyc_val AS kyc_status, received_at
  FROM tx_classified WHERE reject_reason IS NULL
),
dim_fund AS (
  SELECT amfi_code, fund_house, scheme_name, category, sub_category, plan, launch_date, benchmark,
         expense_ratio_pct, exit_load_pct, min_sip_amount, min_lumpsum_amount, fund_manager, risk_category,
         sebi_category_code
  FROM (SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY source_line) AS rn FROM fund_master)
  WHERE rn = 1
),
perf AS (SELECT DISTINCT * FROM scheme_performance),
perf_flagged AS (
  SELECT *, concat_ws('|',
      CASE WHEN (isfinite(sharpe_ratio) OR isinf(sharpe_ratio)) AND sharpe_ratio > 3 THEN 'sharpe_ratio_above_3' END,
      CASE WHEN (isfinite(sortino_ratio) OR isinf(sortino_ratio)) AND sortino_ratio > 3 THEN 'sortino_ratio_above_3' END,
      CASE WHEN NOT coalesce((isfinite(expense_ratio_pct) OR isinf(expense_ratio_pct)) AND expense_ratio_pct >= 0.1 AND expense_ratio_pct <= 2.5, false)
           THEN 'expense_ratio_out_of_range' END) AS anomaly_flags
  FROM perf
),
valid_sip AS (
  SELECT *, CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_start FROM monthly_sip_inflows
  WHERE regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$')
),
valid_folios AS (
  SELECT *, CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_start FROM industry_folio_count
  WHERE regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$')
)
"""


def with_base(select_sql: str, extra_ctes: str = "") -> str:
    """A full query: the shared CTEs, optional extra CTEs, then the final select."""
    extra = f",\n{extra_ctes.strip()}" if extra_ctes.strip() else ""
    return f"WITH {BASE_CTES.strip()}{extra}\n{select_sql.strip()}\n"


def half_up(expr: str, digits: int) -> str:
    """Round the decimal form of a double, halves away from zero."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


def half_even(expr: str, digits: int) -> str:
    """Round like numpy: scale, round half to even, scale back."""
    scale = 10 ** digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


def date_key_sql(expr: str) -> str:
    return f"CAST(year({expr}) * 10000 + month({expr}) * 100 + day({expr}) AS INTEGER)"
