"""Schemas of the raw fund datasets as they are received."""

from __future__ import annotations

RAW_SCHEMAS = {
    "fund_master": (
        "amfi_code BIGINT, fund_house STRING, scheme_name STRING, category STRING, sub_category STRING, "
        "plan STRING, launch_date DATE, benchmark STRING, expense_ratio_pct DOUBLE, exit_load_pct DOUBLE, "
        "min_sip_amount BIGINT, min_lumpsum_amount BIGINT, fund_manager STRING, risk_category STRING, "
        "sebi_category_code STRING, source_line BIGINT"),
    "nav_history": "amfi_code BIGINT, date DATE, nav STRING, published_at TIMESTAMP",
    "nav_payloads": ("payload_id BIGINT, requested_code BIGINT, requested_name STRING, "
                     "fetched_at TIMESTAMP, body STRING"),
    "investor_transactions": (
        "investor_id STRING, transaction_date STRING, amfi_code BIGINT, transaction_type STRING, "
        "amount_inr STRING, state STRING, city STRING, city_tier STRING, age_group STRING, gender STRING, "
        "annual_income_lakh DOUBLE, payment_mode STRING, kyc_status STRING, received_at TIMESTAMP"),
    "scheme_performance": (
        "amfi_code BIGINT, scheme_name STRING, fund_house STRING, category STRING, plan STRING, "
        "return_1yr_pct DOUBLE, return_3yr_pct DOUBLE, return_5yr_pct DOUBLE, benchmark_3yr_pct DOUBLE, "
        "alpha DOUBLE, beta DOUBLE, sharpe_ratio DOUBLE, sortino_ratio DOUBLE, std_dev_ann_pct DOUBLE, "
        "max_drawdown_pct DOUBLE, aum_crore BIGINT, expense_ratio_pct DOUBLE, morningstar_rating BIGINT, "
        "risk_grade STRING"),
    "portfolio_holdings": (
        "amfi_code BIGINT, stock_symbol STRING, stock_name STRING, sector STRING, weight_pct DOUBLE, "
        "market_value_cr DOUBLE, current_price_inr DOUBLE, portfolio_date DATE"),
    "aum_by_fund_house": ("date DATE, fund_house STRING, aum_lakh_crore DOUBLE, aum_crore BIGINT, "
                          "num_schemes BIGINT"),
    "benchmark_indices": "date DATE, index_name STRING, close_value DOUBLE",
    "monthly_sip_inflows": (
        "month STRING, sip_inflow_crore BIGINT, active_sip_accounts_crore DOUBLE, "
        "new_sip_accounts_lakh DOUBLE, sip_aum_lakh_crore DOUBLE, yoy_growth_pct DOUBLE"),
    "category_inflows": "month STRING, category STRING, net_inflow_crore DOUBLE",
    "industry_folio_count": (
        "month STRING, total_folios_crore DOUBLE, equity_folios_crore DOUBLE, debt_folios_crore DOUBLE, "
        "hybrid_folios_crore DOUBLE, others_folios_crore DOUBLE"),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Untyped text exports of another system, with its own column names.
EXPORT_SCHEMAS = {
    "fund_master_export": (
        "line_no BIGINT, scheme_code STRING, amc_name STRING, scheme_name STRING, scheme_category STRING, "
        "scheme_sub_category STRING, plan STRING, launch_date STRING, benchmark STRING, expense_ratio_pct STRING, "
        "exit_load_pct STRING, min_sip_amount STRING, min_lumpsum_amount STRING, fund_manager STRING, "
        "risk_grade STRING, sebi_category_code STRING"),
    "nav_history_export": "line_no BIGINT, scheme_code STRING, date STRING, nav STRING",
}

# The thirteen reported metric columns of the performance snapshot.
PERFORMANCE_METRICS = (
    "return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct", "alpha", "beta",
    "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct", "aum_crore",
    "expense_ratio_pct", "morningstar_rating",
)


def column_types(table: str) -> list[tuple[str, str]]:
    """(column, Spark type name) pairs of a raw table, in file order."""
    pairs = []
    for item in (RAW_SCHEMAS | EXPORT_SCHEMAS)[table].split(","):
        name, dtype = item.split()
        pairs.append((name, dtype.lower()))
    return pairs
