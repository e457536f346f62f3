"""Hand-computed cases for the operators, on small frames built here.

All rows below are made up for the tests, including the deliberately
malformed NAV, date, amount and category text.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mfpulse.functions.dates import month_start
from mfpulse.functions.ordering import exact_quantiles, metric_ranks, with_row_numbers
from mfpulse.functions.stats import COMPOUNDED_DAILY_RF, money_weighted_return
from mfpulse.functions.text import casefold
from mfpulse.operators import cleaning, investors, performance, portfolio, quality, reporting, risk, warehouse
from mfpulse.operators.validation import DataValidationError
from mfpulse.sources import payloads

D = dt.date


def ts(day):
    return dt.datetime(2024, 2, 1, 0, 0, day)


def nav_frame(spark, rows):
    return spark.createDataFrame(rows, "amfi_code bigint, date date, nav string, published_at timestamp")


def test_nav_dedup_fill_and_counts(spark):
    raw = nav_frame(spark, [(1, D(2024, 1, 5), "10", ts(1)), (1, D(2024, 1, 5), "11", ts(2)),
                            (1, D(2024, 1, 6), "12", ts(3)), (1, D(2024, 1, 6), "-1", ts(4)),
                            (1, D(2024, 1, 8), "13", ts(5))])
    clean = cleaning.nav_dedup(raw)
    assert sorted((r.date, r.nav) for r in clean.collect()) == [(D(2024, 1, 5), 11.0), (D(2024, 1, 8), 13.0)]
    filled = sorted((r.date.day, r.nav, r.is_filled) for r in cleaning.nav_calendar_fill(clean).collect())
    assert filled == [(5, 11.0, False), (6, 11.0, True), (7, 11.0, True), (8, 13.0, False)]
    counts = cleaning.nav_cleaning_counts(raw).collect()[0]
    assert (counts.nav_duplicates, counts.nav_nonpositive, counts.nav_filled, counts.nav_rows_out) == (2, 1, 2, 2)


def test_nav_text_must_be_plain_decimal(spark):
    raw = nav_frame(spark, [(1, D(2024, 1, d), text, ts(d)) for d, text in
                            enumerate([" 12.5 ", "1,234.5", "N.A.", "NaN", "", None, "+7", "1e3"], start=1)])
    got = sorted((r.date.day, r.nav) for r in cleaning.nav_dedup(raw).collect())
    assert got == [(1, 12.5), (7, 7.0)]


def test_category_tokens(spark):
    df = spark.createDataFrame([(v,) for v in [" S.I.P ", "Lump-Sum", "one-time", "redeem", "One Time", None]],
                               "transaction_type string").withColumn("kyc_status", F.lit("approved"))
    got = {r.raw_value: r.canonical for r in cleaning.normalize_categories(df).collect()
           if r.column_name == "transaction_type"}
    assert got == {" S.I.P ": "SIP", "Lump-Sum": "Lumpsum", "one-time": "Lumpsum", "redeem": "Redemption",
                   "One Time": None, None: None}


def test_transaction_dates_and_amounts(spark):
    base = ("u1", 5, "SIP", "S", "C", "Tier 1", "18-25", "F", 1.0, "UPI", "Verified", ts(1))
    rows = [(d, a) for d, a in [("2024-01-05", "100.9"), ("05-01-2024", "0.5"), ("05/01/2024", "-5"),
                                ("5 jan 2024", "abc"), ("31-02-2025", "NaN"), ("2024-1-05", "700")]]
    df = spark.createDataFrame(
        [(base[0], d, base[1], base[2], a, *base[3:]) for d, a in rows],
        "investor_id string, transaction_date string, amfi_code bigint, transaction_type string, amount_inr string, "
        "state string, city string, city_tier string, age_group string, gender string, annual_income_lakh double, "
        "payment_mode string, kyc_status string, received_at timestamp")
    kept = sorted((r.transaction_date, r.amount_inr) for r in cleaning.clean_transactions(df).collect())
    assert kept == [(D(2024, 1, 5), 0), (D(2024, 1, 5), 100)]
    reasons = sorted(r.reject_reason for r in cleaning.rejected_transactions(df).collect())
    assert reasons == ["bad_amount", "bad_amount", "bad_amount", "bad_date"]
    parsed = {r.raw_value: r.parsed_date for r in cleaning.parse_transaction_dates(df).collect()}
    assert parsed["5 jan 2024"] == D(2024, 1, 5) and parsed["31-02-2025"] is None and parsed["2024-1-05"] is None


def test_anomaly_flags(spark):
    df = spark.createDataFrame([(1, 3.0, 3.0, 2.5), (2, 3.1, 4.0, 2.6), (3, float("nan"), None, None)],
                               "amfi_code bigint, sharpe_ratio double, sortino_ratio double, expense_ratio_pct double")
    got = {r.amfi_code: r.anomaly_flags for r in cleaning.anomaly_flags(df).collect()}
    assert got == {1: "", 2: "sharpe_ratio_above_3|sortino_ratio_above_3|expense_ratio_out_of_range",
                   3: "expense_ratio_out_of_range"}


def _clean_nav(spark, values, start=D(2024, 1, 1)):
    return spark.createDataFrame([(1, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)],
                                 "amfi_code bigint, date date, nav double")


def test_returns_and_var(spark):
    returns = cleaning.daily_returns(_clean_nav(spark, [100, 110, 99, 121]))
    assert [round(r.daily_return, 4) for r in returns.orderBy("date").collect()] == [0.1, -0.1, 0.2222]
    perf = spark.createDataFrame([(1, "Fund", "High")], "amfi_code bigint, scheme_name string, risk_grade string")
    row = risk.var_cvar(returns, perf).collect()[0]
    assert math.isclose(row.var_95_daily_return_pct, -8.0) and math.isclose(row.cvar_95_daily_return_pct, -10.0)
    assert row.tail_observations == 1 and row.observations == 3


def test_trailing_cagr(spark):
    panel = spark.createDataFrame([(1, D(2023, 1, 6), 100.0), (1, D(2024, 1, 8), 121.0)],
                                  "amfi_code bigint, date date, nav double")
    row = performance.trailing_cagr(panel).collect()[0]
    assert row.cagr_1yr_start_date == D(2023, 1, 6)
    assert math.isclose(row.cagr_1yr, 1.21 ** (365.2425 / 367) - 1)
    assert row.cagr_3yr is None and row.cagr_3yr_start_date is None


def test_sortino(spark):
    returns = spark.createDataFrame([(1, x + COMPOUNDED_DAILY_RF) for x in (0.07, -0.01, -0.03)],
                                    "amfi_code bigint, fund_return double")
    row = performance.sortino_ratio(returns).collect()[0]
    assert math.isclose(row.sortino_ratio, 0.01 / np.std([-0.01, -0.03], ddof=1) * math.sqrt(252), rel_tol=1e-9)
    assert round(row.sortino_ratio, 3) == 11.225 and row.negative_observations == 2


def test_regression_statistics(spark):
    dates = [D(2024, 1, d) for d in (1, 2, 3)]
    returns = spark.createDataFrame([(1, d, y) for d, y in zip(dates, [1.0, 3.0, 2.0])],
                                    "amfi_code bigint, date date, fund_return double")
    index = spark.createDataFrame(list(zip(dates, [1.0, 2.0, 3.0])), "date date, index_return double")
    funds = spark.createDataFrame([(1, "F", "H", "Equity", "Direct")],
                                  "amfi_code bigint, scheme_name string, fund_house string, category string, plan string")
    row = performance.alpha_beta(returns, index, funds, min_obs=3).collect()[0]
    assert math.isclose(row.beta, 0.5) and math.isclose(row.daily_alpha, 1.0)
    assert math.isclose(row.regression_r_squared, 0.25) and math.isclose(row.beta_std_err, math.sqrt(0.75))
    assert math.isclose(row.regression_p_value, 2 / 3, rel_tol=1e-9)
    short = performance.alpha_beta(returns, index, funds, min_obs=30).collect()[0]
    assert short.beta is None and short.regression_p_value is None and short.observations == 3


@pytest.mark.parametrize("navs,expected", [
    ([100, 120, 110, 120, 90, 90, 120], (-0.25, 4, 5, 7, True)),
    ([100, 101, 102], (0.0, 1, 1, 1, True)),
])
def test_max_drawdown(spark, navs, expected):
    panel = _clean_nav(spark, navs)
    row = performance.max_drawdown(performance.drawdown_series(panel)).collect()[0]
    got = (row.max_drawdown, row.drawdown_peak_date.day, row.drawdown_trough_date.day,
           row.drawdown_recovery_date.day, row.drawdown_recovered)
    assert got == expected


def test_average_and_lowest_ranks(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0), (5, None)], "amfi_code bigint, v double")
    ranked = metric_ranks(df, ["amfi_code"], {"up": ("v", False), "down": ("v", True)})
    got = {r.amfi_code: (r.up_avg and 100 * r.up_avg / r.up_n, r.down_min) for r in ranked.collect()}
    assert got == {1: (25.0, 4), 2: (62.5, 2), 3: (62.5, 2), 4: (100.0, 1), 5: (None, None)}


def test_row_numbers_are_contiguous(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id")).repartition(7)
    numbered = with_row_numbers(df, ["k", "id"], "n", partitions=5).collect()
    assert sorted(r.n for r in numbered) == list(range(1, 5001))
    ordered = sorted(numbered, key=lambda r: r.n)
    assert [(r.k, r.id) for r in ordered] == sorted((r.k, r.id) for r in numbered)


def test_numbering_shuffles_rows_once(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("k"), F.col("id").alias("other"))
    numbered = with_row_numbers(df, ["k"], "n", partitions=4, leave_out=["k"])
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    # the written rows are shuffled only to count them per partition
    assert plan.count("Exchange hashpartitioning(_mf_part") == 1
    assert numbered.columns == ["other", "n"]
    assert [r.other * 7 % 3001 for r in numbered.orderBy("n").collect()] == sorted(i * 7 % 3001 for i in range(3000))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 900), rng.normal(size=900))]
    values += [(0, float("nan")), (1, float("inf")), (2, None)]
    df = spark.createDataFrame(values, "g int, v double")
    got = {r.g: (r.q1, r.q2, r.observations) for r in exact_quantiles(df, "v", {"q1": 0.05, "q2": 0.999}, ["g"]).collect()}
    for g in range(3):
        arr = np.array([v for k, v in values if k == g and v is not None and np.isfinite(v)])
        assert got[g][2] == len(arr)
        assert math.isclose(got[g][0], np.quantile(arr, 0.05)) and math.isclose(got[g][1], np.quantile(arr, 0.999))


def test_rolling_sharpe_flat_window(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), 0.001) for i in range(95)]
    returns = spark.createDataFrame(rows, "amfi_code bigint, date date, daily_return double")
    assert all(r.rolling_sharpe_90d is None for r in risk.rolling_sharpe(returns).collect())


def _sip_rows(spark, investor, days):
    start = D(2024, 1, 1)
    return [(investor, start + dt.timedelta(days=d), 1, "SIP", 1000) for d in days]


def test_sip_continuity(spark):
    rows = (_sip_rows(spark, "a", [0, 35, 70, 105, 140, 175]) + _sip_rows(spark, "b", [0, 35, 70, 105, 140, 176])
            + _sip_rows(spark, "c", [0, 35, 70, 105, 140]))
    tx = spark.createDataFrame(rows, "investor_id string, transaction_date date, amfi_code bigint, "
                                     "transaction_type string, amount_inr bigint")
    got = {r.investor_id: (r.avg_gap_days, r.max_gap_days, r.continuity_status)
           for r in investors.sip_continuity(tx).collect()}
    assert got == {"a": (35.0, 35, "Continuing"), "b": (35.2, 36, "At-risk")}


def test_sector_hhi(spark):
    funds = spark.createDataFrame([(1, "A", "H", "Equity"), (2, "B", "H", "equity"), (3, "C", "H", "Debt")],
                                  "amfi_code bigint, scheme_name string, fund_house string, category string")
    holdings = spark.createDataFrame([(1, "X", "IT", 30.0), (1, "Y", "IT", 20.0), (1, "Z", "Banking", 50.0),
                                      (1, "Z", "Banking", 50.0), (1, "W", None, 5.0)],
                                     "amfi_code bigint, stock_symbol string, sector string, weight_pct double")
    got = {r.amfi_code: (r.hhi, r.sector_count, r.holdings_count, r.coverage_status)
           for r in portfolio.sector_hhi(holdings, funds).collect()}
    assert got == {1: (5000.0, 2, 3, "Holdings available"), 2: (None, 0, 0, "No holdings rows")}
    by_stock = portfolio.sector_hhi(holdings, funds, level="stock_symbol").filter("amfi_code = 1").collect()[0]
    assert by_stock.hhi == 3800.0


def test_monthly_volumes(spark):
    tx = spark.createDataFrame([("a", D(2024, 1, 3), "SIP"), ("a", D(2024, 3, 9), "SIP")],
                               "investor_id string, transaction_date date, transaction_type string")
    sparse = {r.month for r in reporting.monthly_volume_by_type(tx).collect()}
    dense = {r.month: r.transactions for r in reporting.monthly_volume_dense(tx).collect()}
    assert D(2024, 2, 1) not in sparse and dense == {D(2024, 1, 1): 1, D(2024, 2, 1): 0, D(2024, 3, 1): 1}


def test_folio_milestones(spark):
    folios = spark.createDataFrame([("2024-01", 14.9), ("2024-02", 15.3), ("2024-03", 20.1)],
                                   "month string, total_folios_crore double")
    got = [(r.level, r.month) for r in reporting.folio_milestones(folios, (15, 20)).collect()]
    assert got == [(20.0, "2024-03")]


def test_recommendation_rejects_unknown_appetite(spark):
    sharpe = spark.createDataFrame([], "amfi_code bigint, scheme_name string, risk_grade string, "
                                       "sharpe_ratio_daily double, daily_return_mean double, daily_return_std double, "
                                       "return_observations bigint")
    with pytest.raises(ValueError):
        risk.recommend_funds(sharpe, "aggressive")
    assert risk.appetite_grades("  high ") == ("Moderately High", "High", "Very High")


def test_normalize_codes(spark):
    from mfpulse.operators.quality import normalize_codes
    df = spark.createDataFrame([(" 123 ",), ("123.0",), ("123.5",), ("",), (None,), ("\t0042.00",)], "c string")
    assert sorted(r.code for r in normalize_codes(df, "c").collect()) == ["0042", "123", "123.5"]


def test_validation_report_and_strict_check(spark, sf001):
    from mfpulse.operators import validation
    from mfpulse.sources.tables import RawTables
    raw = RawTables(spark, sf001)
    errors = validation.cleaning_errors(raw.investor_transactions, raw.scheme_performance, raw.all())
    checks = {r.check for r in errors.collect()}
    assert {"transaction_type", "kyc_status", "month:monthly_sip_inflows"} <= checks
    with pytest.raises(validation.DataValidationError):
        validation.raise_on_errors(errors)
    with pytest.raises(validation.DataValidationError):
        validation.require_rows(spark.range(0), "nothing")


def test_payload_landing_writes_per_scheme_folders(spark, sf001):
    import os
    import tempfile
    from mfpulse.plans.quality import ingest_nav_payloads
    out = os.path.join(tempfile.mkdtemp(prefix="payloads-"), "landing")
    summary = {r.report: r.rows for r in ingest_nav_payloads(spark, sf001, out).collect()}
    folders = [f for f in os.listdir(os.path.join(out, "nav_records")) if f.startswith("scheme_code=")]
    assert summary["nav_records"] > 0 and summary["failed_payloads"] > 0 and len(folders) >= 1
    assert spark.read.parquet(os.path.join(out, "nav_records")).count() == summary["nav_records"]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_row_numbers_with_columns_outside_the_order(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(0, 120_000, 1, 9).select((F.col("id") * 7919 % 120_011).alias("k"), F.rand(3).alias("other"))
        got = with_row_numbers(df, ["k"], "n").agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
        assert tuple(got) == (120_000, 1, 120_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_quantiles_with_common_values_and_missing_groups(spark):
    values = {"a": [5.0] * 500 + [1.0, 9.0, 7.5], None: [2.0, 4.0], "b": [3.0]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs + [None, float("nan")]], "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", {"q1": 0.25, "high": 0.999}, ["g"]).collect()}
    for group, numbers in values.items():
        assert got[group].observations == len(numbers)
        assert (got[group].q1, got[group].high) == pytest.approx(tuple(np.quantile(numbers, [0.25, 0.999])))


def test_rolling_sharpe_recovers_from_a_very_large_return(spark):
    returns = np.random.default_rng(1).normal(0.001, 0.01, 300)
    returns[5] = 1e6
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), float(r)) for i, r in enumerate(returns)]
    got = risk.rolling_sharpe(spark.createDataFrame(rows, "amfi_code long, date date, daily_return double")).toPandas()
    last = returns[-90:]
    assert got.sort_values("date").rolling_sharpe_90d.iloc[-1] == pytest.approx(last.mean() / last.std(ddof=1) * 252 ** 0.5)


def test_month_key_ends_with_the_text(spark):
    df = spark.createDataFrame([("2024-01",), ("2024-01\n",)], "m string")
    assert [r[0] is None for r in df.select(month_start(F.col("m"))).collect()] == [False, True]


def test_tracking_without_common_dates_is_an_error(spark):
    day = D(2024, 1, 1)
    panel = spark.createDataFrame([(1, day, 10.0)], "amfi_code long, date date, nav double")
    closes = spark.createDataFrame([(day + dt.timedelta(days=1), "NIFTY50", 1.0)],
                                   "date date, index_name string, close_value double")
    series, _ = performance.tracking_window(panel, closes, panel.select("date"), panel.select("amfi_code"))
    with pytest.raises(Exception, match="common dates"):
        series.collect()


def test_payloads_are_judged_by_json_type(spark):
    # Made-up service answers, some broken on purpose.
    record = '{"date": "02-01-2024", "nav": "10.5"}'
    meta = '{"scheme_code": 7, "scheme_name": "A"}'
    good = f'{{"meta": {meta}, "data": [{record}]}}'
    spelled = '"{\\"scheme_code\\": 7}"'
    cases = {
        good: (None, 1), f" {good}\n": (None, 1),
        f'{{"meta": {meta}, "data": [5, null, {record}]}}': (None, 3),
        f"{good} and more": ("not_object", None), f"{good}]": ("not_object", None), f"{good}}}": ("not_object", None),
        f"{good},{good}": ("not_object", None), f"[{good}]": ("not_object", None), "": ("not_object", None),
        f'{{"meta": {meta}, "data": "[1, 2]"}}': ("no_meta_or_data", None),
        f'{{"meta": {spelled}, "data": [{record}]}}': ("no_meta_or_data", 1),
        f'{{"meta": {meta}, "data": {{}}}}': ("no_meta_or_data", None),
        f'{{"meta": {meta}, "data": []}}': ("no_records", 0),
        f'{{"meta": {meta}, "data": [{{"date": "02-01-2024"}}]}}': ("missing_fields", 1),
        f'{{"meta": {{}}, "data": [{record}]}}': ("code_mismatch", 1),
    }
    rows = [(n, 7, "A", None, body) for n, body in enumerate([*cases, None])]
    parsed = payloads.parse_payloads(spark.createDataFrame(
        rows, "payload_id long, requested_code long, requested_name string, fetched_at timestamp, body string"))
    got = {r.payload_id: (r.failure, r.records) for r in payloads.nav_payload_audit(parsed).collect()}
    assert [got[n] for n in range(len(rows))] == [*cases.values(), ("not_object", None)]
    assert payloads.nav_payload_records(parsed).where("nav = 10.5").count() == 3


def test_case_folding_reaches_ascii_letters(spark):
    texts = ["Straße", "GROẞ", "ſip", "ﬁve", "Plain", "É", None]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    got = {r.n: r.f for r in df.select("n", casefold(F.col("t")).alias("f")).collect()}
    assert [got[n] for n in range(len(texts))] == [t and t.casefold() for t in texts]


def test_listed_funds_without_nav_are_stale(spark):
    days = spark.createDataFrame([(D(2024, 1, d),) for d in range(1, 11)], "date date")
    panel = spark.createDataFrame([(1, D(2024, 1, 10)), (2, D(2024, 1, 3))], "amfi_code bigint, date date")
    funds = spark.createDataFrame([(1, "A"), (3, "C")], "amfi_code bigint, scheme_name string")
    got = {r.amfi_code: (r.scheme_name, r.market_days_behind, r.stale)
           for r in quality.nav_staleness(panel, days, funds).collect()}
    assert got == {1: ("A", 0, False), 2: (None, 7, True), 3: ("C", None, True)}


def test_infinite_metrics_are_values(spark):
    """Only NULL and NaN count as missing."""
    inf, nan = float("inf"), float("nan")
    rows = [(1, inf, 1.0, -inf), (2, nan, 1.0, nan), (3, None, inf, None), (4, 1.0, 1.0, 0.05)]
    table = spark.createDataFrame(rows, "amfi_code long, sharpe_ratio double, sortino_ratio double, expense_ratio_pct double")
    flags = {r.amfi_code: r.anomaly_flags for r in cleaning.anomaly_flags(table).collect()}
    assert flags[1] == "sharpe_ratio_above_3|expense_ratio_out_of_range"
    assert flags[3].startswith("sortino_ratio_above_3") and "sharpe_ratio" not in flags[2]
    funds = table.select("amfi_code", F.lit("n").alias("scheme_name"), F.lit("h").alias("fund_house"), "expense_ratio_pct")
    assert [r.amfi_code for r in warehouse.low_expense_funds(funds).collect()] == [1, 4]
    returns = table.select("amfi_code", F.col("sharpe_ratio").alias("return_3yr_pct"), F.lit(0.0).alias("benchmark_3yr_pct"))
    assert [r.amfi_code for r in warehouse.benchmark_outperformers(returns, funds).orderBy("amfi_code").collect()] == [1, 4]


def test_a_plan_is_summed_up_once_for_all_steps():
    assert str(money_weighted_return(F.col("flows"))).count("array_max") == 1
