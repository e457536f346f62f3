"""Generated NAV feeds: cleaning and calendar fill against a brute-force
definition, and invariants of returns and drawdowns."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mfpulse.operators import cleaning, performance

# Made-up NAV texts for the test, valid and deliberately malformed.
NAV_TEXTS = ["10", "10.5", " 11.25 ", "\t12\n", "0", "-3", "N.A.", "", "1,234.5", "NaN", "7.", None]
START = dt.date(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.one_of(st.none(), st.integers(0, 25)),
              st.one_of(st.sampled_from(NAV_TEXTS), st.floats(0.5, 500).map(lambda v: f"{v:.4f}"))),
    min_size=1, max_size=40)


def brute_force(rows):
    latest = {}
    for i, (code, day, text) in enumerate(rows):
        if code is None or day is None or text is None:
            continue
        text = text.strip()
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            continue
        latest[(code, day)] = float(text)  # later rows are published later
    clean = {k: v for k, v in latest.items() if v > 0}
    filled = {}
    for code in {c for c, _ in clean}:
        days = sorted(d for c, d in clean if c == code)
        value = None
        for day in range(days[0], days[-1] + 1):
            value = clean.get((code, day), value)
            filled[(code, day)] = (value, (code, day) not in clean)
    return clean, filled


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_cleaning_and_fill_match_brute_force(spark, rows):
    frame = spark.createDataFrame(
        [(code, None if day is None else START + dt.timedelta(days=day), text,
          dt.datetime(2024, 3, 1) + dt.timedelta(seconds=i)) for i, (code, day, text) in enumerate(rows)],
        "amfi_code bigint, date date, nav string, published_at timestamp")
    expected_clean, expected_filled = brute_force(rows)
    clean = cleaning.nav_dedup(frame)
    got_clean = {(r.amfi_code, (r.date - START).days): r.nav for r in clean.collect()}
    assert got_clean == expected_clean
    got_filled = {(r.amfi_code, (r.date - START).days): (r.nav, r.is_filled)
                  for r in cleaning.nav_calendar_fill(clean).collect()}
    assert got_filled == expected_filled


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(navs=st.lists(st.floats(1, 1000), min_size=3, max_size=30), scale=st.floats(0.1, 100))
def test_returns_ignore_scale_and_drawdown_is_bounded(spark, navs, scale):
    def panel(factor):
        return spark.createDataFrame([(1, START + dt.timedelta(days=i), v * factor) for i, v in enumerate(navs)],
                                     "amfi_code bigint, date date, nav double")
    base = [r.fund_return for r in performance.market_aligned_returns(panel(1.0)).orderBy("date").collect()]
    scaled = [r.fund_return for r in performance.market_aligned_returns(panel(scale)).orderBy("date").collect()]
    assert all(abs(a - b) <= 1e-9 * max(1.0, abs(a)) for a, b in zip(base, scaled))
    series = performance.drawdown_series(panel(1.0)).collect()
    assert all(-1 < r.drawdown <= 0 for r in series)


# Made-up transaction texts for the test, valid and deliberately malformed.
DATE_TEXTS = ["2024-01-05", "05-01-2024", "05/01/2024", "5 jan 2024", " 7 FEB 2023 ", "31-02-2025", "2024-1-05",
              "2024/01/05", "", None, "13-13-2024", "29-02-2024", "29-02-2023"]
AMOUNT_TEXTS = ["5000.0", "2500.75", " 700", "abc", "", "-500", "0", "0.5", "NaN", None, "1,000", "12."]
TYPE_TEXTS = ["sip", " S.I.P ", "Lump Sum", "lump-sum", "One-Time", "redeem", "One Time", "STP", None,
              "SystematicInvestmentPlan", "Systematic Investment Plan"]
KYC_TEXTS = ["approved", "PENDING ", "Pending.", "Rejected", "verified", None]
TYPE_MAP = {"sip": "SIP", "systematicinvestmentplan": "SIP", "lumpsum": "Lumpsum", "lump sum": "Lumpsum",
            "onetime": "Lumpsum", "onetimeinvestment": "Lumpsum", "redemption": "Redemption", "redeem": "Redemption"}
KYC_MAP = {"verified": "Verified", "approved": "Verified", "pending": "Pending"}
MONTHS = {m: i + 1 for i, m in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct",
                                           "nov", "dec"])}


def brute_date(text):
    if text is None:
        return None
    t = text.strip()
    patterns = [(r"(\d{4})-(\d{2})-(\d{2})", (1, 2, 3)), (r"(\d{2})-(\d{2})-(\d{4})", (3, 2, 1)),
                (r"(\d{2})/(\d{2})/(\d{4})", (3, 2, 1))]
    for pattern, (y, m, d) in patterns:
        match = re.fullmatch(pattern, t)
        if match:
            try:
                return dt.date(int(match.group(y)), int(match.group(m)), int(match.group(d)))
            except ValueError:
                return None
    match = re.fullmatch(r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", t)
    if match and match.group(2).lower() in MONTHS:
        try:
            return dt.date(int(match.group(3)), MONTHS[match.group(2).lower()], int(match.group(1)))
        except ValueError:
            return None
    return None


def brute_token(text, mapping):
    if text is None:
        return None
    return mapping.get(re.sub(r"[^a-z0-9 ]", "", text.strip().lower()))


def brute_amount(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip()):
        return None
    return float(text.strip())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(DATE_TEXTS), st.sampled_from(AMOUNT_TEXTS),
                               st.sampled_from(TYPE_TEXTS), st.sampled_from(KYC_TEXTS)), min_size=1, max_size=30))
def test_transaction_cleaning_matches_brute_force(spark, rows):
    frame = spark.createDataFrame(
        [(f"i{i}", d, 1, t, a, "S", "C", "Tier 1", "18-25", "F", 1.0, "UPI", k, dt.datetime(2024, 3, 1))
         for i, (d, a, t, k) in enumerate(rows)],
        "investor_id string, transaction_date string, amfi_code bigint, transaction_type string, amount_inr string, "
        "state string, city string, city_tier string, age_group string, gender string, annual_income_lakh double, "
        "payment_mode string, kyc_status string, received_at timestamp")
    expected = {}
    for i, (d, a, t, k) in enumerate(rows):
        amount, date = brute_amount(a), brute_date(d)
        ttype, kyc = brute_token(t, TYPE_MAP), brute_token(k, KYC_MAP)
        if amount is not None and amount > 0 and date and ttype and kyc:
            expected[f"i{i}"] = (date, ttype, int(amount), kyc)
    got = {r.investor_id: (r.transaction_date, r.transaction_type, r.amount_inr, r.kyc_status)
           for r in cleaning.clean_transactions(frame).collect()}
    assert got == expected


def test_results_ignore_partitioning(spark, sf001):
    from mfpulse.plans import analytics, dashboard, performance, warehouse
    jobs = [warehouse.fact_transactions, performance.return_distribution, dashboard.sip_box_by_age,
            analytics.investor_cohorts, dashboard.aum_latest_ranking]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([sorted(map(tuple, job(spark, sf001).collect()), key=repr) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for first, second in zip(*results):
        assert len(first) == len(second)
        for a, b in zip(first, second):
            assert all(x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(x)))
                       for x, y in zip(a, b))
