"""Choices that users of the dashboard and the risk reports make."""

from mfpulse.plans import analytics, dashboard


def test_chosen_funds_and_years(spark, sf001):
    every = analytics.rolling_sharpe(spark, sf001)
    funds = sorted(r.amfi_code for r in every.select("amfi_code").distinct().limit(2).collect())
    some = analytics.rolling_sharpe(spark, sf001, funds=funds)
    assert some.exceptAll(every).count() == 0 and some.count() == every.where(every.amfi_code.isin(funds)).count() > 0
    shown = dashboard.indexed_nav(spark, sf001, funds=funds, years=None)
    assert {r.amfi_code for r in shown.select("amfi_code").distinct().collect()} == set(funds)
    assert shown.count() > dashboard.indexed_nav(spark, sf001, funds=funds, years=1).count() > 0


def test_chosen_index(spark, sf001):
    indexed = dashboard.indexed_benchmarks(spark, sf001, names=["MIDCAP150"], years=1)
    assert {r.index_name for r in indexed.select("index_name").distinct().collect()} == {"MIDCAP150"}
    nifty, other = (dashboard.sip_vs_index(spark, sf001, index=i).orderBy("month").collect() for i in ("NIFTY50", "MIDCAP150"))
    assert nifty and other and nifty != other


def test_stricter_continuity_finds_fewer_regular_investors(spark, sf001):
    assert 0 < analytics.sip_continuity(spark, sf001, min_sips=20).count() < analytics.sip_continuity(spark, sf001).count()
