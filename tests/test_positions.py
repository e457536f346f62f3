"""Investor positions, plan returns and forecasts against plain per-investor readings of their rules."""

import datetime as dt
import math
import random
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import pytest

from mfpulse.operators import positions
from mfpulse.plans import analytics
from mfpulse.plans.context import FundData

START = dt.date(2024, 1, 1)
TX_SCHEMA = ("investor_id string, transaction_date date, amfi_code bigint, transaction_type string, amount_inr bigint")


def _feed(spark, seed):
    """Made-up transactions, with sales before purchases, days without a NAV and repeated rows."""
    rng = random.Random(seed)
    navs = {(f, START + dt.timedelta(days=d)): round(rng.uniform(5, 50), 4) for f in (1, 2) for d in range(40)}
    rows = [(rng.choice("ab"), START + dt.timedelta(days=rng.randrange(45)), rng.choice([1, 2, 3]),
             rng.choice(["SIP", "Lumpsum", "Redemption"]), rng.choice([0, 100, 500, 999])) for _ in range(150)]
    rows += rows[:10]
    tx = spark.createDataFrame(rows, TX_SCHEMA)
    filled = spark.createDataFrame([(f, d, v) for (f, d), v in navs.items()], "amfi_code bigint, date date, nav double")
    return rows, navs, tx, filled


def _sell_oldest_first(rows, navs):
    plans = defaultdict(list)
    for investor, day, fund, kind, amount in rows:
        plans[investor, fund].append((day, kind == "Redemption", amount))
    out = {}
    for (investor, fund), deals in plans.items():
        lots, gain, uncovered, unpriced = deque(), 0.0, 0, 0
        for day, sale, amount in sorted(deals):
            nav = navs.get((fund, day))
            if nav is None:
                unpriced += 1
                continue
            units = int(Decimal(repr(amount / nav)).quantize(Decimal("0.001"), ROUND_HALF_UP) * 1000)
            if not sale:
                lots.append([units, nav])
                continue
            while units and lots:
                taken = min(units, lots[0][0])
                gain += taken / 1000 * (nav - lots[0][1])
                units -= taken
                lots[0][0] -= taken
                if not lots[0][0]:
                    lots.popleft()
            uncovered += units
        held = sum(u for u, _ in lots)
        latest = navs.get((fund, START + dt.timedelta(days=39)), 0.0)
        out[investor, fund] = (held / 1000, sum(u * n for u, n in lots) / 1000, held * latest / 1000, gain,
                               uncovered / 1000, unpriced)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gains_match_selling_lot_by_lot(spark, seed):
    rows, navs, tx, filled = _feed(spark, seed)
    expected = _sell_oldest_first(rows, navs)
    got = {(r[0], r[1]): tuple(r)[2:] for r in positions.investor_capital_gains(tx, filled).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-6), key


def test_plan_return_solves_its_equation(spark, sf001):
    rows, navs, tx, filled = _feed(spark, 4)
    end = START + dt.timedelta(days=39)
    seen = 0
    for r in positions.sip_plan_return(tx, filled).collect():
        paid = [(d, a) for i, d, f, k, a in rows
                if (i, f, k) == (r.investor_id, r.amfi_code, "SIP") and (f, d) in navs]
        assert (r.instalments, r.invested_inr, r.end_date) == (len(paid), sum(a for _, a in paid), end)
        assert r.current_value_inr == pytest.approx(sum(a / navs[r.amfi_code, d] for d, a in paid) * navs[r.amfi_code, end])
        grown = sum(a * math.exp(math.log1p(r.annual_return) * (end - d).days / 365) for d, a in paid)
        assert grown == pytest.approx(r.current_value_inr, rel=1e-9)
        seen += 1
    assert seen == 4


def test_plan_return_of_known_growth(spark):
    tx = spark.createDataFrame([("a", START, 1, "SIP", 100), ("b", START + dt.timedelta(days=365), 1, "SIP", 100),
                                ("c", START, 1, "SIP", 0)], TX_SCHEMA)
    filled = spark.createDataFrame([(1, START, 10.0), (1, START + dt.timedelta(days=365), 12.0)],
                                   "amfi_code bigint, date date, nav double")
    got = {r.investor_id: r.annual_return for r in positions.sip_plan_return(tx, filled).collect()}
    assert got["a"] == pytest.approx(0.2, rel=1e-12)
    assert got["b"] is None and got["c"] is None  # bought on the last day; nothing paid


def _ranked_above(rows, score):
    """The chance that an investor who missed scores above one who did not."""
    missed = [score(r) for r in rows if r.missed]
    paid = [score(r) for r in rows if not r.missed]
    return sum((m > p) + 0.5 * (m == p) for m in missed for p in paid) / (len(missed) * len(paid))


def test_forecast_is_calibrated_and_ranks_investors(spark, sf001):
    rows = analytics.sip_miss_forecast(spark, sf001).collect()
    assert len({r.investor_id for r in rows}) == len(rows) > 100
    assert all(0 <= r.miss_probability <= 1 for r in rows)
    assert abs(sum(r.miss_probability - r.missed for r in rows) / len(rows)) < 0.05
    assert _ranked_above(rows, lambda r: r.miss_probability) > 0.5


def test_forecast_ignores_the_month_it_predicts(spark, sf001):
    tx = FundData(spark, sf001).transactions.filter("transaction_type = 'SIP'").cache()
    last = tx.selectExpr("trunc(max(transaction_date), 'month') as m").first().m
    one = tx.filter(tx.transaction_date >= last).limit(1)
    changed = tx.filter(tx.transaction_date < last).unionByName(one)
    before = {r.investor_id: r.miss_probability for r in positions.sip_miss_forecast(tx).collect()}
    after = {r.investor_id: r.miss_probability for r in positions.sip_miss_forecast(changed).collect()}
    assert after == pytest.approx(before)


def test_forecast_without_earlier_months(spark):
    tx = spark.createDataFrame([("a", START, 1, "SIP", 100)] * 6 + [("b", START + dt.timedelta(days=31), 1, "SIP", 1)],
                               TX_SCHEMA)
    assert [tuple(r) for r in positions.sip_miss_forecast(tx).collect()] == [("a", 0.0, True)]
    assert positions.sip_miss_forecast(tx.limit(0)).collect() == []
