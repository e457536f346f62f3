"""Queries without a relational definition, checked against independent
computations over the same tables."""

import math

import numpy as np
import pandas as pd

from mfpulse.plans import analytics, performance
from mfpulse.plans.base_sql import with_base
from mfpulse.plans.performance import STUDY_CTES
from tests.duckdb_check import assert_same, duckdb_rows


def _betacf(a, b, x, iters=300, eps=1e-15):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, iters + 1):
        m2 = 2 * m
        for aa in (m * (b - m) * x / ((qam + m2) * (a + m2)), -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))):
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
            c = 1.0 + aa / c
            c = c if abs(c) > 1e-300 else 1e-300
            h *= d * c
        if abs(d * c - 1.0) < eps:
            break
    return h


def regularized_beta(x, a, b):
    if x <= 0 or x >= 1:
        return float(x >= 1)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def _frame(sql, data_dir):
    cols, rows = duckdb_rows(sql, data_dir)
    return pd.DataFrame(rows, columns=cols)


def test_alpha_beta_matches_least_squares(spark, sf001):
    pairs = _frame(with_base("SELECT a.amfi_code, a.fund_return AS y, i.x FROM aligned a JOIN idx_ret i USING (date) "
                             "WHERE i.x IS NOT NULL", STUDY_CTES), sf001)
    got = {r.amfi_code: r for r in performance.alpha_beta(spark, sf001).collect()}
    assert set(got) == set(_frame(with_base("SELECT DISTINCT amfi_code FROM aligned"), sf001).amfi_code)
    for code, grp in pairs.groupby("amfi_code"):
        x, y = grp.x.to_numpy(float), grp.y.to_numpy(float)
        n = len(x)
        row = got[code]
        assert row.observations == n
        if n < 30:
            assert row.beta is None
            continue
        beta, alpha = np.polyfit(x, y, 1)
        r2 = np.corrcoef(x, y)[0, 1] ** 2
        se = math.sqrt((1 - r2) * ((y - y.mean()) ** 2).sum() / ((x - x.mean()) ** 2).sum() / (n - 2))
        p = regularized_beta(1 - r2, (n - 2) / 2, 0.5)
        assert math.isclose(row.beta, beta, rel_tol=1e-7) and math.isclose(row.daily_alpha, alpha, rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(row.annualized_alpha, 252 * alpha, rel_tol=1e-6, abs_tol=1e-10)
        assert math.isclose(row.regression_r_squared, r2, rel_tol=1e-7)
        assert math.isclose(row.beta_std_err, se, rel_tol=1e-7)
        assert math.isclose(row.regression_p_value, p, rel_tol=1e-6, abs_tol=1e-12)


def test_scorecard_scores_and_ranks(spark, sf001):
    card = performance.fund_scorecard(spark, sf001)
    assert_same(card.select("amfi_code", "fund_score", "score_rank", "sharpe_rank", "sortino_rank", "as_of_date"),
                with_base("SELECT s.amfi_code, s.fund_score, CAST(s.score_rank AS INTEGER) AS score_rank, s.sharpe_rank, "
                          "s.sortino_rank, (SELECT as_of_date FROM as_of) AS as_of_date FROM score s", STUDY_CTES),
                sf001)
    assert sorted(r.score_rank for r in card.collect()) == list(range(1, card.count() + 1))


def test_approx_return_quantiles_within_rank_error(spark, sf001):
    values = np.sort(_frame(with_base("SELECT fund_return FROM aligned WHERE isfinite(fund_return)"), sf001)
                     .fund_return.to_numpy(float))
    n = len(values)
    row = performance.approx_return_quantiles(spark, sf001).collect()[0]
    assert row.observations == n
    for name, p in (("p0_1", 0.001), ("p1", 0.01), ("p5", 0.05), ("p50", 0.5), ("p95", 0.95), ("p99", 0.99),
                    ("p99_9", 0.999)):
        lo = min(max(math.floor((p - 0.001) * n), 1), n)
        hi = min(max(math.ceil((p + 0.001) * n), 1), n)
        assert values[lo - 1] <= getattr(row, name) <= values[hi - 1], name


def test_approx_distinct_investors_within_five_percent(spark, sf001):
    exact = _frame(with_base("SELECT state, count(*) AS n, count(DISTINCT investor_id) AS d FROM tx GROUP BY state"),
                   sf001).set_index("state")
    got = analytics.approx_distinct_investors_by_state(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.transactions == exact.loc[r.state, "n"]
        assert abs(r.approx_investors - exact.loc[r.state, "d"]) <= 0.05 * exact.loc[r.state, "d"]
