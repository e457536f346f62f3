"""Statistical and rounding expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252
ANNUAL_RISK_FREE = 0.065
# Daily risk-free rate compounded to the annual rate, and its simple version.
COMPOUNDED_DAILY_RF = (1 + ANNUAL_RISK_FREE) ** (1 / TRADING_DAYS) - 1
SIMPLE_DAILY_RF = ANNUAL_RISK_FREE / TRADING_DAYS
SQRT_TRADING_DAYS = math.sqrt(TRADING_DAYS)


def flat_safe_std(col: Column) -> Column:
    """Sample standard deviation (aggregate) that is exactly 0 for a constant series.

    ``stddev_samp`` of a constant column can come out as ~1e-18, which would
    turn a 'std is 0' rule into a huge ratio.  Fewer than two values give NULL.
    """
    return (F.when(F.count(col) < 2, F.lit(None).cast("double"))
            .when(F.min(col) == F.max(col), F.lit(0.0))
            .otherwise(F.stddev_samp(col)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.when(den.isNotNull() & (den != 0), num / den)


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))


def is_number(col: Column) -> Column:
    """Neither NULL nor NaN; infinities are numbers."""
    return col.isNotNull() & ~F.isnan(col)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def round_half_even(col: Column, digits: int) -> Column:
    """Round like numpy/pandas: scale, round half to even, scale back."""
    scale = 10.0 ** digits
    return F.bround(col * scale, 0) / scale


def round_half_up(col: Column, digits: int) -> Column:
    """Round the decimal form of the value, halves away from zero."""
    return F.round(col, digits)


def slope_p_value(r_squared: Column, n: Column) -> Column:
    """Two-sided p-value of an OLS slope t statistic with n - 2 degrees of freedom.

    With t^2 = R^2 (n-2) / (1-R^2) the Student-t tail equals the regularized
    incomplete beta I(1 - R^2; (n-2)/2, 1/2), computed in the JVM.
    """
    valid = r_squared.isNotNull() & n.isNotNull() & (n > 2)
    x = F.least(F.greatest(F.lit(1.0) - F.coalesce(r_squared, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    a = (F.coalesce(n, F.lit(3)) - 2).cast("double") / 2.0
    beta = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x, a, F.lit(0.5))
    return F.when(valid, beta.cast("double"))


def money_weighted_return(flows: Column) -> Column:
    """The annual rate at which payments grow to their worth; null without payments.

    ``flows`` lists structs of ``years`` until the end (above 0), the amount
    ``paid`` (above 0) and its ``worth`` at the end.  Newton steps on the
    logarithm of the grown payments find the rate.  That curve rises and is
    convex, so the steps settle from any start; they end once they stand still.
    """
    years = F.transform(flows, lambda f: f["years"])
    plan = F.struct(F.log(F.aggregate(flows, F.lit(0.0), lambda total, f: total + f["worth"])).alias("log_worth"),
                    F.array_max(years).alias("longest"), F.array_min(years).alias("shortest"))

    def step(growth: Column, plan: Column) -> Column:
        # Scaled by the largest power, so that no exponential overflows.
        scale = F.greatest(growth * plan["longest"], growth * plan["shortest"])
        start = F.struct(F.lit(0.0).alias("grown"), F.lit(0.0).alias("slope"))

        def add(total: Column, f: Column) -> Column:
            grown = f["paid"] * F.exp(growth * f["years"] - scale)
            return F.struct((total["grown"] + grown).alias("grown"),
                            (total["slope"] + grown * f["years"]).alias("slope"))

        return F.aggregate(flows, start, add, lambda total: growth - (
            scale + F.log(total["grown"]) - plan["log_worth"]) * total["grown"] / total["slope"])

    def rate(plan: Column) -> Column:
        def advance(last: Column, _: Column) -> Column:
            settled = F.abs(last[0] - last[1]) <= 1e-13 * (1 + F.abs(last[0]))
            return F.when(settled, last).otherwise(F.array(step(last[0], plan), last[0]))

        return F.aggregate(F.sequence(F.lit(1), F.lit(100)), F.array(F.lit(0.0), F.lit(math.inf)), advance,
                           lambda last: F.expm1(last[0]))

    # A lambda's argument is computed once; written into the steps, it would be computed again for every payment.
    return F.when(F.size(flows) > 0, F.transform(F.array(plan), rate)[0])
