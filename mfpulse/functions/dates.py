"""Date expressions: mixed-format parsing, month keys and date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mfpulse.functions.text import strip_ws

# Accepted transaction date layouts, tried in this order.  Each is gated by
# a pattern so that day and month must have their stated digits.
TRANSACTION_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z", "d MMM yyyy"),
)

# A month key: four digits, a hyphen and a month 01-12.
MONTH_KEY = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def parse_mixed_date(col: Column, formats=TRANSACTION_DATE_FORMATS) -> Column:
    """First format (in order) that yields a real calendar date, else NULL."""
    text = strip_ws(col)
    parsed = [F.when(text.rlike(pattern), F.try_to_date(text, fmt)) for pattern, fmt in formats]
    return F.coalesce(*parsed)


def valid_month(col: Column) -> Column:
    """The month key itself when it is a valid ``yyyy-MM``, else NULL."""
    return F.when(col.rlike(MONTH_KEY), col)


def month_start(col: Column) -> Column:
    """First day of a valid ``yyyy-MM`` key, else NULL."""
    return F.when(col.rlike(MONTH_KEY), F.to_date(F.concat(col, F.lit("-01"))))


def date_key(col: Column) -> Column:
    """Integer ``YYYYMMDD`` key of a date."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def first_of_month(col: Column) -> Column:
    return F.trunc(col, "month")
