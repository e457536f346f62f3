"""Text parsing expressions: numbers written as text, tokens and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Whitespace removed around values: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"

# Characters that lower-casing leaves alone but case folding turns into ASCII letters.
FOLDS_TO_ASCII = {c: c.casefold() for c in map(chr, range(0x80, 0x10000))
                  if c.lower() == c != c.casefold() and any("a" <= f <= "z" for f in c.casefold())}


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace (tabs and newlines too)."""
    return F.btrim(col, F.lit(WHITESPACE))


def decimal_value(col: Column) -> Column:
    """Read trimmed text as a double when it is a plain decimal number.

    Thousands separators, 'N.A.', 'NaN', empty text and anything else give
    NULL, so a NaN can never pass a later ``> 0`` test.
    """
    text = strip_ws(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def casefold(col: Column) -> Column:
    """Unicode case folding, as far as ASCII letters can come of it ('ß' gives 'ss')."""
    folded = F.lower(col)
    for char, letters in FOLDS_TO_ASCII.items():
        folded = F.replace(folded, F.lit(char), F.lit(letters))
    return F.when(F.octet_length(col) == F.char_length(col), F.lower(col)).otherwise(folded)


def category_token(col: Column) -> Column:
    """Trim, case-fold, then drop every character but a-z, 0-9 and space."""
    return F.regexp_replace(casefold(strip_ws(col)), "[^a-z0-9 ]", "")


def name_tokens(col: Column) -> Column:
    """Maximal runs of ASCII letters and digits of the case-folded text."""
    return F.regexp_extract_all(casefold(F.coalesce(col, F.lit(""))), F.lit("([a-z0-9]+)"), 1)


def lookup(col: Column, mapping: dict) -> Column:
    """Map a value through a literal dictionary; unknown or NULL gives NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col)
