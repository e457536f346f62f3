"""Profiles of raw tables: what they count, and how little of a row they keep to compare it."""

import re

from mfpulse.operators.quality import dataset_profile, raw_source_profile


def _grouped_by(df) -> str:
    return " ".join(re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString()))


def test_repeated_rows_are_found_by_short_keys(spark):
    rows = [(None, "a", 0.0), ("a", None, 0.0), ("a", None, -0.0), ("", "a", 0.0), ("ab", "c", float("nan")),
            ("ab", "c", float("nan")), ("a", "bc", None), (None, None, None), (None, None, None)]
    profile = raw_source_profile({"t": spark.createDataFrame(rows, "first string, second string, number double")})
    assert tuple(profile.first()) == ("t", 9, 3, 13, 3, False)
    assert "first" not in _grouped_by(profile)


def test_cells_are_counted_without_their_names(spark):
    tables = {name: spark.createDataFrame([("x", n), (" ", n), (None, n)], "word string, number long")
              for n, name in enumerate(("one", "two"))}
    profile = dataset_profile(tables)
    assert sorted(map(tuple, profile.collect())) == [
        (name, *column) for name in ("one", "two")
        for column in (("number", "bigint", 3, 0, 0, 1), ("word", "string", 3, 1, 1, 2))]
    assert "name" not in _grouped_by(profile)
