"""A folder of CSV exports: names, aliases, types, and what does not fit."""

import pytest

from mfpulse.sources.exports import ALIASES, DATASETS, RECEIPT_COLUMNS, export_report, load_exports, read_export
from mfpulse.sources.schemas import column_types

# Made-up fund lines with deliberately malformed cells.
FUNDS = [
    {"scheme_code": " 7.0", "amc_name": "Alpha", "scheme_name": 'The ""Big"" fund\nA', "launch_date": "2020-01-31",
     "expense_ratio_pct": "N.A.", "exit_load_pct": " 1.0 "},
    {"scheme_code": "7", "amc_name": "alpha", "scheme_name": " ", "launch_date": "2020-02-31",
     "expense_ratio_pct": "NaN", "exit_load_pct": "1"},
    {"scheme_code": "x", "amc_name": "", "launch_date": "31-01-2020", "exit_load_pct": "  "},
]


def _write(folder, leave_out=None):
    back = {ours: theirs for theirs, ours in ALIASES["fund_master"].items()}
    for number, name in enumerate(DATASETS, 1):
        columns = [c for c, _ in column_types(name) if c not in RECEIPT_COLUMNS and c != leave_out]
        header = [back.get(c, c) for c in columns] if name == "fund_master" else columns
        lines = [",".join(header)]
        if name == "fund_master":
            lines += [",".join(f'"{row.get(c, "")}"' for c in header) for row in FUNDS]
        (folder / f"{number:02d}_{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_report_counts_what_does_not_fit(spark, tmp_path):
    got = {(r.dataset, r.column_name): tuple(r)[2:] for r in export_report(spark, _write(tmp_path)).collect()}
    assert got["fund_master", "amfi_code"] == ("scheme_code", 3, 0, 1, 1)
    assert got["fund_master", "fund_house"] == ("amc_name", 3, 1, 0, 2)
    assert got["fund_master", "scheme_name"] == ("scheme_name", 3, 1, 0, 2)
    assert got["fund_master", "launch_date"] == ("launch_date", 3, 0, 2, 1)
    assert got["fund_master", "expense_ratio_pct"] == ("expense_ratio_pct", 3, 2, 1, 0)
    assert got["fund_master", "exit_load_pct"] == ("exit_load_pct", 3, 1, 0, 1)
    assert got["nav_history", "nav"] == ("nav", 0, 0, 0, 0)


def test_typed_rows_keep_text_as_written(spark, tmp_path):
    funds = load_exports(spark, _write(tmp_path))["fund_master"].typed()
    first = funds.collect()[0]
    assert (first.amfi_code, first.scheme_name, first.exit_load_pct) == (7, 'The "Big" fund\nA', 1.0)


def test_missing_column_or_dataset_fails(spark, tmp_path):
    folder = tmp_path / "a"
    folder.mkdir()
    with pytest.raises(ValueError, match="lacks the columns"):
        load_exports(spark, _write(folder, leave_out="nav"))
    (folder / "extra.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="expected the datasets"):
        load_exports(spark, str(folder))


def test_only_line_breaks_in_cells_keep_a_file_whole(spark, tmp_path):
    rows = [f'"7","2020-01-{day:02d}","1{day}"' for day in range(1, 31)]
    (tmp_path / "plain.csv").write_text("\n".join(["scheme_code,date,nav", *rows]) + "\n")
    (tmp_path / "broken.csv").write_text("\n".join(["scheme_code,date,nav", *rows, '"7\n","2020-01-31","2"']) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    try:
        plain, broken = (read_export(spark, f"{tmp_path}/{name}.csv", "nav_history").typed() for name in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 1 == broken.rdd.getNumPartitions()
        assert (plain.distinct().count(), broken.distinct().count()) == (30, 31)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
