"""Loading a folder of CSV exports, whatever the source system calls its columns."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.functions.text import strip_ws
from mfpulse.operators.quality import fund_code
from mfpulse.sources.schemas import RAW_TABLES, column_types

DATASETS = tuple(name for name in RAW_TABLES if name != "nav_payloads")

# Column names of other systems and ours, for the two datasets that come from them.
FUND_ALIASES = {
    "scheme_code": "amfi_code",
    "amc_name": "fund_house",
    "scheme_category": "category",
    "scheme_sub_category": "sub_category",
    "risk_grade": "risk_category",
}
ALIASES = {"fund_master": FUND_ALIASES, "nav_history": FUND_ALIASES}

# Columns that the feed adds on receipt; an export may lack them.
RECEIPT_COLUMNS = {"source_line", "published_at", "received_at"}

_NUMBER_PREFIX = re.compile(r"^\d+[_-]*")


def dataset_name(file_stem: str) -> str:
    """Dataset name of a file stem: a leading number and separators are dropped."""
    return _NUMBER_PREFIX.sub("", file_stem)


@dataclass(frozen=True)
class ExportColumn:
    name: str
    source: str
    dtype: str

    @property
    def text(self) -> Column:
        """The cell as text, null if empty; trimmed unless the column holds text."""
        cell = F.col(f"`{self.source}`")
        if self.name == "amfi_code":
            return fund_code(cell)
        return F.nullif(cell if self.dtype == "string" else strip_ws(cell), F.lit(""))

    @property
    def value(self) -> Column:
        """The cell in its type, null if it cannot be read."""
        if self.dtype == "date":
            return F.when(self.text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(self.text, "yyyy-MM-dd"))
        return self.text if self.dtype == "string" else self.text.try_cast(self.dtype)


def _receipt(dtype: str) -> Column:
    """What stands in for a missing receipt column: the line's place, or when its file was written.

    A later line counts as a microsecond later, so of two versions of a row the
    last one is the newest, and a newer file comes after an older one.
    """
    line = F.monotonically_increasing_id()
    if dtype != "timestamp":
        return line.cast(dtype)
    return F.timestamp_micros(F.unix_micros("_metadata.file_modification_time") + line.bitwiseAND((1 << 33) - 1))


@dataclass(frozen=True)
class Export:
    """One dataset of the folder: its rows as text and how its columns are read."""

    dataset: str
    rows: DataFrame
    columns: list[ExportColumn]

    def typed(self) -> DataFrame:
        return self.rows.select(*[c.value.alias(c.name) for c in self.columns])

    def table(self) -> DataFrame:
        """The dataset with exactly its raw table's columns, receipt columns filled in where the export lacks them."""
        found = {c.name: c.value for c in self.columns}
        return self.rows.select(*[(found[name] if name in found else _receipt(dtype)).alias(name)
                                  for name, dtype in column_types(self.dataset)])


def find_datasets(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the CSV exports in a folder by dataset name; an export is a file or a folder of part files.

    Only names are listed, no content is read.  Fails unless each expected
    dataset is there once, and nothing else.
    """
    root = folder.rstrip("/")
    listed = spark.read.format("binaryFile").load(f"{root}/*.csv")
    name = F.regexp_extract("path", r"/([^/]+\.csv)(/[^/]+)?\z", 1)
    files = sorted(r.name for r in listed.select(name.alias("name")).distinct().collect())
    found = [dataset_name(file.removesuffix(".csv")) for file in files]
    if sorted(found) != sorted(DATASETS):
        raise ValueError(f"expected the datasets {sorted(DATASETS)} in {folder}, found {sorted(found)}")
    return {dataset: f"{root}/{file}" for dataset, file in zip(found, files)}


def _has_open_lines(spark: SparkSession, path: str) -> bool:
    """Whether a line does not hold whole records: a quoted cell goes on after it, or it has white space only."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).filter((quotes % 2 == 1) | line.rlike(r"^[\x00-\x20]+\z")).take(1))


def read_export(spark: SparkSession, path: str, dataset: str) -> Export:
    """Read one export as text and recognise its columns; fails if a required one is missing.

    A file with a line break inside a cell is read by one task, any other in splits.
    """
    rows = (spark.read.option("header", True).option("multiLine", _has_open_lines(spark, path)).option("escape", '"')
            .csv(path))
    types = dict(column_types(dataset))
    names = {source: ALIASES.get(dataset, {}).get(source, source) for source in rows.columns}
    missing = types.keys() - RECEIPT_COLUMNS - set(names.values())
    if missing:
        raise ValueError(f"{dataset} in {path} lacks the columns {sorted(missing)}")
    return Export(dataset, rows, [ExportColumn(name, source, types.get(name, "string")) for source, name in names.items()])


def load_exports(spark: SparkSession, folder: str) -> dict[str, Export]:
    return {name: read_export(spark, path, name) for name, path in find_datasets(spark, folder).items()}


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of every export: records, missing cells, cells that do not fit the type, and distinct values.

    Equal cells are counted before they are shuffled.
    """
    columns, cells = [], []
    for dataset, export in load_exports(spark, folder).items():
        columns += [(dataset, c.name, c.source) for c in export.columns]
        cells.append(export.rows.select(F.explode(F.array(*[_cell(c) for c in export.columns])).alias("cell"))
                     .select(F.lit(dataset).alias("dataset"), "cell.*"))
    every = cells[0]
    for part in cells[1:]:
        every = every.unionByName(part)
    kinds = every.groupBy("dataset", "column_name", "missing", "value").agg(F.count(F.lit(1)).alias("cells"))
    value, missing = F.col("value"), F.col("missing")
    counts = kinds.groupBy("dataset", "column_name").agg(
        F.sum("cells").alias("rows"), F.sum(F.when(missing, F.col("cells"))).alias("missing_values"),
        F.sum(F.when(~missing & value.isNull(), F.col("cells"))).alias("invalid_values"),
        F.count("value").alias("distinct_values"))
    listed = spark.createDataFrame(columns, "dataset string, column_name string, source_column string")
    return listed.join(counts, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", "source_column",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "missing_values", "invalid_values", "distinct_values")])


def _cell(column: ExportColumn) -> Column:
    """The column's name, whether the cell is missing, and its value written in one way."""
    value, missing = column.value, column.text.isNull()
    if column.dtype == "double":
        missing = missing | F.coalesce(F.isnan(value), F.lit(False))
        value = value + F.lit(0.0)  # makes -0.0 equal 0.0
    return F.struct(F.lit(column.name).alias("column_name"), missing.alias("missing"),
                    F.when(~missing, value.cast("string")).alias("value"))
