"""Scans of the raw fund tables stored as Parquet or CSV."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mfpulse.sources.exports import read_export
from mfpulse.sources.schemas import EXPORT_SCHEMAS, RAW_SCHEMAS, RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, ``<data_dir>/<name>.parquet`` (a file or a folder of files).

    Where there is none, the CSV export ``<name>.csv`` is read, whose name may
    begin with a number as in ``02_nav_history.csv``.  Its columns may have the
    names of another system; one that is missing is an error.
    """
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_export(spark, f"{data_dir.rstrip('/')}/{{{name},[0-9]*[_-]{name}}}.csv", name).table()


class RawTables:
    """Lazily scanned raw tables of one data folder.

    Each scan is a plain Parquet relation, so column pruning and filter
    pushdown reach the files for every query built on it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS or name in EXPORT_SCHEMAS:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.data_dir, name)
            return self._frames[name]
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}
