"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mfpulse.session import run_folder


def keep(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then depend on files that every executor can read, so a lost
    executor costs a few reads and not the steps before them.  Parquet holds at
    least 100 rows in memory, to write and to read them; ``rows_per_file``
    limits that for tables whose rows are megabytes long.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
