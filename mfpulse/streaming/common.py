"""Stream sources and run folders shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mfpulse.sources.schemas import RAW_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table read as a stream: ``<folder>/<name>.parquet`` and numbered parts such as ``<name>-0042.parquet``.

    Files are picked up in modification order; ``files_per_batch`` bounds
    how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("basePath", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name},{name}[-_][0-9]*}}.parquet")
