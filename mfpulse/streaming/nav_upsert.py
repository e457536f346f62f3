"""Incremental upsert of newly published NAVs into the clean NAV table.

Each micro-batch keeps the latest readable version per (fund, date) and
merges it into the target by key, keeping whichever version was published
later.  The target stores that winning version even when its NAV is not
positive, so a later non-positive correction removes the key from the
clean view and an older version can never resurrect it.  The stream
checkpoint records which input files were processed, and each batch is
committed once under its batch id, so stopping and restarting at any point
ends equal to a full rebuild.  Readers always see the last committed
version.  The target is split by fund, and a batch rewrites only the parts
of the funds that it has rows for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.operators.cleaning import nav_usable
from mfpulse.plans.base_sql import with_base
from mfpulse.session import run_folder
from mfpulse.sources.sinks import VersionedTables, read_upserted, upsert_batch
from mfpulse.streaming.common import table_stream

VERSIONS_TABLE = "nav_versions"
VERSIONS_SCHEMA = "amfi_code bigint, date date, nav double, published_at timestamp"
KEYS = ["amfi_code", "date"]


def latest_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.max_by("nav", "published_at").alias("nav"),
                                   F.max("published_at").alias("published_at"))


def _keep_later(current: DataFrame, updates: DataFrame) -> DataFrame:
    return latest_versions(current.unionByName(updates))


def start_nav_upsert(spark: SparkSession, source_folder: str, target_root: str, checkpoint: str,
                     files_per_batch: int | None = None):
    stream = table_stream(spark, source_folder, "nav_history", files_per_batch)
    tables = VersionedTables(spark, target_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = latest_versions(nav_usable(batch)).select("amfi_code", "date", "nav", "published_at")
        upsert_batch(tables, VERSIONS_TABLE, updates, KEYS, batch_id, VERSIONS_SCHEMA, resolve=_keep_later)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).start()


def read_clean_nav(spark: SparkSession, target_root: str) -> DataFrame:
    """The readable clean NAV view of the target: positive latest versions only."""
    versions = read_upserted(VersionedTables(spark, target_root), VERSIONS_TABLE, VERSIONS_SCHEMA)
    return versions.filter(F.col("nav") > 0).select("amfi_code", "date", "nav")


def nav_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole NAV feed of ``data_dir`` into a fresh target and return its clean view."""
    root = run_folder(spark, "nav-upsert")
    query = start_nav_upsert(spark, data_dir, f"{root}/table", f"{root}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_clean_nav(spark, f"{root}/table")


NAV_INCREMENTAL_UPSERT_SQL = with_base("SELECT amfi_code, date, nav FROM nav_clean")
