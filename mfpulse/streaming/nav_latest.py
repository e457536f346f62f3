"""Each fund's most recent valid NAV, from the NAV feed read as a stream.

The stream keeps the latest published version of every fund and date in a
table (:mod:`mfpulse.streaming.nav_upsert`), so corrections that arrive weeks
late replace the old value and count once.  A fund's latest NAV is read off
that table, whose rows are few per fund however long the feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.plans.base_sql import with_base
from mfpulse.streaming import nav_upsert


def latest_per_fund(clean_nav: DataFrame) -> DataFrame:
    return clean_nav.groupBy("amfi_code").agg(
        F.max("date").alias("latest_date"), F.max_by("nav", "date").alias("nav"), F.count(F.lit(1)).alias("rows"))


def read_latest(spark: SparkSession, target_root: str) -> DataFrame:
    """Each fund's latest NAV as of the last committed batch of a running or stopped NAV stream."""
    return latest_per_fund(nav_upsert.read_clean_nav(spark, target_root))


def nav_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the whole NAV feed of ``data_dir`` and return each fund's latest NAV."""
    return latest_per_fund(nav_upsert.nav_incremental_upsert(spark, data_dir))


NAV_STREAM_LATEST_SQL = with_base("""
SELECT amfi_code, max(date) AS latest_date, arg_max(nav, date) AS nav, count(*) AS rows FROM nav_clean GROUP BY amfi_code
""")
