"""Daily transaction counts and amounts per type, maintained from the transaction feed.

Each arriving row goes through the same cleaning expressions as the batch
job (they are row-local, so they run unchanged on a stream).  A native
streaming aggregation keeps one running total per (date, type); that state
is bounded by the calendar times three types, so rows arriving months late
still count and no watermark has to drop them.  Updated totals are merged
into a versioned table once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.operators.cleaning import clean_transactions
from mfpulse.plans.base_sql import with_base
from mfpulse.session import run_folder
from mfpulse.sources.sinks import VersionedTables, read_upserted, upsert_batch
from mfpulse.streaming.common import table_stream

FLOWS_TABLE = "daily_flows"
FLOWS_SCHEMA = "transaction_date date, transaction_type string, transactions bigint, amount_inr bigint"
KEYS = ["transaction_date", "transaction_type"]
#: A few rows a day for all funds together.
FLOWS_PARTS = 1


def daily_flows(clean: DataFrame) -> DataFrame:
    return clean.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount_inr").alias("amount_inr"))


def start_daily_flows(spark: SparkSession, source_folder: str, target_root: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Start the stream; returns the running query."""
    stream = table_stream(spark, source_folder, "investor_transactions", files_per_batch)
    tables = VersionedTables(spark, target_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(tables, FLOWS_TABLE, batch.select("transaction_date", "transaction_type", "transactions",
                                                       "amount_inr"), KEYS, batch_id, FLOWS_SCHEMA, parts=FLOWS_PARTS)

    return (daily_flows(clean_transactions(stream)).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(merge).start())


def read_daily_flows(spark: SparkSession, target_root: str) -> DataFrame:
    return read_upserted(VersionedTables(spark, target_root), FLOWS_TABLE, FLOWS_SCHEMA)


def transaction_stream_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the whole transaction feed of ``data_dir`` and return the totals."""
    root = run_folder(spark, "transaction-flows")
    query = start_daily_flows(spark, data_dir, f"{root}/table", f"{root}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_daily_flows(spark, f"{root}/table")


TRANSACTION_STREAM_DAILY_FLOWS_SQL = with_base("""
SELECT transaction_date, transaction_type, count(*) AS transactions, CAST(sum(amount_inr) AS BIGINT) AS amount_inr
FROM tx GROUP BY 1, 2
""")
