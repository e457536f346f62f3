"""Streaming and incremental jobs fed in batches, stopped and restarted
mid-feed, must end equal to the batch definitions over the whole table."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from mfpulse.streaming import nav_latest, nav_upsert, transaction_flows
from tests.duckdb_check import assert_same


def _split(data_dir, name, order_column, parts, target):
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order_column, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path + ".tmp")
        paths.append(path)
    return paths


def _publish(paths):
    for path in paths:
        os.rename(path + ".tmp", path)


def _run_in_two_sessions(spark, start, read, data_dir, name, order_column):
    feed = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split(data_dir, name, order_column, 4, feed)
    other = pq.read_table(os.path.join(data_dir, "nav_history_export.parquet"))
    for table in ("nav_history", "investor_transactions"):  # another table whose name begins alike is not part of the feed
        pq.write_table(other, os.path.join(feed, f"{table}_export.parquet"))
    _publish(paths[:2])
    query = start(spark, feed, f"{work}/table", f"{work}/checkpoint", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    middle = read(spark, f"{work}/table").count()
    _publish(paths[2:])
    query = start(spark, feed, f"{work}/table", f"{work}/checkpoint", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    return middle, read(spark, f"{work}/table")


def test_nav_latest_restarts_to_full_result(spark, odd):
    middle, result = _run_in_two_sessions(spark, nav_upsert.start_nav_upsert, nav_latest.read_latest, odd,
                                          "nav_history", "published_at")
    assert middle > 0
    assert_same(result, nav_latest.NAV_STREAM_LATEST_SQL, odd)


def test_transaction_flows_count_late_rows_once(spark, odd):
    middle, result = _run_in_two_sessions(spark, transaction_flows.start_daily_flows,
                                          transaction_flows.read_daily_flows, odd, "investor_transactions",
                                          "received_at")
    assert middle > 0
    assert_same(result, transaction_flows.TRANSACTION_STREAM_DAILY_FLOWS_SQL, odd)
