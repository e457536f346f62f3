"""Incremental and streaming maintenance of NAV and transaction results.

Sources are Parquet folders read with Structured Streaming; results are
kept in versioned Parquet tables committed once per micro-batch, so a
restart from the stream checkpoint neither loses nor double-counts rows.
"""
