"""End-to-end jobs: each reads a folder of raw tables and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Jobs
that have a relational definition carry it as a ``*_SQL`` constant (DuckDB
dialect over the raw tables registered as views), used by the test suite to
check the Spark plan against an independent engine.
"""
