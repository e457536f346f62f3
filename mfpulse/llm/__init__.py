"""Operators that prepare text, conversations and embeddings for model training.

Each module holds one operator on DataFrames and, beside it, the job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
