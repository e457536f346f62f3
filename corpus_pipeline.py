"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what is left of the
documents; the last returns the packed pieces.  Between stages the rows are
written to the shared folder and read back, so a failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.llm import language, line_chunks, packing, simhash, toxicity
from mfpulse.llm.tables import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers do not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    chain = toxicity.train(docs, labels, toxicity.CATEGORIES)
    return docs.where(~toxicity.toxicity_of(F.col("text"), chain)["rejected"])


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty."""
    return docs.where(language.language_of(F.col("text"), language.train(docs))["accepted"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds, their length counted anew."""
    edited = line_chunks.drop_repeated_chunks(docs)
    return edited.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row from every group of near duplicates: that of the smallest id, rows without an id last.

    Among rows of equal id, or without one, a hash of their content decides.
    Rows are numbered and written first, as neither ids nor contents tell
    repeated rows apart.  The rows to drop are joined, not those to keep: they
    are far fewer, so the texts are seldom shuffled.
    """
    rows = keep(docs.withColumn("row", F.monotonically_increasing_id()), "pipeline-rows")
    groups = keep(simhash.near_duplicate_groups(rows, "row").select(F.col("doc_id").alias("row"), "component_id"),
                  "pipeline-groups")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"), "row")
    chosen = (rows.select("row", rank.alias("rank")).join(groups, "row").groupBy("component_id")
              .agg(F.min("rank").alias("first")).select("first.row"))
    copies = keep(rows.select("row").join(keep(chosen, "pipeline-chosen"), "row", "left_anti"), "pipeline-copies")
    return rows.join(copies, "row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
