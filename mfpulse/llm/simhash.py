"""Near-duplicate documents by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.llm.components import components
from mfpulse.llm.tables import keep

HASH_SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a text: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = map(slice, starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every text, as a signed long.

    A-Z are lower-cased and words are split at white space.  A text with fewer
    words than a shingle is one shingle; a null or wordless text gives zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                    for t in batch.column(1).cast(pa.large_binary())]
            yield pa.record_batch([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))],
                                  names=["doc_id", "bits"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree on all bits of some mask.

    Every bit position gets a non-zero code of radius + 1 binary digits, and
    every non-zero code v one mask: the positions whose code has an odd number
    of digits in common with v.  Up to ``radius`` differing positions leave
    at least one v that avoids them all.
    """
    codes = range(1, 1 << (radius + 1))
    return [sum(1 << bit for bit in range(BITS) if (codes[bit % len(codes)] & v).bit_count() % 2) for v in codes]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within two bits of each other.

    ``prints`` has distinct values in the column ``bits``.  Covering masks put
    any such pair into a common bucket.  Two members of a bucket differ in at
    most two bits exactly when some value lies within one bit of both, so each
    member is filed under itself and its one-bit neighbours outside the mask,
    and all members under a value are linked to the smallest.  The work grows
    with the size of a bucket, never with its square.
    """
    masks = F.explode(F.array(*[F.lit(_signed(m)) for m in covering_masks(radius=2)]))
    filed = prints.select("bits", masks.alias("mask")).withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
    shared = (filed.groupBy("mask", "key").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
              .where("low < high").select("mask", "key"))
    members = filed.join(keep(shared, "simhash-buckets"), ["mask", "key"], "left_semi")
    flips = F.expr("filter(transform(sequence(-1, 63), i -> if(i < 0, 0L, shiftleft(1L, i))), f -> (f & mask) = 0)")
    middles = members.select("bits", "mask", F.explode(flips).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("middle")).distinct()
    middles = keep(middles, "simhash-middles")
    lowest = middles.groupBy("middle").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
    return (middles.join(lowest.where("low < high"), "middle").where("bits != low")
            .select(F.col("bits").alias("a"), F.col("low").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints that differ in at most two bits are linked, and
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Copies and texts without words share a fingerprint and so a
    component.  Rows without an id are grouped like others but never name a
    component.  Other columns are ignored.
    """
    prints = keep(fingerprints(docs, id_column, text_column, shingle_words), "simhash-fingerprints")
    distinct = keep(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = components(near_links(distinct.select("bits"))).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = keep(rooted.join(smallest, "root").select("bits", "component_id"), "simhash-components")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
