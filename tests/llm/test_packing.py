import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mfpulse.llm.packing import WordIds, assign, default_tokenizer, pack_documents, packed_documents


def test_word_ids_equal_the_tokenizer(spark, sf001):
    path = default_tokenizer()
    whole, words = Tokenizer.from_file(path), WordIds(path)
    odd = ["", "It's  don't, naïve ÉCOLE ΣΑΣ éa b 12,5!? <|endoftext|>x\x0bİ K 漢字。かな", "'re're .,;! a.b. ﬁ ǅ"]
    texts = odd + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(300).collect()]
    for text in texts:
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_piece(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 50 != 0, F.col("text"))).withColumn("length", F.lit("clash"))
    rows = pack_documents(docs, default_tokenizer()).toPandas()
    whole = Tokenizer.from_file(default_tokenizer())
    assert sorted(rows.doc_id.unique()) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]]
        assert pieces.length.sum() == pieces.doc_tokens.iloc[0]
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc in list(text)[:200]:
        ids = b"".join(rows[rows.doc_id == doc].sort_values("start").ids)
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text[doc], add_special_tokens=False).ids, 1]
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() <= 2048 and filled.sum() / (len(filled) * 2048) > 0.99
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *np.cumsum(pieces.length)[:-1]]


def test_costs_are_balanced():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1200, 400)
    cost = {}
    for _, _, n, sequence in assign(lengths, 2048, 1 / 2048):
        cost[sequence] = cost.get(sequence, 0) + n + n * n / 2048
    assert max(cost.values()) < 1.35 * np.mean(list(cost.values()))


def test_checksums_and_an_empty_table(spark, sf001):
    rows = packed_documents(spark, sf001)
    whole = pack_documents(spark.read.parquet(f"{sf001}/documents.parquet"), default_tokenizer())
    assert {(r.doc_id, r.start, r.ids_crc32) for r in rows.collect()} == {
        (r.doc_id, r.start, zlib.crc32(r.ids)) for r in whole.collect()}
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
