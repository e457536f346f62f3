import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mfpulse.llm.pieces import PieceModel, decoded, default_model, document_pieces, encoded


def test_ids_equal_the_library():
    ours, theirs = PieceModel(default_model()), SentencePieceProcessor(model_file=default_model())
    rng = random.Random(8)
    texts = ["", " ", "aaaaaaa", "a  b", "Hello world\nfoo", "<s> é漢字🙂 \x00 x\x00", "▁x ▁", None]
    texts += ["".join(rng.choices("abehilnorst ehit", k=rng.randrange(1, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("aabé.,🙂\n1 2", k=rng.randrange(1, 30))) for _ in range(1000)]
    texts += ["x" + " " * n + "y" for n in range(1, 40)]
    got = [np.frombuffer(i, "<i4").tolist() for i in ours.encode(texts)]
    assert got == [theirs.encode(t or "") for t in texts]


def test_long_texts_without_spaces_equal_the_library():
    ours, theirs = PieceModel(default_model()), SentencePieceProcessor(model_file=default_model())
    rng = random.Random(5)
    for letters in ("a", "=", " ", "ab", "acgt", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz", "日本語の文字列は長い。", "aé🙂\n"):
        text = "".join(rng.choices(letters, k=20_001))
        assert np.frombuffer(ours.encode([text, "x", text[:700]])[0], "<i4").tolist() == theirs.encode(text)
        assert np.frombuffer(ours.encode([text[:700]])[0], "<i4").tolist() == theirs.encode(text[:700])


def test_documents_equal_the_library_and_come_back(spark, sf001):
    theirs = SentencePieceProcessor(model_file=default_model())
    rows = document_pieces(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").collect()
    assert len(rows) == 1000 and all(r.restored for r in rows)
    for row in rows[:300]:
        assert row.ids == theirs.encode(row.text) and row.n_tokens == len(row.ids)


def test_columns_and_nulls(spark):
    docs = spark.createDataFrame([(None, "clash"), ("", "clash"), ("long " * 200_000, "clash")], "text string, ids string")
    found = docs.select("text", encoded(F.col("text"), default_model()).alias("found"))
    back = found.select("text", "found.ids", decoded(F.col("found.ids"), default_model()).alias("back")).collect()
    assert [r.back for r in back] == [r.text or "" for r in back] and back[0].ids == []
    assert docs.limit(0).select(encoded(F.col("text"), default_model())).count() == 0
