import collections
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mfpulse.llm import ngram_model as module
from mfpulse.llm.ngram_model import STEPS, EliasFano, Trie, document_scores, score_texts
from mfpulse.llm.tables import keep


@pytest.mark.parametrize("top", [5, 300, 1 << 20, (1 << 64) - 1])
def test_successor_search(top):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, top, 200, dtype=np.uint64))
    asked = np.concatenate([values, rng.integers(0, top, 300, dtype=np.uint64), np.array([top], np.uint64)])
    at, found = EliasFano(values).successor(asked)
    assert found.tolist() == np.isin(asked, values).tolist()
    assert (values[at[found]] == asked[found]).all()
    assert not EliasFano(values[:0]).successor(asked)[1].any()


def brute(rows, prior):
    """The same model from plain counters."""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["END"]
    one, two, first = collections.Counter(), collections.Counter(), collections.Counter()
    for _, text, learn in rows:
        if learn:
            tokens = split(text)
            one.update(tokens)
            two.update(zip(["START", *tokens], tokens))
            first.update(["START", *tokens[:-1]])
    total, words = sum(one.values()), len(one)
    for doc, text, _ in rows:
        tokens = split(text)
        alone = [(one[t] + 1) / (total + words + 1) for t in tokens]
        smooth = [(two[p, t] + prior * a) / (first[p] + prior) for p, t, a in zip(["START", *tokens], tokens, alone)]
        yield (doc, len(tokens), sum(one[t] > 0 for t in tokens), total, sum(map(math.log10, alone)), sum(map(math.log10, smooth)))


def test_scores_equal_plain_counts(spark, sf001, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TOKENS", 20_000)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(400).collect()]
    rows += [(9001, None), (9002, ""), (9003, "unseenword"), (9003, "unseenword"), (9004, "The the THE")]
    rows = [(i, t, zlib.crc32(str(i).encode()) % 7 != 2) for i, t in rows]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, known boolean, block int").repartition(3)
    key = lambda r: (r[0], r[1])
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
                  for r in score_texts(docs, F.col("known")).collect()), key=key)
    want = sorted(brute(rows, module.PRIOR_TOKENS), key=key)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want], rtol=1e-10)
    assert np.allclose([g[5] for g in got], [w[5] for w in want], rtol=1e-3)


def test_frequent_words_are_counted_over_all_blocks(spark, monkeypatch):
    """Copies have few different followers, so most blocks ask only some of the shards that a frequent word is spread over."""
    monkeypatch.setattr(module, "BLOCK_TOKENS", 50)
    texts = [" ".join(f"the w{copy} x{(copy * 7 + n) % 90}" for n in range(8)) for copy in range(40)]
    rows = [(i, texts[i // 5], i % 7 != 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean").repartition(20, "doc_id")
    got = sorted(tuple(r) for r in score_texts(docs, F.col("known")).drop("held_out").collect())
    want = sorted(brute(rows, module.PRIOR_TOKENS))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want], rtol=1e-10)
    assert np.allclose([g[5] for g in got], [w[5] for w in want], rtol=1e-3)


def test_model_beats_single_words_on_held_out_documents(spark, sf001):
    rows = document_scores(spark, sf001).toPandas()
    unseen = rows[rows.held_out]
    assert len(rows) == 1000 and 100 < len(unseen) < 200
    assert unseen.score.sum() > unseen.base_score.sum()


def test_nothing_learned_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs, F.lit(None).cast("boolean")).first().n_known == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rare_followers_of_very_frequent_words_keep_their_probability():
    pair = np.array([(0 << 32) | 7], np.uint64)
    trie = Trie(np.array([5], np.uint64), np.array([10 ** 18]), pair, np.array([1]), 1.0)
    assert (trie.code(pair)[0] - 1) / STEPS == pytest.approx(18, abs=1 / STEPS)


def test_a_task_holds_few_blocks_at_once(spark, monkeypatch):
    limits = {}
    monkeypatch.setattr(module, "keep", lambda df, purpose, *limit: limits.update({purpose: limit}) or keep(df, purpose, *limit))
    assert score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).count() == 1
    assert limits["ngram-blocks"] == (module.BLOCKS_PER_FILE,)
    files = keep(spark.range(0, 9, 1, 1), "test", 2).groupBy(F.input_file_name()).count().collect()
    assert sorted(f["count"] for f in files) == [1, 2, 2, 2, 2]
