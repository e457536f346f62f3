import numpy as np
from pyspark.sql import functions as F

from mfpulse.llm.toxicity import document_toxicity, toxicity_of, train


def labelled(spark, seed, rows=900):
    """Invented texts for this test: 'zorp' marks one category, 'blick' the other, which mostly comes with the first."""
    rng = np.random.default_rng(seed)
    docs, labels = [], []
    for i in range(rows):
        words = [f"w{n}" for n in rng.integers(0, 300, rng.integers(5, 80))]
        rude = rng.random() < 0.3
        toxic = rude and rng.random() < 0.6
        words += ["Zorp,"] * (2 * rude) + ["blick!"] * (2 * toxic)
        rng.shuffle(words)
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(rude) if i % 7 else None, int(toxic) if i % 11 else None))
    return (spark.createDataFrame(docs, "doc_id long, text string, toxic double"),
            spark.createDataFrame(labels, "doc_id long, rude int, toxic int"))


def test_chain_finds_planted_words_on_unseen_texts(spark):
    chain = train(*labelled(spark, 1), ["rude", "toxic"])
    docs, labels = labelled(spark, 2)
    got = docs.select("doc_id", toxicity_of(F.col("text"), chain).alias("found")).join(labels, "doc_id").toPandas()
    known = got[got.toxic.notna()]
    rejected = known.found.map(lambda r: r["rejected"])
    assert (rejected == (known.toxic == 1)).mean() > 0.97
    assert got.found.map(lambda r: len(r["probabilities"])).eq(2).all()
    assert chain.links[1].earlier.shape == (1,)


def test_odd_texts_are_not_rejected(spark):
    chain = train(*labelled(spark, 1), ["rude", "toxic"])
    docs = spark.createDataFrame([(None,), ("",), ("?!",), ("w1 " * 500_000,)], "text string")
    assert [r[0] for r in docs.select(toxicity_of(F.col("text"), chain)["rejected"]).collect()] == [False] * 4


def test_no_labels_reject_nothing(spark):
    docs, labels = labelled(spark, 1, rows=20)
    chain = train(docs, labels.limit(0), ["rude", "toxic"])
    assert not any(r[0] for r in docs.select(toxicity_of(F.col("text"), chain)["rejected"]).collect())


def test_documents_are_scored_whole_table(spark, sf001):
    rows = document_toxicity(spark, sf001).toPandas()
    truth = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    both = rows.merge(truth, on="doc_id")
    assert len(rows) == 1000 and rows.toxic_probability.between(0, 1).all()
    assert both[both.toxic == 1].rejected.mean() > 0.5 and both[both.toxic == 0].rejected.mean() < 0.02
