import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mfpulse.llm.language import LanguageModel, _sampled_bags, document_languages, language_of, subwords, train
from mfpulse.llm.words import text_slices


def test_subwords_stay_inside_words_and_texts():
    def bags(texts):
        return [[sorted(found[a:b].tolist()) for a, b in zip(first, first[1:])]
                for _, data, bounds in text_slices(pa.array(texts)) for found, first in [subwords(data, bounds)]][0]

    one, two, both, none = bags(["Les", "chat", "les, CHAT", None])
    assert both == sorted(one + two) and none == []
    assert len(one) == 3 + 2


def test_held_out_accuracy(spark, sf001):
    rows = document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert len(rows) == 1000 and rows.score.between(0, 1).all()
    unseen = rows[rows.held_out]
    assert (unseen.lang == unseen.lang_pred).mean() > 0.97
    assert rows.accepted.mean() > 0.98


def test_odd_texts_and_clashing_columns(spark, sf001):
    model = train(spark.read.parquet(f"{sf001}/documents.parquet"))
    texts = [None, "", "12 + 3!", "…", "é", "the " * 300_000]
    docs = spark.createDataFrame([(t, "x", 1.0) for t in texts], "text string, lang_pred string, score double")
    got = [r.found for r in docs.select(language_of(F.col("text"), model).alias("found")).collect()]
    assert [r.lang_pred == "und" for r in got] == [True] * 4 + [False] * 2
    assert [r.accepted for r in got[:4]] == [False] * 4 and got[5].lang_pred == "en"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("a text", None)], "text string, lang string")
    model = train(docs)
    assert docs.select(language_of(F.col("text"), model)["lang_pred"]).first()[0] == "und"
    assert docs.limit(0).select(language_of(F.col("text"), model)).count() == 0


def test_subwords_of_the_sample_are_counted_once(spark):
    docs = spark.createDataFrame([("some words", "en"), ("des mots", "fr")], "text string, lang string")
    bags = _sampled_bags(docs, "text", "lang", 10)
    plan = bags._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert {r.lang for r in bags.collect()} == {"en", "fr"}
