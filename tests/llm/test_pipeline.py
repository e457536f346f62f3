import corpus_pipeline


def test_stages_keep_the_columns_and_drop_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.dtypes == docs.dtypes
        docs = corpus_pipeline.keep(kept, "test-stage")
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] == counts[3] > counts[4] > 0.7 * counts[0]


def test_run_packs_what_is_left(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(rows.columns) and rows.count() > 500


def test_one_document_of_each_group_stays(spark):
    # Made-up texts: 2, 3 and one row of id 4 repeat 1, whole rows repeat, and some have no id.
    text = " ".join(f"word{n}" for n in range(60))
    other = " ".join(f"term{n}" for n in range(60))
    docs = spark.createDataFrame([(2, text), (1, text), (1, text), (3, text.upper()), (4, other), (4, text), (None, text),
                                  (None, "no id at all"), (None, "no id at all")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, text), (4, other), (None, "no id at all")]
