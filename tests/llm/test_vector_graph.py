import numpy as np
import pytest

from mfpulse.llm import vector_graph as module
from mfpulse.llm.vector_graph import embedding_neighbours, nearest_vectors


def exact(ids, vectors, query, nearest=20):
    scores = vectors @ vectors[query]
    order = sorted((-s, i) for s, i in zip(scores, ids) if i != ids[query])[:nearest]
    return [i for _, i in order], [-s for s, _ in order]


def test_recall_on_a_whole_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(module, "SHARD_VECTORS", 200)
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas().sort_values("vec_id")
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    got = embedding_neighbours(spark, sf001).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, rows in got.groupby("query_id"):
        want, _ = exact(ids, vectors, int(np.searchsorted(ids, query)))
        assert rows["rank"].tolist() == list(range(1, 21)) and rows.vec_id.is_unique
        hits += len(set(want) & set(rows.vec_id))
    assert got.query_id.nunique() == (ids % 20 == 0).sum() and hits / len(got) > 0.97


def test_graph_recall_needs_only_part_of_the_points():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((3000, 24)).astype(np.float32)
    edges, entry = module.build_graph(points)
    queries = rng.standard_normal((100, 24)).astype(np.float32)
    met, _ = module.beam_search(module.distances_to(points, queries), edges, entry, len(queries), 64)
    far = ((points[None] - queries[:, None]) ** 2).sum(axis=2).argsort(axis=1)
    assert np.mean([len(set(a[:10]) & set(b[:10])) for a, b in zip(met, far)]) > 9


def test_copies_lengths_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60, 20, -1)] + [(i, [0.5, float(i % 3)]) for i in range(5)]
    rows += [(100, None), (101, [0.0, 0.0]), (102, [float("inf"), 1.0]), (103, [None, 1.0])]
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, embedding array<float>, score double")
    got = nearest_vectors(table.where("vec_id in (3, 21, 100)"), table).collect()
    able = rows[:45]
    ids, vectors = [i for i, _ in able], np.array([v for _, v in able])
    for query in (3, 21):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert ([r.vec_id for r in mine], [r.score for r in mine]) == exact(ids, vectors, ids.index(query))
    assert {r.query_id for r in got} == {3, 21}
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
    assert nearest_vectors(table.where("vec_id >= 100"), table).count() == 0


@pytest.mark.parametrize("kind", ["equal scores", "one-hot", "zeros and ones"])
def test_ties_end_and_go_to_the_smaller_id(spark, kind):
    rng = np.random.default_rng(4)
    vectors = {"equal scores": np.column_stack([np.ones(300), rng.standard_normal(300), np.zeros(300)]),
               "one-hot": np.eye(300), "zeros and ones": np.column_stack([rng.integers(0, 2, (300, 12)), np.ones(300)])}[kind]
    ids = rng.permutation(1000)[:300]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    queries = [(int(ids[0]), [1.0, 0.0, 0.0])] if kind == "equal scores" else [
        (int(i), v.tolist()) for i, v in zip(ids[:10], vectors)]
    asked = spark.createDataFrame(queries, table.schema)
    got = {}
    for r in sorted(nearest_vectors(asked, table).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for query, vector in queries:
        scores = vectors @ np.array(vector)
        assert got[query] == sorted((-s, int(i)) for s, i in zip(scores, ids) if i != query)[:20]
