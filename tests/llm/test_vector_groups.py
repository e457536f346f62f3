import numpy as np

from mfpulse.llm import vector_groups as module
from mfpulse.llm.vector_groups import vector_groups


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 32))
    vectors = [c + rng.standard_normal(32) * 0.1 * scale for c in centres for scale in np.linspace(0, 1.2, 15)]
    vectors += [centres[0] + rng.standard_normal(32) * 0.06 for _ in range(60)] + vectors[:5]
    rows = [(i, [float(np.float32(x)) for x in v], None if i % 31 == 3 else int(i % 13 == 5)) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, [None] * 32, 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, copies int")
    got = {r.vec_id: r for r in vector_groups(table).collect()}
    n = len(vectors)
    unit = np.array([r[1] for r in rows[:n]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([-1 - r[0] if r[2] is None else r[2] for r in rows[:n]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    root = np.arange(n)
    for _ in range(n):
        root = np.minimum(root, np.where(near, root[None], n).min(axis=1))
    assert [got[i].n_links for i in range(n)] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(n)] == root.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values()) and near.sum() > 1000
    assert all((got[i].n_links, got[i].kept) == (0, True) for i in range(900, 904))


def test_empty_table(spark):
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
