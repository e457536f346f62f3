"""Approximate nearest neighbours over robust-pruned directed graphs, one per shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mfpulse.llm.tables import keep
from mfpulse.llm.vectors import matrix, usable

SHARD_VECTORS = 4096
QUERY_BLOCK = 4096
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 64
#: An edge is dropped if a kept one leads this much closer to its end.
RELAXATION = 1.2
BATCH = 512


#: Squared distances between the queries numbered in the first array and the points in the rows of the second.
Distances = Callable[[np.ndarray, np.ndarray], np.ndarray]


def distances_to(points: np.ndarray, queries: np.ndarray) -> Distances:
    squares, own = (points * points).sum(axis=1), (queries * queries).sum(axis=1)
    return lambda rows, at: squares[at] - 2 * np.einsum("qnd,qd->qn", points[at], queries[rows]) + own[rows, None]


def beam_search(away: Distances, edges: np.ndarray, entry: int, count: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph greedily for ``count`` queries at once.

    Each query keeps the ``beam`` closest points met and visits the closest one
    not yet visited until all are.  A point is met once only, so the search ends
    also where many are equally close.  Returns the points that they hold in the
    end, closest first, and their distances; unused places are -1.
    """
    active = np.arange(count)
    found = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf, np.float32)
    done = np.zeros((count, beam), bool)
    met = np.zeros((count, len(edges)), bool)
    found[:, 0] = entry
    met[:, entry] = True
    far[:, 0] = away(active, found[:, :1])[:, 0]
    while len(active):
        nearest = np.where(done[active] | (found[active] < 0), np.inf, far[active]).argmin(axis=1)
        done[active, nearest] = True
        fresh = edges[found[active, nearest]]
        known = met[active[:, None], fresh] | (fresh < 0)
        row, place = np.nonzero(~known)
        met[active[row], fresh[row, place]] = True
        reached = np.where(known, np.inf, away(active, fresh)).astype(np.float32)
        everything = np.concatenate([far[active], reached], axis=1)
        best = np.argpartition(everything, beam - 1, axis=1)[:, :beam]
        far[active] = np.take_along_axis(everything, best, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], np.where(known, -1, fresh)], axis=1), best, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], known], axis=1), best, 1)
        active = active[(~done[active] & (found[active] >= 0)).any(axis=1)]
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)


def robust_prune(table: np.ndarray, own: np.ndarray, candidates: np.ndarray, relaxation: float, degree: int) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours for each of the points ``own`` from its row of candidates.

    The closest candidate is taken, and all that are closer to it than to the
    point, by the factor ``relaxation``, are dropped; and so on.  ``table`` has
    the squared distances of all points of the shard.
    """
    rows = np.arange(len(own))
    candidates = np.sort(candidates, axis=1)
    repeated = np.zeros(candidates.shape, bool)
    repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
    away = table[own[:, None], candidates]
    away[repeated | (candidates < 0) | (candidates == own[:, None])] = np.inf
    kept = np.full((len(own), degree), -1)
    for place in range(degree):
        nearest = away.argmin(axis=1)
        live = np.isfinite(away[rows, nearest])
        if not live.any():
            break
        kept[live, place] = candidates[rows, nearest][live]
        between = table[candidates[rows, nearest][:, None], candidates]
        away[(relaxation ** 2 * between <= away) & live[:, None]] = np.inf
        away[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges, up to 32 a point, and the point where searches begin.

    Starting from random edges, every point searches for itself and keeps a
    pruned choice of what it met; the chosen ones get edges back.  The second
    pass prunes with the relaxation, which leaves longer edges.
    """
    n, rng = len(points), np.random.default_rng(9)
    edges = rng.integers(0, n, (n, min(DEGREE, max(1, n - 1))))
    edges = np.concatenate([edges, np.full((n, DEGREE - edges.shape[1]), -1)], axis=1)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    squares = (points * points).sum(axis=1)
    table = squares[:, None] - 2 * points @ points.T + squares
    for relaxation in (1.0, RELAXATION):
        order = rng.permutation(n)
        for start in range(0, n, BATCH):
            own = order[start:start + BATCH]
            met, _ = beam_search(lambda rows, at: table[own[rows, None], at], edges, entry, len(own), BUILD_BEAM)
            edges[own] = robust_prune(table, own, np.concatenate([met, edges[own]], axis=1), relaxation, DEGREE)
            _link_back(table, edges, own, relaxation)
    return edges, entry


def _link_back(table: np.ndarray, edges: np.ndarray, own: np.ndarray, relaxation: float) -> None:
    """Offer every new edge to its end in the other direction, up to ``DEGREE`` at a time."""
    origin, target = np.repeat(own, DEGREE), edges[own].ravel()
    order = np.argsort(target, kind="stable")
    order = order[target[order] >= 0]
    origin, target = origin[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    for turn in range(int(place.max(initial=-1)) // DEGREE + 1):
        now = place // DEGREE == turn
        at, row = np.unique(target[now], return_inverse=True)
        offered = np.full((len(at), DEGREE), -1)
        offered[row, place[now] % DEGREE] = origin[now]
        edges[at] = robust_prune(table, at, np.concatenate([edges[at], offered], axis=1), relaxation, DEGREE)


def _index_shard(key: tuple, shard: pa.Table) -> pa.Table:
    """One row with the shard's vectors and graph.

    Vectors get one more component that makes them equally long, so the closest
    point is the one of largest inner product.
    """
    vectors = matrix(shard["vector"])
    square = (vectors * vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(0, square.max() - square))]).astype(np.float32)
    edges, entry = build_graph(points)
    return pa.table({"shard": [key[0].as_py()], "entry": [entry], "size": [len(points)], "points": [points.tobytes()],
                     "vectors": [vectors.tobytes()], "edges": [edges.astype(np.int32).tobytes()],
                     "ids": pa.array([shard["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))})


INDEX = "shard long, entry long, size long, points binary, vectors binary, edges binary, ids array<array<long>>"


def build_index(vectors: DataFrame, id_column: str, vector_column: str, copies: int) -> DataFrame:
    """Graphs over all distinct usable vectors, in shards of about 4,096.

    Equal vectors are one point, which knows the ``copies`` smallest of their ids.
    """
    able = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
        usable(F.col("vector")) & F.col("id").isNotNull())
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = keep(able.withColumn("place", place).where(F.col("place") <= copies)
                  .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "graph-points")
    shards = max(1, -(-points.count() // SHARD_VECTORS))
    # a fixed number of partitions: by their bytes alone, Spark would put many shards into one long task
    return keep(points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).repartition(shards, "shard")
                .groupBy("shard").applyInArrow(_index_shard, INDEX), "graph-index")


def _settle_ties(best: np.ndarray, far: np.ndarray, nearest: int, vectors: np.ndarray, queries: np.ndarray,
                 firsts: np.ndarray) -> np.ndarray:
    """Where all that a search still holds is as close as its last answer, more points may be; the smallest ids win.

    These searches are compared with every point of the shard.
    """
    last = far[:, min(nearest, far.shape[1] - 1)]
    tied = np.flatnonzero(np.isfinite(far[:, -1]) & (far[:, -1] - last <= 1e-5 * np.maximum(1, np.abs(last))))
    for row in tied:
        scores = np.einsum("nd,d->n", vectors, queries[row])
        best[row] = np.lexsort((firsts, -scores))[:best.shape[1]]
    return best


def _search(nearest: int):
    def run(key: tuple, index: pa.Table, queries: pa.Table) -> pa.Table:
        ask, asked, answers, scores = queries["query_id"].to_numpy(), [], [], []
        for shard in index.to_pylist() if len(ask) else []:
            points = np.frombuffer(shard["points"], np.float32).reshape(shard["size"], -1)
            vectors = np.frombuffer(shard["vectors"], np.float64).reshape(shard["size"], -1)
            edges = np.frombuffer(shard["edges"], np.int32).reshape(shard["size"], -1)
            wanted, firsts = matrix(queries["vector"]), np.array([ids[0] for ids in shard["ids"]])
            for start in range(0, len(ask), BATCH):
                block = wanted[start:start + BATCH]
                flat = np.column_stack([block, np.zeros(len(block))]).astype(np.float32)
                # the scale of a query does not change what is nearest, but far ones would blur the distances
                flat *= np.float32(np.linalg.norm(points[0])) / np.maximum(np.linalg.norm(flat, axis=1, keepdims=True), 1e-30)
                met, far = beam_search(distances_to(points, flat), edges, shard["entry"], len(flat),
                                       max(SEARCH_BEAM, nearest + 1))
                exact = np.where(met >= 0, np.einsum("qnd,qd->qn", vectors[met], block), -np.inf)
                best = np.lexsort((firsts[met], -exact), axis=1)[:, :nearest + 1]
                best = _settle_ties(np.take_along_axis(met, best, 1), far, nearest, vectors, block, firsts)
                exact = np.einsum("qnd,qd->qn", vectors[best], block)
                for row, choice in enumerate(best):
                    mine = int(ask[start + row])
                    hits = sorted((-score, i) for point, score in zip(choice, exact[row]) if point >= 0
                                  for i in shard["ids"][point] if i != mine)[:nearest]
                    asked += [mine] * len(hits)
                    answers += [i for _, i in hits]
                    scores += [-s for s, _ in hits]
        return pa.table({"query_id": pa.array(asked, pa.int64()), "vec_id": pa.array(answers, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    nearest: int = 20) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` with the largest inner product for each query.

    Returns ``query_id, rank, vec_id, score``, ties going to the smaller id.  A
    query never finds its own id, and gets all candidates if there are fewer.
    Vectors that are null, zero or not finite take no part.  Every block of
    queries searches every shard, so both sides of a task stay bounded.
    """
    index = build_index(vectors, id_column, vector_column, copies=nearest + 1)
    asked = keep(queries.select(F.col(id_column).cast("long").alias("query_id"), F.col(vector_column).alias("vector"))
                 .where(usable(F.col("vector")) & F.col("query_id").isNotNull()).distinct(), "graph-queries")
    shards = index.agg(F.max("shard")).first()[0] or 0
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    spread = asked.select("*", block, F.explode(F.expr(f"sequence(0L, {shards}L)")).alias("shard"))
    copies = index.select("*", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    tasks = (shards + 1) * blocks
    found = (copies.repartition(tasks, "shard", "block").groupBy("shard", "block")
             .cogroup(spread.repartition(tasks, "shard", "block").groupBy("shard", "block"))
             .applyInArrow(_search(nearest), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
