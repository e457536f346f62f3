"""Near-duplicate embeddings by Euclidean locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.llm.components import components
from mfpulse.llm.tables import keep
from mfpulse.llm.vectors import matrix, usable

LEAST_COSINE = 0.98
#: Of two unit vectors with cosine 0.98, 0.2 apart, one projection agrees in 84 %, ten in 17.5 %,
#: and all ten of some table in 99.99 %.
TABLES = 48
PROJECTIONS = 10
WIDTH = 1.0
#: Members of a bucket that one comparison takes from either side.
BLOCK = 512

COMPARED = "id long, links long, low long"


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per vector and table: ten quantised random projections, hashed together."""
    rng = np.random.default_rng(20)
    lines = rng.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((unit @ lines + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    odd = rng.integers(1, 1 << 62, PROJECTIONS) * 2 + 1
    return (steps.reshape(len(unit), TABLES, PROJECTIONS) * odd).sum(axis=2)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit = matrix(batch.column(1))
        keys = bucket_keys(unit / np.linalg.norm(unit, axis=1, keepdims=True))
        ends = np.arange(len(keys) + 1, dtype=np.int32) * TABLES
        yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, keys.ravel())], names=["id", "keys"])


def compare(ids: np.ndarray, side: np.ndarray | None, copies: np.ndarray, unit: np.ndarray, keys: np.ndarray,
            table: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and smallest linked id, own included, of the members of a cell that have any.

    ``side`` tells the two blocks of the cell apart, and is None in a cell of
    one block.  Pairs inside a block belong to that block's own cell.  A pair
    that an earlier table has put together is counted there.
    """
    near = unit @ unit.T >= least
    near &= ~np.eye(len(ids), dtype=bool) if side is None else side[:, None] != side
    a, b = np.nonzero(near)
    first = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    links = np.bincount(a[first], copies[b[first]], len(ids)).astype(np.int64)
    low = ids.copy()
    while len(a):
        new = low.copy()
        np.minimum.at(new, a, low[b])
        if (new == low).all():
            break
        low = new
    linked = near.any(axis=1)
    return ids[linked], links[linked], low[linked]


def _compare_cells(least: float):
    """Compare the members of each cell; the rows of a cell stand together and are the only ones held."""
    names = ["table", "key", "one", "other"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells() -> Iterator[pa.Table]:
            held: list[pa.RecordBatch] = []
            last = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                cell = np.column_stack([batch.column(n).to_numpy() for n in names])
                cuts = np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(cell)]):
                    now = tuple(cell[a])
                    if held and now != last:
                        yield pa.Table.from_batches(held)
                        held = []
                    held.append(batch.slice(a, b - a))
                    last = now
            if held:
                yield pa.Table.from_batches(held)

        for cell in cells():
            if cell.num_rows < 2:
                continue
            unit = matrix(cell["vector"])
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = np.asarray(cell["keys"].combine_chunks().flatten()).reshape(len(unit), TABLES)
            block, one, other = (cell[n].to_numpy() for n in ("block", "one", "other"))
            side = block != one if one[0] != other[0] else None
            found = compare(cell["id"].to_numpy(), side, cell["copies"].to_numpy(), unit, keys,
                            int(cell["table"][0].as_py()), least)
            yield pa.record_batch([pa.array(x) for x in found], names=["id", "links", "low"])

    return run


def vector_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  label_column: str = "label", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors of the same label are linked if their cosine, in double precision,
    is at least ``least_cosine``.  ``component_id`` is the smallest id that
    links lead to, and only that vector is kept of each group.  Vectors that
    are null, zero or not finite, and those without a label, are linked to
    nothing and kept.  Equal vectors are compared once for all of them.

    Buckets of any size are compared whole, in cells of two blocks, so a large
    group of near duplicates is spread over many tasks.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"),
                          F.col(label_column).alias("label"))
    able = rows.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = keep(able.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                   "vector-classes")
    signed = keep(classes.select("id", "vector").mapInArrow(_sign, "id long, keys array<long>")
                  .join(classes.select("id", "label"), "id"), "vector-keys")
    filed = signed.select("id", F.posexplode("keys").alias("table", "key"), "label").select(
        "id", "table", F.xxhash64("label", "key").alias("key"))
    sizes = keep(filed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1"), "vector-buckets")
    members = keep(filed.join(sizes, ["table", "key"]), "vector-members")
    involved = keep(members.select("id").distinct(), "vector-involved")
    details = keep(classes.join(involved, "id").join(signed.select("id", "keys"), "id")
                   .select("id", "vector", "copies", "keys"), "vector-details")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    cells = (members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("partner", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("id", "table", "key", "block", F.least("block", "partner").alias("one"),
                     F.greatest("block", "partner").alias("other")))
    found = keep(cells.join(details, "id").repartition("table", "key", "one", "other")
                 .sortWithinPartitions("table", "key", "one", "other")
                 .mapInArrow(_compare_cells(least_cosine), COMPARED), "vector-links")
    roots = components(found.select("id", "low")).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = keep(classes.join(links, "id", "left").join(roots, "id", "left").where("copies > 1 or links is not null")
                   .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("root", "id").alias("component_id")), "vector-groups")
    named = able.join(grouped, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(keep(named.distinct(), "vector-named"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), alone.alias("component_id"),
        F.coalesce(F.col("vec_id") == alone, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
