"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfpulse.llm.tables import keep


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest of a and all of a's neighbours.

    The minima are combined before the shuffle and kept as a table, so the
    join is between two plain tables and a node with very many links is split
    over tasks.
    """
    lowest = keep(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "component-minima")
    return links.join(lowest, "a")


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` has two columns of node ids, in any direction and with repeats;
    null ends are ignored.  Returns ``node, root`` for every node that is not
    its own root.  An empty table gives an empty result.

    Stars are merged until nothing changes: each node hands its larger
    neighbours to its smallest one, then all its smaller ones.  The number of
    steps grows with the logarithm of the longest chain.
    """
    left, right = (F.col(f"`{c}`") for c in links.columns)
    links = keep(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                 .where(left.isNotNull() & right.isNotNull() & (left != right)).distinct(), "component-links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = keep(larger.distinct(), "component-links")
        smaller = _smallest_neighbour(larger)
        links = keep(smaller.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*").where("a != b").distinct(), "component-links")
