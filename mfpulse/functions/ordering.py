"""Global ordering without a single-task window.

A window with no ``partitionBy`` pulls every row into one task.  These
helpers total up rows in a global order the distributed way: range-partition
on the order, keep the rows with the number of their partition as a table,
total up inside each partition, and add the total of all earlier partitions
(one small row per partition, broadcast).  Row numbers, which ranks with ties
build on, are had in the same way, with rows sorted before they are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mfpulse.session import run_folder


def _columns(cols) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once, so that every later reading, also after a lost executor, finds the same partitions."""
    path = run_folder(df.sparkSession, "ordering")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _offsets(placed: DataFrame, size: Column) -> DataFrame:
    """``_mf_part, _mf_offset``: the total ``size`` of all partitions before each one, to be broadcast."""
    sizes = placed.groupBy("_mf_part").agg(size.alias("_mf_size"))
    before = Window.orderBy("_mf_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.select(
        "_mf_part", F.coalesce(F.sum("_mf_size").over(before), F.lit(0)).alias("_mf_offset")))


def running_total(df: DataFrame, order: Sequence, weight: Column, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``, the sum of ``weight`` over all rows up to this one in ``order``."""
    order_cols = _columns(order)
    placed = _stored(df.repartitionByRange(_partitions(df, partitions), *order_cols)
                     .withColumn("_mf_part", F.spark_partition_id()).withColumn("_mf_weight", weight.cast("long")))
    local = F.sum("_mf_weight").over(Window.partitionBy("_mf_part").orderBy(*order_cols)
                                     .rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn(name, local).join(_offsets(placed, F.sum("_mf_weight")), "_mf_part")
            .withColumn(name, F.col("_mf_offset") + F.col(name)).drop("_mf_part", "_mf_weight", "_mf_offset"))


def with_row_numbers(df: DataFrame, order: Sequence, name: str = "row_number",
                     partitions: int | None = None, leave_out: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1..N following ``order``; rows tied on it take any order.

    Whole rows are shuffled once: sorted within their partition, they get
    their place in it as they are written, without a window.  The columns
    ``leave_out`` serve the order only and are not written.
    """
    order_cols = _columns(order)
    # Spark's increasing ids hold the row's place in its partition, from 0, in the lower 33 bits
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = _stored(df.repartitionByRange(_partitions(df, partitions), *order_cols).sortWithinPartitions(*order_cols)
                     .withColumn("_mf_part", F.spark_partition_id()).withColumn("_mf_place", place).drop(*leave_out))
    return (placed.join(_offsets(placed, F.count(F.lit(1))), "_mf_part")
            .withColumn(name, F.col("_mf_offset") + F.col("_mf_place") + 1).drop("_mf_part", "_mf_place", "_mf_offset"))


def metric_ranks(df: DataFrame, keys: Sequence[str], metrics: dict[str, tuple[str, bool]]) -> DataFrame:
    """Ranks of every row on several metrics in one global numbering pass.

    ``metrics`` maps an output prefix to (column, descending).  The values
    are stacked into (metric, value) rows and numbered in that order, so each
    metric is a contiguous run of positions.  For every row and metric the
    result has ``<prefix>_avg`` (mean position of tied values),
    ``<prefix>_min`` (lowest position of tied values) and ``<prefix>_n`` (how
    many values were ranked).  NULL and NaN values are not ranked.
    """
    keys = list(keys)
    stacked = F.array(*[F.struct(F.lit(name).alias("_g"),
                                 (-F.col(col) if desc else F.col(col)).cast("double").alias("_v"))
                        for name, (col, desc) in metrics.items()])
    long = (df.select(*keys, F.explode(stacked).alias("_m")).select(*keys, "_m._g", "_m._v")
            .filter(F.col("_v").isNotNull() & ~F.isnan("_v")))
    numbered = with_row_numbers(long.select("_g", "_v"), ["_g", "_v"], "_mf_pos")
    groups = numbered.groupBy("_g").agg(F.min("_mf_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ties = (numbered.groupBy("_g", "_v").agg(F.min("_mf_pos").alias("_lo"), F.max("_mf_pos").alias("_hi"))
            .join(groups, "_g")
            .select("_g", "_v", ((F.col("_lo") + F.col("_hi")) / 2.0 - F.col("_first") + 1).alias("_avg"),
                    (F.col("_lo") - F.col("_first") + 1).alias("_min"), "_n"))
    ranked = long.join(ties, ["_g", "_v"])
    wide = ranked.groupBy(*keys).agg(*[
        agg for name in metrics for agg in (
            F.max(F.when(F.col("_g") == name, F.col("_avg"))).alias(f"{name}_avg"),
            F.max(F.when(F.col("_g") == name, F.col("_min"))).alias(f"{name}_min"),
            F.max(F.when(F.col("_g") == name, F.col("_n"))).alias(f"{name}_n"))])
    return df.select(*keys).distinct().join(wide, keys, "left")


def exact_quantiles(df: DataFrame, value: str, probabilities: dict[str, float],
                    groups: Sequence[str] = ()) -> DataFrame:
    """Exact linearly interpolated quantiles (position p*(n-1)) per group.

    Equal values are counted first, so only one row per distinct value is
    ordered and a common value never fills a task.  The totals up to each
    value then tell which two values stand around a wanted position.  NULL,
    NaN and infinite values are left out.
    """
    groups = list(groups)
    v = F.col(value)
    finite = df.filter(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    counts = finite.groupBy(*groups, v.alias("_mf_v")).agg(F.count(F.lit(1)).alias("_mf_times"))
    placed = running_total(counts, [*groups, "_mf_v"], F.col("_mf_times"), "_mf_end").withColumn(
        "_mf_begin", F.col("_mf_end") - F.col("_mf_times"))
    wanted = F.array(*[F.struct(F.lit(k).alias("q"), F.lit(float(p)).alias("p"))
                       for k, p in probabilities.items()])
    targets = (placed.groupBy(*[F.col(g).alias(f"_mf_{g}") for g in groups])
               .agg(F.min("_mf_begin").alias("_mf_first"), F.sum("_mf_times").alias("_mf_n"))
               .select(*[f"_mf_{g}" for g in groups], "_mf_first", "_mf_n", F.inline(wanted))
               .withColumn("_mf_h", F.col("p") * (F.col("_mf_n") - 1)))
    low, high = F.col("_mf_first") + F.floor("_mf_h"), F.col("_mf_first") + F.ceil("_mf_h")
    holds = lambda at: (F.col("_mf_begin") <= at) & (at < F.col("_mf_end"))
    same_group = F.lit(True)
    for g in groups:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_mf_{g}"))
    # without groups there is one wanted position per probability
    around = placed.join(targets if groups else F.broadcast(targets), same_group & (holds(low) | holds(high)))
    share = F.col("_mf_h") - F.floor("_mf_h")
    found = around.groupBy(*groups, "q", "_mf_n", share.alias("_mf_share")).agg(
        F.min("_mf_v").alias("_mf_low"), F.max("_mf_v").alias("_mf_high"))
    value_at = F.col("_mf_low") + F.col("_mf_share") * (F.col("_mf_high") - F.col("_mf_low"))
    aggs = [F.max(F.when(F.col("q") == k, value_at)).alias(k) for k in probabilities]
    return found.groupBy(*groups).agg(F.max("_mf_n").alias("observations"), *aggs)
