"""Total orders and ranks that stay distributed.

A ``row_number()`` over a window with no partitioning sends every row to one
task.  ``global_rank`` instead range-partitions the rows, sorts each range,
counts the ranges, and adds each range's offset: the only data that meets in
one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.runtime import ensure_checkpoint_dir, target_partitions


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds a unique 1-based ``rank_col`` following ``order``.

    ``order`` must be a total order (break ties explicitly).  The range-sorted
    rows are checkpointed to the shared checkpoint folder so that the
    per-partition counts and the final pass see identical partitions, even if
    an executor is lost in between.  The result comes back in rank order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or target_partitions(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the partition count.
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_seq", "_first", "_offset")
        .sortWithinPartitions(rank_col)
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, with a 1-based int rank.

    Every partition keeps only its own first ``k`` rows, and these are merged, so
    the whole table is never sorted.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
