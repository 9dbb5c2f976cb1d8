"""Connected components of large edge lists, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.runtime import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back from there.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node on an edge; component is the smallest node reachable.

    Stars are alternately built around the smallest neighbour of each node
    (among all neighbours, then among the smaller ones) until nothing changes.
    No step gathers a node's neighbours, so a node may have any number of them.
    """
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    now = stored(now, "edges")
    before = _state(now)
    while True:
        both = now.union(now.select("component", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u AND v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select("v", "m").union(least).toDF("node", "component").distinct()
        now = stored(small, "edges")
        after = _state(now)
        if after == before:
            break
        before = after
    roots = now.select(F.col("component").alias("node"), "component").distinct()
    return now.union(roots)
