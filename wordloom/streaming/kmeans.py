"""Streaming k-means over arriving point lines, forgetting older batches.

The state is only the k centres and their weights.  Each micro-batch:

1. keeps the valid point lines (as ``parse_point_lines``);
2. on the first batch, seeds the centres with a k-means fit of that batch;
3. otherwise assigns each point to its nearest current centre and sums the
   points per cluster in one partially aggregated pass (k result rows);
4. updates every centre as the weighted mean of its decayed old position and
   the batch's points:  ``c' = (a*w*c + s) / (a*w + m)`` and ``w' = a*w + m``,
   where ``a`` is the decay factor, ``s`` the batch sum and ``m`` its count.

With ``a = 1`` this is an exact running mean of the assigned points; smaller
``a`` lets centres follow drifting data.  The state is written as a version
tagged with the batch; a replayed batch starts from the same older state again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import kmeans as KM
from wordloom.operators.points import parse_point_lines
from wordloom.runtime import latest_committed, write_version
from wordloom.streaming import sinks
from wordloom.streaming.jobs import run_stream, parquet_stream

POINT_LINE_SCHEMA = "file_name string, line_no long, value string"
STATE_SCHEMA = "cluster int, centre array<double>, weight double"


def _read_state(spark: SparkSession, root: str, number: int) -> list[tuple[list[float], float]]:
    prev = latest_committed(spark, root, below=number)
    if prev is None:
        return []
    # k rows: the model itself.
    rows = spark.read.parquet(prev).orderBy("cluster").collect()
    return [(list(r.centre), float(r.weight)) for r in rows]


def update_centres(
    points: DataFrame, state: list[tuple[list[float], float]], k: int, decay: float, seed: int = 42
) -> list[tuple[list[float], float]]:
    """New (centre, weight) pairs after absorbing one batch of points."""
    if not state:
        if points.limit(1).count() == 0:
            return []
        fitted = KM.fit_points(points, k, seed=seed)
        sizes = {r.cluster: r.n for r in KM.assign(points, fitted.centres).groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
        return [(c, float(sizes.get(i, 0))) for i, c in enumerate(fitted.centres)]
    centres = [c for c, _ in state]
    dims = len(centres[0])
    sums = (
        KM.assign(points, centres)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("m"), *[F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(dims)])
        .collect()
    )
    batch = {r.cluster: (r.m, [r[f"s{i}"] for i in range(dims)]) for r in sums}
    out = []
    for i, (c, w) in enumerate(state):
        m, s = batch.get(i, (0, [0.0] * dims))
        new_w = decay * w + m
        if new_w == 0:
            out.append((c, 0.0))
            continue
        out.append(([(decay * w * c[j] + s[j]) / new_w for j in range(dims)], new_w))
    return out


def stream_kmeans_points(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    state_root: str,
    k: int = 6,
    decay: float = 0.9,
    dims: int = 5,
    files_per_trigger: int = 100,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Run streaming k-means over point-line files arriving in ``source``."""
    lines = parquet_stream(spark, source, POINT_LINE_SCHEMA, files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = sinks.batch_tag(checkpoint, batch_id)
        number = sinks.version_number(spark, state_root, tag)
        points = parse_point_lines(batch, dims).where(F.col("reason").isNull()).select("features")
        state = _read_state(spark, state_root, number)
        new_state = update_centres(points, state, k, decay)
        if not new_state:
            return
        rows = [(i, c, w) for i, (c, w) in enumerate(new_state)]
        write_version(spark.createDataFrame(rows, STATE_SCHEMA), state_root, number=number, tag=tag)

    return run_stream(lines, sink, checkpoint, available_now, interval)


def read_centres(spark: SparkSession, state_root: str) -> DataFrame:
    return sinks.read_totals(spark, state_root, STATE_SCHEMA)
