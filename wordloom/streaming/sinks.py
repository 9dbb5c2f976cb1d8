"""Where streams keep their results.

Rows that a stream appends go through Spark's own Parquet file sink, which lists each
micro-batch's files in its log once, however often the batch is run.  Every query has a
folder of its own below the table's, since the sink's log belongs to one query.

Running totals are written by ``foreachBatch``.  Structured Streaming replays a
micro-batch after a failure with the same batch id, so each batch writes a committed
version folder (see ``runtime.write_version``) whose tag names the query, by its
checkpoint folder, and the batch.  A replay starts again from the totals before its
batch.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.runtime import committed_versions, folders, latest_committed, write_version

TAG_LENGTH = 16


def batch_tag(query: str, batch_id: int) -> str:
    """Hexadecimal name of one batch of the query with the checkpoint ``query``."""
    return hashlib.sha256(f"{query}\n{batch_id}".encode()).hexdigest()[:TAG_LENGTH]


def _tag_of(path: str) -> str:
    return path.rsplit("-", 1)[-1][:TAG_LENGTH]


def version_number(spark: SparkSession, root: str, tag: str) -> int:
    """Number for a batch's version: as before if it is a replay, else a new last one."""
    versions = committed_versions(spark, root)
    own = [n for n, path in versions if _tag_of(path) == tag]
    return own[0] if own else versions[-1][0] + 1 if versions else 0


def query_folder(root: str, query: str) -> str:
    """Folder below ``root`` for the rows of the query with the checkpoint ``query``."""
    return f"{root.rstrip('/')}/rows-{hashlib.sha256(query.encode()).hexdigest()[:TAG_LENGTH]}"


def read_appended(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows that streams have appended to the table at ``root``."""
    rows = spark.createDataFrame([], schema)
    for folder in folders(spark, root, "rows-"):
        rows = rows.unionByName(spark.read.schema(schema).parquet(folder))
    return rows


def add_into(counts: DataFrame, root: str, batch_id: int, keys: list[str], values: list[str], query: str = "") -> None:
    """Add this batch's counts to the stored totals.

    The new version is the newest version before this batch plus the batch,
    summed per key, so a replayed batch gives the same totals again.
    """
    spark, tag = counts.sparkSession, batch_tag(query, batch_id)
    number = version_number(spark, root, tag)
    prev = latest_committed(spark, root, below=number)
    merged = counts if prev is None else spark.read.parquet(prev).unionByName(counts)
    totals = merged.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])
    write_version(totals, root, number=number, tag=tag)


def read_totals(spark: SparkSession, root: str, schema: str) -> DataFrame:
    path = latest_committed(spark, root)
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)
