"""Frequent words, distinct-word estimates and exact duplicate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import decode_utf8, split_lines, split_on_space
from wordloom.operators.sketches import frequent_items
from wordloom.operators.words import file_words, text_words
from wordloom.runtime import ensure_checkpoint_dir, spread
from wordloom.sources.files import read_table
from wordloom.sources.releases import documents


def heavy_hitter_words(
    spark: SparkSession, tables_dir: str, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """word, estimated_count for lower-cased post words of share >= 0.5%.

    One pass with bounded memory per task; estimates are at most 0.05% of all
    words above the truth, and nothing under 0.45% is reported.
    """
    posts = read_table(spark, tables_dir, "sentiment_posts")
    words = text_words(posts, "text", lower=True).where(F.col("word") != "")
    return frequent_items(words, "word", min_share, max_error)


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """path, distinct_words per file, plus a row with path null for the folder.

    A file is one row, so its distinct words are counted exactly inside the
    row (no shuffle, no per-file sketch).  The folder-wide figure is a
    HyperLogLog++ estimate (relative standard deviation ``rsd``), whose
    buffers have a fixed size per task whatever the number of words.
    """
    files = spread(read_table(spark, tables_dir, "release_files"), "path")
    words = F.flatten(F.transform(split_lines(decode_utf8("content")), lambda ln: split_on_space(ln)))
    per_file = files.select("path", F.size(F.array_distinct(words)).cast("long").alias("distinct_words"))
    total = file_words(files).agg(
        F.lit(None).cast("string").alias("path"),
        F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"),
    )
    return per_file.unionByName(total)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """path, group_path, group_size for files sharing their trimmed text.

    Files are grouped by a SHA-256 digest and length of the text, so only
    fixed-size keys shuffle.  The keyed table (path, digest, length) is
    checkpointed, so the file contents are read and hashed once although
    both sides of the join use it.  The per-group aggregate is partial (one
    very large group of copies is reduced inside each task), and the join
    back to the files has one row per group on its small side.  That side is
    checkpointed too: Spark splits a large group in the join over several tasks
    only if no aggregation is part of the join's own stage.
    """
    docs = documents(spread(read_table(spark, tables_dir, "release_files"), "path"))
    ensure_checkpoint_dir(spark)
    keyed = (
        docs.where(F.col("filetext") != "")
        .select("path", F.sha2("filetext", 256).alias("_h"), F.length("filetext").alias("_n"))
        .checkpoint(eager=True)
    )
    groups = (
        keyed.groupBy("_h", "_n")
        .agg(F.min("path").alias("group_path"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
        .checkpoint(eager=True)
    )
    return keyed.join(groups, ["_h", "_n"]).select("path", "group_path", "group_size")
