"""Each week's most used hashtags, kept up to date from a stream of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import lowercase
from wordloom.runtime import write_version
from wordloom.streaming import sinks
from wordloom.streaming.jobs import POST_SCHEMA, dedupe_stream, parquet_stream, run_stream, utc_day

HASHTAG = r"(?<![^ \t\r\n])#([\p{L}\p{Nd}_]+)"
"""A '#' at the start or after white space, and the letters, digits and underscores after it."""


def hashtags(text: Column | str) -> Column:
    """The distinct lower-cased hashtags of a text, without '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HASHTAG), 1), lowercase))


def week_start(ts: str) -> Column:
    """The Monday that starts a timestamp's week in UTC."""
    return F.date_sub(F.next_day(utc_day(ts), "Mon"), 7)


def top_tags(counts: DataFrame, k: int = 10) -> DataFrame:
    """week_start, rank, tag, posts of each week's ``k`` tags with most posts, equal ones by name."""
    order = Window.partitionBy("week_start").orderBy(F.desc("posts"), "tag")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("week_start", "rank", "tag", "posts")


def stream_top_hashtags(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_root: str,
    k: int = 10,
    files_per_trigger: int = 100,
    lateness: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Keep the table of weekly top tags below ``table_root`` up to date.

    Every post counts once in its own week, however late or often it comes.  Each batch
    adds its tags to the stored counts and writes the top tags anew, so that a tag
    may rise into an old week's list.  ``lateness`` bounds the remembered post ids, as
    for the daily label counts.
    """
    posts = dedupe_stream(parquet_stream(spark, source, POST_SCHEMA, files_per_trigger), "post_id", "posted_at", lateness)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tags = batch.select(week_start("posted_at").alias("week_start"), F.explode(hashtags("text")).alias("tag"))
        counts = tags.groupBy("week_start", "tag").agg(F.count(F.lit(1)).alias("posts"))
        sinks.add_into(counts, f"{table_root}/counts", batch_id, ["week_start", "tag"], ["posts"], checkpoint)
        totals = sinks.read_totals(spark, f"{table_root}/counts", "week_start date, tag string, posts long")
        write_version(top_tags(totals, k), f"{table_root}/top")

    return run_stream(posts, sink, checkpoint, available_now, interval)


def read_top_hashtags(spark: SparkSession, table_root: str) -> DataFrame:
    return sinks.read_totals(spark, f"{table_root}/top", "week_start date, rank int, tag string, posts long")
