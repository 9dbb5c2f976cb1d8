"""Streaming jobs over stored tables.

Each query reads its table as a stream of files, which are taken as they are added
to the table, and returns what its job has stored once all of them are read.  The job
is started twice from one checkpoint: the second start takes up only what arrived
during the first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordloom.plans.classify import train_and_save, training_posts
from wordloom.runtime import scratch_path
from wordloom.sources import read_table
from wordloom.streaming import hashtags, jobs

RELEASE_SCHEMA = "path string, modified_at timestamp, length long, content binary"


def table_files(tables_dir: str, name: str) -> str:
    """Path pattern of a table alone; streams read one file or a folder of them by a pattern."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _run(spark: SparkSession, label: str, job: Callable[[str, str], object]) -> str:
    """Run ``job(checkpoint, table)`` and start it again; returns the table's folder."""
    base = scratch_path(spark, label)
    for _ in range(2):
        job(f"{base}/checkpoint", f"{base}/table")
    return f"{base}/table"


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts of the press releases."""
    source = table_files(tables_dir, "release_files")

    def job(checkpoint: str, table: str) -> None:
        jobs.count_streamed_words(jobs.parquet_stream(spark, source, RELEASE_SCHEMA), checkpoint, table)

    return jobs.read_word_counts(spark, _run(spark, "stream-word-count", job))


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every scoring request, by a classifier trained on the labelled posts."""
    models = scratch_path(spark, "sentiment-classifier")
    train_and_save(training_posts(read_table(spark, tables_dir, "sentiment_posts")), models)
    source = table_files(tables_dir, "score_requests")

    def job(checkpoint: str, table: str) -> None:
        jobs.stream_score_requests(spark, source, f"{models}/model", checkpoint, table, f"{table}-without-text")

    return jobs.read_scored_requests(spark, _run(spark, "stream-score-requests", job))


def stream_posts_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled post once, however often it was delivered."""
    source = table_files(tables_dir, "sentiment_posts")
    return jobs.read_posts_table(spark, _run(spark, "stream-posts", lambda *to: jobs.stream_posts_to_table(spark, source, *to)))


def stream_daily_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative posts per UTC day of writing."""
    source = table_files(tables_dir, "sentiment_posts")
    return jobs.read_daily_counts(spark, _run(spark, "stream-daily-labels", lambda *to: jobs.stream_daily_label_counts(spark, source, *to)))


def stream_hourly_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests per UTC hour of sending and channel."""
    source = table_files(tables_dir, "score_requests")
    return jobs.read_hourly_counts(spark, _run(spark, "stream-hourly-requests", lambda *to: jobs.stream_hourly_request_counts(spark, source, *to)))


def stream_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags in most posts of each week."""
    source = table_files(tables_dir, "sentiment_posts")
    return hashtags.read_top_hashtags(spark, _run(spark, "stream-hashtags", lambda *to: hashtags.stream_top_hashtags(spark, source, *to)))
