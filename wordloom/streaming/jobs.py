"""Structured Streaming jobs: running counts, scoring, exactly-once tables.

Each job reads its source as a stream of files, keeps progress in a
checkpoint folder, and stores every batch once: appended rows with Spark's file
sink, running totals with ``foreachBatch`` (see ``sinks``).  Run it with ``available_now=True`` to process whatever has
arrived and stop; starting it again with the same checkpoint resumes after
the last committed batch, so files and rows are neither lost nor counted
twice.

Redeliveries are dropped with Spark's streaming deduplication, which by
default remembers every key it has seen, so no first delivery is ever lost
whatever the arrival order (use the RocksDB state store for large key sets).
Passing an event-time column and a lateness bounds that state with a
watermark, at the price of dropping rows that arrive later than the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import decode_utf8, split_lines
from wordloom.operators.words import lines_to_words
from wordloom.operators import classifier as CL
from wordloom.streaming import sinks

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
POST_SCHEMA = (
    "post_id long, posted_at timestamp, ingested_at timestamp, user_handle string, "
    "source string, label int, text string"
)
REQUEST_SCHEMA = "request_id long, sent_at timestamp, channel string, text string"

MAX_FILE_AGE = "36500d"
"""File sources drop files modified longer than this before the newest one."""

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def _start(writer, checkpoint: str, available_now: bool, interval: str):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_stream(stream: DataFrame, sink, checkpoint: str, available_now: bool, interval: str):
    """Start a query that hands each micro-batch to ``sink``."""
    return _start(stream.writeStream.foreachBatch(sink), checkpoint, available_now, interval)


def append_stream(stream: DataFrame, table_root: str, checkpoint: str, available_now: bool, interval: str):
    """Start a query that appends its rows to the table at ``table_root``."""
    writer = stream.writeStream.format("parquet").option("path", sinks.query_folder(table_root, checkpoint))
    return _start(writer, checkpoint, available_now, interval)


def dedupe_stream(df: DataFrame, key: str, event_time: str | None = None, lateness: str | None = None) -> DataFrame:
    """Drop redelivered rows of a stream, keeping the first row per ``key``."""
    if event_time and lateness:
        return df.withWatermark(event_time, lateness).dropDuplicatesWithinWatermark([key])
    return df.dropDuplicates([key])


def parquet_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int = 100) -> DataFrame:
    """The Parquet files at ``source`` (a folder or a path pattern) as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


# ---------------------------------------------------------------- words


def stream_word_counts(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    table_root: str,
    files_per_trigger: int = 100,
    max_file_age: str = MAX_FILE_AGE,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Keep case-sensitive word counts of the files arriving in ``folder``.

    Files are taken oldest modification first.  ``max_file_age`` is how far back in
    modification time a newly arriving file is still accepted (the source remembers
    files seen in that span).
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", max_file_age)
        .load(folder)
    )
    return count_streamed_words(files, checkpoint, table_root, available_now, interval)


def count_streamed_words(
    files: DataFrame, checkpoint: str, table_root: str, available_now: bool = True, interval: str = "1 minute"
):
    """Keep case-sensitive word counts of a stream of files with their bytes in ``content``.

    Each micro-batch is counted by itself and added to the stored totals.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        words = lines_to_words(batch, split_lines(decode_utf8("content")))
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        sinks.add_into(counts, table_root, batch_id, ["word"], ["count"], checkpoint)

    return run_stream(files, sink, checkpoint, available_now, interval)


def read_word_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """word, count over all files counted so far."""
    return sinks.read_totals(spark, table_root, "word string, count long")


# --------------------------------------------------------------- scoring


def stream_score_requests(
    spark: SparkSession,
    source: str,
    model_path: str,
    checkpoint: str,
    out_root: str,
    quarantine_root: str,
    files_per_trigger: int = 100,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Score each distinct request once with a saved fitted workflow.

    The model is loaded once and is part of the stream's plan.  Requests without text
    go to the quarantine by a query of their own, which reads no texts.  Redelivered
    request ids are dropped by streaming deduplication on ``request_id``.  Returns both
    queries.
    """
    model = CL.load_classifier(model_path)
    requests = parquet_stream(spark, source, REQUEST_SCHEMA, files_per_trigger)
    with_text = dedupe_stream(requests.where(F.col("text").isNotNull()), "request_id")
    without = dedupe_stream(requests.where(F.col("text").isNull()).select("request_id", "sent_at", "channel"), "request_id")
    scored = CL.score(model, with_text, ["request_id", "sent_at"])
    return (
        append_stream(scored, out_root, f"{checkpoint}/scored", available_now, interval),
        append_stream(without, quarantine_root, f"{checkpoint}/without-text", available_now, interval),
    )


def read_scored_requests(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_appended(
        spark, out_root, "request_id long, sent_at timestamp, probability double, prediction double"
    )


# ----------------------------------------------------------------- posts


def stream_posts_to_table(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_root: str,
    files_per_trigger: int = 100,
    late_delivery: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Append each labelled post to a stored table once, rows unchanged.

    A redelivery carries its original ``ingested_at``; when the source is
    known to arrive in ingestion order, ``late_delivery`` (for example
    ``"1 day"``) bounds the deduplication state by a watermark on it.
    """
    posts = dedupe_stream(
        parquet_stream(spark, source, POST_SCHEMA, files_per_trigger),
        "post_id", "ingested_at", late_delivery,
    )
    return append_stream(posts, table_root, checkpoint, available_now, interval)


def read_posts_table(spark: SparkSession, table_root: str) -> DataFrame:
    return sinks.read_appended(spark, table_root, POST_SCHEMA)


def stream_daily_label_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_root: str,
    files_per_trigger: int = 100,
    lateness: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Per UTC day of ``posted_at``: positives, negatives and total.

    Each distinct post adds to its own day in the stored per-day table, so a
    late row updates its day whenever it arrives.  With ``lateness`` (for
    example ``"21 days"``) the deduplication state is bounded by a watermark
    on ``posted_at`` and rows later than that are dropped.
    """
    posts = dedupe_stream(
        parquet_stream(spark, source, POST_SCHEMA, files_per_trigger),
        "post_id", "posted_at", lateness,
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.where(F.col("label").isNotNull())
            .groupBy(utc_day("posted_at").alias("day"))
            .agg(
                F.count_if(F.col("label") == 1).alias("positives"),
                F.count_if(F.col("label") == 0).alias("negatives"),
                F.count(F.lit(1)).alias("total"),
            )
        )
        sinks.add_into(counts, table_root, batch_id, ["day"], ["positives", "negatives", "total"], checkpoint)

    return run_stream(posts, sink, checkpoint, available_now, interval)


def read_daily_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return sinks.read_totals(spark, table_root, "day date, positives long, negatives long, total long")


def stream_hourly_request_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_root: str,
    files_per_trigger: int = 100,
    lateness: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Requests per UTC hour of ``sent_at`` and channel, redeliveries once.

    With ``lateness`` (for example ``"4 days"``) the deduplication state is
    bounded by a watermark on ``sent_at``; rows later than that are dropped.
    """
    requests = dedupe_stream(
        parquet_stream(spark, source, REQUEST_SCHEMA, files_per_trigger),
        "request_id", "sent_at", lateness,
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_hour_start("sent_at").alias("hour_start"), "channel").agg(
            F.count(F.lit(1)).alias("requests")
        )
        sinks.add_into(counts, table_root, batch_id, ["hour_start", "channel"], ["requests"], checkpoint)

    return run_stream(requests, sink, checkpoint, available_now, interval)


def read_hourly_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return sinks.read_totals(spark, table_root, "hour_start timestamp, channel string, requests long")
