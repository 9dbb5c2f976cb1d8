"""Readers for the raw inputs: tables, file folders, CSV exports, records.

A folder of files is read with Spark's ``binaryFile`` source, which yields
one row per file with its URI, modification time, length and raw bytes.  That
is the ``release_files`` shape every document job starts from; decoding,
trimming and line splitting happen later as column expressions, so the same
jobs run over a folder or over a table already holding those columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.runtime import empty_files

# Sample lines used by the word count when no input path is given.
SAMPLE_SENTENCES = [
    "The ferry leaves the harbour at dawn",
    "Rain fell on the hills all night",
    "Bakers start work long before the town wakes",
    "The lighthouse keeper writes the weather in a blue book",
    "Two boats came back with empty nets",
    "In spring the river carries ice past the mill",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table named ``name`` inside ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as ``path, modified_at, length, content``.

    Spark's reader has no rows for zero-byte files, so these are listed and added.
    """
    empty = spark.createDataFrame(empty_files(spark, folder), "path string, ms long").select(
        "path", F.timestamp_millis("ms").alias("modified_at"), F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content")
    )
    full = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length"),
            F.col("content"),
        )
    )
    return full.union(empty)


def sample_files(spark: SparkSession, lines: Sequence[str] = SAMPLE_SENTENCES) -> DataFrame:
    """The sample sentences as one in-memory file of the folder shape."""
    body = "\n".join(lines).encode("utf-8")
    return spark.createDataFrame(
        [("sample:/sentences.txt", None, len(body), bytearray(body))],
        "path string, modified_at timestamp, length long, content binary",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, or of all files below a folder, in the ``value`` column.

    Large files are read in several tasks.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select(F.make_valid_utf8("value").alias("value"))


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """A CSV export with a header row and inferred column types.

    Extra options pass straight to Spark's CSV reader, e.g. ``multiLine=True,
    escape='"'`` for fields holding line breaks or doubled quotes.
    """
    opts = {"header": True, "inferSchema": True}
    opts.update(options)
    return spark.read.options(**opts).csv(path)


def from_records(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Small in-memory records (for example messages to score) as a table."""
    return spark.createDataFrame(list(rows), schema)
