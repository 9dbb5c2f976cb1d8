"""File-level jobs over the press-release folder.

Each file is one row, so per-file answers (trim, base name, statistics,
name fields) are computed inside the row with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.names import release_name_fields
from wordloom.functions.text import (
    base_name,
    count_words_in_lines,
    decode_utf8,
    has_invalid_utf8,
    split_lines,
    trim_control,
)
from wordloom.runtime import scratch_path, spread
from wordloom.sources.files import read_table
from wordloom.sources.releases import lines as release_lines
from wordloom.sources.releases import write_documents


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's decoded text trimmed of U+0000..U+0020 at both ends."""
    files = read_table(spark, tables_dir, "release_files")
    return files.select("path", trim_control(decode_utf8("content")).alias("trimmed"))


def file_basename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's base name, as stored (never percent-encoded)."""
    files = read_table(spark, tables_dir, "release_files")
    return files.select("path", base_name("path").alias("filename"))


def read_release_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of every file: path, line_no, value."""
    return release_lines(read_table(spark, tables_dir, "release_files"))


def ingest_release_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the documents table (path, filename, filetext, ...) and read it back.

    Rerunning with the same ``out_path`` replaces the table.
    """
    files = read_table(spark, tables_dir, "release_files")
    return write_documents(files, out_path or scratch_path(spark, "documents"))


def profile_files(files: DataFrame) -> DataFrame:
    """Bytes, lines, words, non-ASCII / invalid bytes and blankness per file."""
    raw = F.col("content").cast("string")
    text = decode_utf8("content")
    valid = F.is_valid_utf8(raw)
    return (
        spread(files, "path")
        .select("path", "content", split_lines(text).alias("lines"), text.alias("text"))
        .select(
            "path",
            F.octet_length("content").cast("long").alias("n_bytes"),
            F.size("lines").cast("long").alias("n_lines"),
            count_words_in_lines("lines").alias("n_words"),
            (~valid | (F.octet_length(raw) != F.char_length(F.when(valid, raw)))).alias("has_non_ascii"),
            has_invalid_utf8("content").alias("has_invalid_utf8"),
            (trim_control("text") == "").alias("is_blank"),
            (F.instr("text", "\r\n") > 0).alias("has_crlf"),
        )
    )


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every release file."""
    return profile_files(read_table(spark, tables_dir, "release_files"))


def release_name_fields_of(files: DataFrame) -> DataFrame:
    """path, release_date, hour, sender, number, topic per file."""
    return files.select("path", release_name_fields("path").alias("f")).select("path", "f.*")


def release_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, hour, sender, number and topic parsed from each release file name."""
    return release_name_fields_of(read_table(spark, tables_dir, "release_files"))


# DuckDB statement of file_basename.
FILE_BASENAME_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS filename FROM release_files
"""

# DuckDB statement of release_fields.
RELEASE_NAME_FIELDS_SQL = r"""
WITH n AS (
  SELECT path,
         regexp_extract(path, '[^/]*$') AS name,
         '^(\d{2})(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)(\d{4})(\d{2})([A-Z][A-Za-z]*)(\d+)([A-Z][A-Za-z]*)\.txt$' AS pat
  FROM release_files),
p AS (
  SELECT path, regexp_matches(name, pat) AS m,
         CAST(try_strptime(regexp_extract(name, pat, 1) || regexp_extract(name, pat, 2)
                           || regexp_extract(name, pat, 3), '%d%b%Y') AS DATE) AS d,
         regexp_extract(name, pat, 4) AS h, regexp_extract(name, pat, 5) AS s,
         regexp_extract(name, pat, 6) AS num, regexp_extract(name, pat, 7) AS t
  FROM n)
SELECT path,
       CASE WHEN m AND d IS NOT NULL THEN d END AS release_date,
       CASE WHEN m AND d IS NOT NULL THEN CAST(h AS INTEGER) END AS hour,
       CASE WHEN m AND d IS NOT NULL THEN s END AS sender,
       CASE WHEN m AND d IS NOT NULL THEN TRY_CAST(num AS BIGINT) END AS number,
       CASE WHEN m AND d IS NOT NULL THEN t END AS topic
FROM p
"""
