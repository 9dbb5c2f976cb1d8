"""Documents and lines from a folder of files (the ``release_files`` shape).

Input columns: ``path`` (unique per file), ``content`` (raw bytes) and
optionally ``length`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import (
    base_name,
    decode_utf8,
    has_invalid_utf8,
    split_lines,
    trim_control,
)
from wordloom.runtime import spread, write_version


def with_text(files: DataFrame) -> DataFrame:
    """Adds ``text``: the content decoded as UTF-8 with bad bytes repaired."""
    return files.withColumn("text", decode_utf8("content"))


def documents(files: DataFrame) -> DataFrame:
    """One document per file: path, filename, filetext, n_bytes, had_invalid_utf8.

    ``filetext`` is the decoded content trimmed of U+0000..U+0020 at both ends.
    Zero-byte and whitespace-only files stay, with empty ``filetext``; files
    with identical content stay separate rows.
    """
    return files.select(
        "path",
        base_name("path").alias("filename"),
        trim_control(decode_utf8("content")).alias("filetext"),
        F.octet_length("content").cast("long").alias("n_bytes"),
        has_invalid_utf8("content").alias("had_invalid_utf8"),
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Per file, its array of lines in ``lines`` (with ``path``)."""
    return spread(files, "path").select("path", split_lines(decode_utf8("content")).alias("lines"))


def lines(files: DataFrame) -> DataFrame:
    """One row per line: path, line_no (1-based), value."""
    return file_lines(files).select(
        "path", F.posexplode("lines").alias("pos", "value")
    ).select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "value")


def write_documents(files: DataFrame, table_root: str) -> DataFrame:
    """Write the documents table as the new version of ``table_root``.

    Readers of the table see only the newest committed version, so a rerun
    replaces the table rather than appending to it.
    """
    path = write_version(documents(files), table_root)
    return files.sparkSession.read.parquet(path)
