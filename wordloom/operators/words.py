"""Word counting over lines and files.

Words are single-space words (``functions.split_on_space``).  Counting is a
``groupBy(word).count()``: Spark aggregates partially on the map side, so a
very common word is combined inside each task before the shuffle and never
piles up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import (
    count_empty_words_in_lines,
    count_words_in_lines,
    decode_utf8,
    lowercase,
    split_lines,
    split_on_space,
)
from wordloom.runtime import spread


def lines_to_words(df: DataFrame, lines: Column, keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per single-space word of an array-of-lines expression.

    Lines become rows first and each line is split as a plain column, so both
    steps are generators inside generated code (no per-line lambda).  With
    ``outer`` a row with no lines or no words still yields one null word.
    """
    keep = keep or []
    gen = F.explode_outer if outer else F.explode
    return df.select(*keep, gen(lines).alias("_line")).select(
        *keep, gen(split_on_space("_line")).alias("word")
    )


def file_words(files: DataFrame, lower: bool = False, keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """All single-space words of every line of every file, one per row."""
    text = decode_utf8("content")
    if lower:
        text = lowercase(text)
    return lines_to_words(spread(files, "path"), split_lines(text), keep, outer)


def text_words(df: DataFrame, text_col: str, lower: bool = False) -> DataFrame:
    """Single-space words of every line of a text column; null texts skipped."""
    t = F.col(text_col)
    if lower:
        t = lowercase(t)
    rows = spread(df.where(F.col(text_col).isNotNull()))
    return lines_to_words(rows, F.split(t, r"\r\n|\r|\n", -1))


def line_words(lines_df: DataFrame, value_col: str = "value", lower: bool = False) -> DataFrame:
    """Single-space words of a table of lines."""
    v = F.col(value_col)
    if lower:
        v = lowercase(v)
    return lines_df.select(F.explode(split_on_space(v)).alias("word"))


def count_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, count`` for a table of words."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def rarest_first(counts: DataFrame) -> DataFrame:
    """Counts ordered by count ascending, ties by word (a total order)."""
    return counts.orderBy(F.col("count").asc(), F.col("word").asc())


def count_desc_word_asc() -> list[Column]:
    return [F.col("count").desc(), F.col("word").asc()]


def count_asc_word_asc() -> list[Column]:
    return [F.col("count").asc(), F.col("word").asc()]


def positioned_words(lines_df: DataFrame) -> DataFrame:
    """One row per word of each line: path, line_no, position (from 0), word."""
    return lines_df.select(
        "path", "line_no", F.posexplode(split_on_space("value")).alias("position", "word")
    ).select("path", "line_no", F.col("position").cast("int"), "word")


def per_file_word_totals(files: DataFrame) -> DataFrame:
    """Per file: lines, words and empty words, summed inside each row.

    The lines of a file live in one row, so the per-line counts are added with
    an array ``aggregate`` and no shuffle is needed.
    """
    lines = split_lines(decode_utf8("content"))
    return (
        spread(files, "path")
        .select("path", lines.alias("lines"))
        .select(
            "path",
            F.size("lines").cast("long").alias("lines"),
            count_words_in_lines("lines").alias("words"),
            count_empty_words_in_lines("lines").alias("empty_words"),
        )
    )
