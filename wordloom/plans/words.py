"""Word-count jobs over the press-release folder and other text tables.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.names import release_name_fields
from wordloom.functions.text import lowercase, split_on_space
from wordloom.operators import words as W
from wordloom.operators.ranking import global_rank, top_k
from wordloom.sources.files import read_lines, read_table, sample_files
from wordloom.sources.releases import lines as file_lines_rows


def count_folder_words(spark: SparkSession, folder: str | None = None, lower: bool = False) -> DataFrame:
    """Word count of every line of every file below ``folder``, rarest first.

    With no folder, counts the built-in sample sentences.  ``lower`` folds
    each line to lower case first.
    """
    if folder is None:
        return _count_files(sample_files(spark), lower)
    return W.rarest_first(W.count_words(W.line_words(read_lines(spark, folder), lower=lower)))


def _count_files(files: DataFrame, lower: bool) -> DataFrame:
    return W.rarest_first(W.count_words(W.file_words(files, lower=lower)))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive single-space word counts of the releases, rarest first."""
    files = read_table(spark, tables_dir, "release_files")
    return _count_files(files, lower=False).select("word", "count")


def word_count_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after lower-casing each line: count, word; rarest first."""
    files = read_table(spark, tables_dir, "release_files")
    return _count_files(files, lower=True).select("count", "word")


def sorted_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with a unique rank in (count asc, word asc) order."""
    files = read_table(spark, tables_dir, "release_files")
    counts = W.count_words(W.file_words(files))
    return global_rank(counts, W.count_asc_word_asc()).select("rank", "word", "count")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased non-empty words of the releases."""
    files = read_table(spark, tables_dir, "release_files")
    counts = W.count_words(W.file_words(files, lower=True).where(F.col("word") != ""))
    return top_k(counts, k, W.count_desc_word_asc()).select("rank", "word", "count")


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of every release line: path, line_no, position, word."""
    files = read_table(spark, tables_dir, "release_files")
    return W.positioned_words(file_lines_rows(files))


def words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release file: lines, words and empty words."""
    files = read_table(spark, tables_dir, "release_files")
    return W.per_file_word_totals(files)


def word_count_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased non-empty word counts per topic parsed from the file name.

    The topic is an expression on each file's path, so words and topic come
    from the same row and only the (topic, word) aggregation shuffles.
    """
    files = read_table(spark, tables_dir, "release_files")
    with_topic = files.withColumn("topic", release_name_fields("path")["topic"])
    return (
        W.file_words(with_topic, lower=True, keep=["topic"])
        .where(F.col("word") != "")
        .groupBy("topic", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def abstract_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word counts over every line of the bibliography abstracts."""
    pubs = read_table(spark, tables_dir, "publications")
    return W.count_words(W.text_words(pubs, "Abstract"))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word counts over every line of the ``documents`` corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return W.rarest_first(W.count_words(W.text_words(docs, "text")))


def split_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line of each scoring request: request_id, line_no, words."""
    req = read_table(spark, tables_dir, "score_requests").where(F.col("text").isNotNull())
    return req.select(
        "request_id", F.posexplode(F.split("text", r"\r\n|\r|\n", -1)).alias("pos", "line")
    ).select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        split_on_space("line").alias("words"),
    )


def lowercase_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled post with its text lower-cased, locale-independently."""
    posts = read_table(spark, tables_dir, "sentiment_posts")
    return posts.select("post_id", lowercase("text").alias("lowered"))


# DuckDB statement of split_request_lines: one row per line of each request.
REQUEST_LINE_WORDS_SQL = r"""
WITH l AS (
  SELECT request_id,
         unnest(generate_series(1, len(parts))) AS line_no,
         unnest(parts) AS line
  FROM (SELECT request_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
        FROM score_requests WHERE text IS NOT NULL))
SELECT request_id, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS words
FROM l
"""

# DuckDB statement of abstract_word_count.
ABSTRACT_WORD_COUNT_SQL = r"""
WITH l AS (
  SELECT unnest(regexp_split_to_array("Abstract", '\r\n|\r|\n')) AS line
  FROM publications WHERE "Abstract" IS NOT NULL),
w AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM l)
SELECT word, count(*) AS "count" FROM w GROUP BY word
"""

# DuckDB statement of document_word_count.
DOCUMENT_WORD_COUNT_SQL = r"""
WITH l AS (
  SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line
  FROM documents WHERE text IS NOT NULL),
w AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM l)
SELECT word, count(*) AS "count" FROM w GROUP BY word
"""

# DuckDB statement of lowercase_posts.
LOWERCASE_POSTS_SQL = """
SELECT post_id, lower(text) AS lowered FROM sentiment_posts
"""
