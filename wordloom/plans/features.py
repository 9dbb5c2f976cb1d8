"""Token, vocabulary, TF-IDF and hashed-count jobs.

Documents are either press-release files (one per path) or bibliography
records (one per row, repeats included).  The vocabulary is fitted only on
the documents it will describe; IDF is ``ln((N + 1) / (df + 1))`` with N all
documents, even those left without tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import tokenize
from wordloom.operators.features import (
    RankedVocabulary,
    english_stop_words,
    hashing_tf,
    ranked_vocabulary,
    remove_stop_words,
    term_statistics,
    vector_rows,
)
from wordloom.plans.records import clean_posts
from wordloom.runtime import ensure_checkpoint_dir, spread
from wordloom.sources.files import read_table
from wordloom.sources.releases import documents

JOURNAL_ARTICLE = "Journal Article"

# The bibliography filter, with the item type bound as a parameter.
JOURNAL_ARTICLES_QUERY = "SELECT * FROM publications WHERE ItemType = :item_type"


@dataclass
class TermFeatures:
    """A fitted vocabulary over a set of token lists.

    ``vocabulary`` has term_index, term, doc_freq, total_count and idf;
    ``model`` turns token lists into raw count vectors.
    """

    vocabulary: DataFrame
    model: CountVectorizerModel
    n_docs: int

    def counts(self, docs: DataFrame, keys: list[str]) -> DataFrame:
        """keys..., term_index, count for each vocabulary term a document holds."""
        vec = self.model.transform(docs)
        return vector_rows(vec, keys, self.model.getOutputCol(), "term_index", "count").select(
            *keys, "term_index", F.col("count").cast("long").alias("count")
        )

    def tfidf(self, docs: DataFrame, keys: list[str]) -> DataFrame:
        """keys..., term_index, weight = count * idf.

        The weights join as a broadcast: one row per vocabulary term, so its
        size is bounded by the vocabulary size, not by the data.
        """
        idf = F.broadcast(self.vocabulary.select("term_index", "idf"))
        return (
            self.counts(docs, keys)
            .join(idf, "term_index")
            .select(*keys, "term_index", (F.col("count") * F.col("idf")).alias("weight"))
        )


def fit_term_features(
    docs: DataFrame, tokens_col: str, vocab_size: int, min_df: float, n_docs: int | None = None
) -> TermFeatures:
    """Fit the ranked vocabulary and IDF weights over ``docs[tokens_col]``.

    ``n_docs`` (all documents, with or without tokens) is counted from
    ``docs`` unless the caller knows it more cheaply.
    """
    if n_docs is None:
        n_docs = docs.count()
    stats = term_statistics(docs, tokens_col)
    ensure_checkpoint_dir(docs.sparkSession)
    # At most vocab_size rows; checkpointed so later joins reuse it instead of
    # recounting the documents.
    vocabulary = (
        ranked_vocabulary(stats, vocab_size, min_df, n_docs)
        .withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0)))
        .checkpoint(eager=True)
    )
    # The vocabulary is bounded by vocab_size; it is the fitted model.
    rows = sorted(vocabulary.select("term_index", "term").collect(), key=lambda r: r.term_index)
    if not rows:
        raise ValueError(
            "no term reaches the minimum document frequency; lower minDF or supply more documents"
        )
    model = CountVectorizerModel.from_vocabulary(
        [r.term for r in rows], inputCol=tokens_col, outputCol="counts"
    )
    return TermFeatures(vocabulary, model, n_docs)


# ---------------------------------------------------------------- releases


def release_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release documents with their stop-word-filtered tokens in ``filtered``."""
    return filtered_documents(read_table(spark, tables_dir, "release_files"))


def filtered_documents(files: DataFrame) -> DataFrame:
    """Documents of ``files`` with their stop-word-filtered tokens in ``filtered``."""
    tokens = remove_stop_words(tokenize("filetext"), english_stop_words(), already_lower=True)
    return documents(spread(files, "path")).withColumn("filtered", tokens)


def release_term_features(spark: SparkSession, tables_dir: str, vocab_size: int = 10_000, min_df: float = 2) -> tuple[DataFrame, TermFeatures]:
    docs = release_documents(spark, tables_dir).select("path", "filtered")
    # One document per stored file: a row count read from Parquet metadata.
    n_docs = read_table(spark, tables_dir, "release_files").count()
    return docs, fit_term_features(docs, "filtered", vocab_size, min_df, n_docs)


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release clustering vocabulary (10,000 terms, minDF 2)."""
    docs = release_documents(spark, tables_dir).select("path", "filtered")
    table = RankedVocabulary(inputCol="filtered", vocabSize=10_000, minDF=2).vocabulary_table(docs)
    if table.isEmpty():
        raise ValueError("no term is in enough documents for a vocabulary")
    return table


def vocabulary_drift(spark: SparkSession, tables_dir: str, cutoff: str = "2025-01-01 00:00:00+00:00") -> DataFrame:
    """Terms that the release vocabulary lost, gained or kept at ``cutoff``, with their ranks.

    Files modified before the cut-off make the old vocabulary, all others the
    new one.  ``rank_change`` is positive for terms that have risen.
    """
    files = read_table(spark, tables_dir, "release_files")
    is_old = F.col("modified_at") < F.lit(cutoff).cast("timestamp")

    def ranks(side: DataFrame, name: str) -> DataFrame:
        terms = ranked_vocabulary(term_statistics(filtered_documents(side), "filtered"), 10_000, 2)
        return terms.select("term", (F.col("term_index") + 1).alias(name))

    both = ranks(files.where(is_old), "rank_before").join(ranks(files.where(~is_old), "rank_after"), "term", "full")
    change = F.when(F.col("rank_after").isNull(), "lost").when(F.col("rank_before").isNull(), "gained").otherwise("kept")
    return both.select("term", change.alias("change"), "rank_before", "rank_after", (F.col("rank_before") - F.col("rank_after")).alias("rank_change"))


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """path, term_index, count of vocabulary terms per release document."""
    docs, feats = release_term_features(spark, tables_dir)
    return feats.counts(docs, ["path"])


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term_index, term, idf of the release vocabulary."""
    _, feats = release_term_features(spark, tables_dir)
    return feats.vocabulary.select("term_index", "term", "idf")


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """path, term_index, weight: unnormalised TF-IDF of each release document."""
    docs, feats = release_term_features(spark, tables_dir)
    return feats.tfidf(docs, ["path"])


def preview_documents(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` documents with the smallest paths, with their filtered tokens."""
    files = read_table(spark, tables_dir, "release_files")
    head = files.orderBy("path").limit(n)
    stop = english_stop_words()
    return (
        documents(head)
        .select("path", "filename", remove_stop_words(tokenize("filetext"), stop, already_lower=True).alias("filtered"))
        .orderBy("path")
    )


# ------------------------------------------------------------ publications


def abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications with a non-null abstract, repeats included."""
    return read_table(spark, tables_dir, "publications").where(F.col("Abstract").isNotNull())


def tokenize_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ItemKey, DateModified, tokens of every abstract."""
    pubs = abstracts(spark, tables_dir)
    return pubs.select("ItemKey", "DateModified", tokenize("Abstract").alias("tokens"))


def remove_abstract_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ItemKey, DateModified, filtered: abstract tokens without stop words."""
    toks = tokenize_abstracts(spark, tables_dir)
    stop = english_stop_words()
    return toks.select(
        "ItemKey", "DateModified", remove_stop_words(F.col("tokens"), stop, already_lower=True).alias("filtered")
    )


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, doc_freq, total_count over the filtered abstract tokens."""
    filtered = remove_abstract_stop_words(spark, tables_dir)
    return term_statistics(filtered, "filtered")


def select_journal_articles(pubs: DataFrame, item_type: str = JOURNAL_ARTICLE) -> DataFrame:
    """Register ``pubs`` as the view ``publications`` and select one item type.

    The comparison is exact: other spellings, trailing spaces and nulls fail it.
    """
    pubs.createOrReplaceTempView("publications")
    return pubs.sparkSession.sql(JOURNAL_ARTICLES_QUERY, args={"item_type": item_type})


def journal_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every publications row whose ItemType is exactly 'Journal Article'."""
    return select_journal_articles(read_table(spark, tables_dir, "publications"))


def journal_documents(pubs: DataFrame) -> DataFrame:
    """Journal articles with an abstract, and their filtered tokens."""
    stop = english_stop_words()
    return (
        select_journal_articles(pubs)
        .where(F.col("Abstract").isNotNull())
        .withColumn("filtered", remove_stop_words(tokenize("Abstract"), stop, already_lower=True))
    )


def journal_term_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, TermFeatures]:
    docs = journal_documents(read_table(spark, tables_dir, "publications"))
    return docs, fit_term_features(docs.select("filtered"), "filtered", 20_000, 10)


def journal_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The journal-article vocabulary (20,000 terms, minDF 10) with idf."""
    _, feats = journal_term_features(spark, tables_dir)
    return feats.vocabulary


def journal_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ItemKey, DateModified, term_index, weight for every kept journal row."""
    docs, feats = journal_term_features(spark, tables_dir)
    return feats.tfidf(docs.select("ItemKey", "DateModified", "filtered"), ["ItemKey", "DateModified"])


def item_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct items per exported ItemType (null is its own group)."""
    pubs = read_table(spark, tables_dir, "publications")
    return pubs.groupBy("ItemType").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ItemKey").alias("items")
    )


# --------------------------------------------------------------- messages


def post_hashed_counts(spark: SparkSession, tables_dir: str, buckets: int = 1000) -> DataFrame:
    """post_id, bucket, count of hashed tokens for every post with text."""
    posts = read_table(spark, tables_dir, "sentiment_posts").where(F.col("text").isNotNull())
    toks = posts.select("post_id", tokenize("text").alias("words"))
    vec = hashing_tf("words", "features", buckets).transform(toks)
    return vector_rows(vec, ["post_id"], "features", "bucket", "count")


def sentiment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, the positive and negative posts that hold it, and its chi-square with the label.

    Posts are the usable training rows, each counted once.
    """
    posts = clean_posts(read_table(spark, tables_dir, "sentiment_posts")).clean
    positive, negative = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    total = posts.agg(positive.alias("positive"), negative.alias("negative")).first()
    words = posts.select("label", F.explode(F.array_distinct(tokenize("text"))).alias("word"))
    counts = words.groupBy("word").agg(positive.alias("positive_posts"), negative.alias("negative_posts"))
    a, b = F.col("positive_posts").cast("double"), F.col("negative_posts").cast("double")
    c, d = total.positive - a, total.negative - b
    chi_square = F.try_divide((a + b + c + d) * F.pow(a * d - b * c, F.lit(2.0)), (a + b) * (c + d) * (a + c) * (b + d))
    return counts.withColumn("chi_square", chi_square)


# DuckDB statement of journal_articles.
JOURNAL_ARTICLES_SQL = """
SELECT * FROM publications WHERE ItemType = 'Journal Article'
"""

# DuckDB statement of item_type_counts.
ITEM_TYPE_COUNTS_SQL = """
SELECT ItemType, count(*) AS "rows", count(DISTINCT ItemKey) AS items
FROM publications GROUP BY ItemType
"""

# DuckDB statement of tokenize_abstracts.
TOKENIZE_ABSTRACTS_SQL = r"""
WITH t AS (
  SELECT ItemKey, DateModified, lower("Abstract") AS s FROM publications WHERE "Abstract" IS NOT NULL)
SELECT ItemKey, DateModified,
       CASE WHEN s = '' THEN ['']
            WHEN regexp_replace(s, '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(s, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END AS tokens
FROM t
"""
