"""Finding and summarising press releases, and the phrases of the bibliography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import tokenize
from wordloom.operators.features import english_stop_words, remove_stop_words
from wordloom.operators.phrases import phrases
from wordloom.operators.records import latest_versions
from wordloom.operators.search import search
from wordloom.plans.features import release_documents, tfidf_features
from wordloom.operators.similar import most_similar
from wordloom.operators.summaries import summarise
from wordloom.sources import documents, read_table

SEARCHES = [(1, "rail commuter fare"), (2, "drinking water lead pipe"), (3, "veteran pension benefit")]


def search_terms(spark: SparkSession, searches: list[tuple[int, str]]) -> list[tuple[int, list[str]]]:
    """The terms of each search text, cut up like the documents."""
    terms = F.array_remove(remove_stop_words(tokenize("text"), english_stop_words(), already_lower=True), "")
    rows = spark.createDataFrame(searches, "id int, text string").select("id", terms.alias("terms")).collect()
    return [(r.id, r.terms) for r in rows]


def search_releases(spark: SparkSession, tables_dir: str, searches: list[tuple[int, str]] | None = None, k: int = 10) -> DataFrame:
    """search_id, rank, path, score of the ``k`` press releases that match each search text best."""
    docs = release_documents(spark, tables_dir).select("path", F.array_remove("filtered", "").alias("terms"))
    return search(docs, search_terms(spark, SEARCHES if searches is None else searches), "path", "terms", k)


def similar_documents(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """path, rank, neighbour_path, cosine: the ``k`` press releases most like each one by TF-IDF."""
    return most_similar(tfidf_features(spark, tables_dir), "path", "term_index", "weight", k).withColumnRenamed("neighbour", "neighbour_path")


def summarise_releases(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """path, position, sentence, score: the ``k`` sentences that represent each press release best."""
    return summarise(documents(read_table(spark, tables_dir, "release_files")), "path", "filetext", k)


def frequent_phrases(spark: SparkSession, tables_dir: str, min_abstracts: int = 10) -> DataFrame:
    """Two-word phrases of the current abstracts: first_word, second_word, abstracts, occurrences, lift."""
    pubs = latest_versions(read_table(spark, tables_dir, "publications").select("ItemKey", "DateModified", "Abstract"), "ItemKey", "DateModified")
    texts = pubs.where(F.col("Abstract").isNotNull()).select(F.array_remove(tokenize("Abstract"), "").alias("tokens"))
    return phrases(texts, "tokens", english_stop_words(), min_abstracts).withColumnRenamed("texts", "abstracts")
