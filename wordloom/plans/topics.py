"""Topics of the press releases: themes found in them, and topics learnt from file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.names import release_name_fields
from wordloom.operators.topics import find_themes, fit_topic_classifier, predict_topics
from wordloom.plans.features import release_documents
from wordloom.sources.files import read_table
from wordloom.sources.releases import documents

LATE_FOLDER = "/late/"


def discover_topics(spark: SparkSession, tables_dir: str, k: int = 8, words: int = 10) -> DataFrame:
    """Themes of the press releases: path, topic, share (of the release), words (of the topic).

    Each release has a row for every topic, and its shares sum to 1.
    """
    docs = release_documents(spark, tables_dir).select("path", "filtered")
    themes = find_themes(docs, "filtered", k)
    # One row for each topic: bounded by k.
    return themes.mixtures(docs, ["path"]).join(F.broadcast(themes.words(words)), "topic").select("path", "topic", "share", "words")


def predict_release_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """path, predicted_topic, probability of late releases and those whose name has no topic.

    The topics are learnt from the texts of all other releases.
    """
    files = read_table(spark, tables_dir, "release_files")
    texts = documents(files).select("path", F.col("filetext").alias("text"), release_name_fields("path")["topic"].alias("topic"))
    filed = F.col("topic").isNotNull() & ~F.contains(F.col("path"), F.lit(LATE_FOLDER))
    model = fit_topic_classifier(texts.where(filed).select("text", "topic"))
    return predict_topics(model, texts.where(~filed).select("path", "text"), ["path"])
