"""Summaries made of a text's own sentences.

A sentence represents its text well if it uses the text's telling words in like
proportions: sentences are ranked by the cosine between their TF-IDF weights and those
of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import tokenize
from wordloom.operators.features import english_stop_words, remove_stop_words, term_statistics

SPACE = "[ \\t\\n\\x0B\\f\\r]+"
DECIMALS = 6


def sentences(text: Column | str) -> Column:
    """The sentences of a text, which end after '.', '!' or '?' before white space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "(?<=[.!?])" + SPACE))


def telling_words(text: Column | str) -> Column:
    """Lower-cased words of a text without stop words and empty ones."""
    return F.array_remove(remove_stop_words(tokenize(text), english_stop_words(), already_lower=True), "")


def summarise(docs: DataFrame, key: str, text: str, k: int = 3) -> DataFrame:
    """The ``k`` sentences that represent each text best: ``key``, ``position``, ``sentence``, ``score``.

    ``docs`` has a unique ``key`` and a ``text`` without white space at its ends.
    Positions count from 1; equal scores go by position.  Only words and counts are
    shuffled, and the chosen sentences are cut from the texts at the end.
    """
    docs = docs.select(key, F.col(text).alias("text"))
    n_docs = docs.count()
    frequency = term_statistics(docs.select(telling_words("text").alias("terms")), "terms")
    weights = frequency.select("term", F.log(F.lit(n_docs + 1.0) / (F.col("doc_freq") + 1)).alias("weight"))

    parts = docs.select(key, F.posexplode(sentences("text")).alias("place", "sentence"))
    words = parts.select(key, "place", F.explode_outer(telling_words("sentence")).alias("term"))
    counts = words.groupBy(key, "place", "term").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("in_text", F.sum("n").over(Window.partitionBy(key, "term")))
    square = F.col("weight") * F.col("weight")
    sums = counts.join(weights, "term", "left").groupBy(key, "place").agg(
        F.coalesce(F.sum(F.col("n") * F.col("in_text") * square), F.lit(0.0)).alias("both"),
        F.coalesce(F.sum(F.col("n") * F.col("n") * square), F.lit(0.0)).alias("own"),
    )
    # A text's counts are the sums of its sentences', and so is its squared length.
    whole = F.sum("both").over(Window.partitionBy(key))
    cosine = F.when((F.col("own") > 0) & (whole > 0), F.col("both") / F.sqrt(F.col("own")) / F.sqrt(whole)).otherwise(0.0)
    scored = sums.select(key, "place", F.round(cosine, DECIMALS).alias("score"))
    order = Window.partitionBy(key).orderBy(F.desc("score"), "place")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    chosen = F.regexp_replace(F.get(sentences("text"), F.col("place")), SPACE, " ")
    return docs.join(best, key).select(key, (F.col("place") + 1).alias("position"), chosen.alias("sentence"), "score")
