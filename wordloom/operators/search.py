"""Ranked full-text search over token lists.

Documents are ranked by BM25: rare search terms count more, repeats of a term count
less and less, and long documents need more of them.  Each document gives up only
the counts of the terms that are searched for, so a search shuffles these
postings and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SATURATION = 1.2
"""How soon further repeats of a term stop counting (BM25's k1)."""
LENGTH_WEIGHT = 0.75
"""How far a document's length counts, from 0 to 1 (BM25's b)."""
DECIMALS = 6


def postings(docs: DataFrame, key: str, tokens: str, terms: list[str]) -> DataFrame:
    """``key``, ``term``, ``tf`` and ``length`` for each of ``terms`` that a document holds."""
    held = F.filter(F.col(tokens), lambda t: t.isin(*terms))
    found = docs.select(key, F.size(tokens).alias("length"), held.alias("held")).where(F.size("held") > 0)
    return found.select(key, "length", "held", F.explode(F.array_distinct("held")).alias("term")).select(
        key, "term", (F.size("held") - F.size(F.array_remove("held", F.col("term")))).alias("tf"), "length"
    )


def bm25(tf: Column, length: Column, df: Column, n_docs: int, mean_length: float) -> Column:
    """What one term adds to a document's score."""
    rarity = F.log(F.lit(1.0) + (F.lit(n_docs) - df + 0.5) / (df + 0.5))
    norm = F.lit(SATURATION * (1 - LENGTH_WEIGHT)) + length * (SATURATION * LENGTH_WEIGHT / mean_length)
    return rarity * tf * (SATURATION + 1) / (tf + norm)


def search(docs: DataFrame, searches: list[tuple[int, list[str]]], key: str, tokens: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each search best: ``search_id``, ``rank``, ``key``, ``score``.

    ``docs`` has a unique ``key`` and its ``tokens``; ``searches`` are pairs of an id and
    terms, of which repeats count once.  Documents without any of the terms are no
    matches.  Scores are rounded before ranking, and equal ones go by the smaller key.
    """
    spark = docs.sparkSession
    asked = [(i, term) for i, terms in searches for term in dict.fromkeys(terms)]
    terms = sorted({term for _, term in asked})
    totals = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size(tokens)).alias("mean")).first()
    if not terms or not totals.mean:
        return spark.createDataFrame([], "search_id int, rank int").join(docs.select(key).limit(0)).withColumn("score", F.lit(0.0))
    found = postings(docs, key, tokens, terms)
    # One row for each search term: bounded by the searches.
    frequency = F.broadcast(found.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    wanted = F.broadcast(spark.createDataFrame(asked, "search_id int, term string"))
    part = bm25(F.col("tf"), F.col("length"), F.col("df"), totals.n, totals.mean)
    scores = found.join(frequency, "term").join(wanted, "term").groupBy("search_id", key).agg(F.round(F.sum(part), DECIMALS).alias("score"))
    # Each task keeps its own best k of a search before they meet.
    order = Window.partitionBy("search_id").orderBy(F.desc("score"), key)
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("search_id", "rank", key, "score")
