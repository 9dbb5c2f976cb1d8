"""Two-word phrases and how much they exceed chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.runtime import ensure_checkpoint_dir


def word_pairs(tokens: Column, stop: list[str]) -> Column:
    """Successive tokens as ``first_word``, ``second_word``; stop words part their neighbours."""
    ahead = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0)))
    pairs = F.zip_with(tokens, ahead, lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    return F.filter(pairs, lambda p: p.second_word.isNotNull() & ~p.first_word.isin(*stop) & ~p.second_word.isin(*stop))


def phrases(texts: DataFrame, tokens: str, stop: list[str], min_texts: int = 10) -> DataFrame:
    """Pairs of words that stand together in at least ``min_texts`` texts.

    Returns ``first_word``, ``second_word``, ``texts`` (that have the pair),
    ``occurrences`` and ``lift``: occurrences relative to what the two words' shares of
    all pairs would give by chance, rare pairs included.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    in_text = texts.select(word_pairs(F.col(tokens), stop).alias("pairs"))
    once = F.transform(F.array_distinct("pairs"), lambda p: F.struct(p.first_word, p.second_word, F.lit(0).alias("n"), F.lit(1).alias("texts")))
    each = F.transform("pairs", lambda p: F.struct(p.first_word, p.second_word, F.lit(1).alias("n"), F.lit(0).alias("texts")))
    rows = in_text.select(F.inline(F.concat(each, once))).toDF("first_word", "second_word", "n", "texts")
    # Four readers follow: kept once, so that the texts are not cut up again for each.
    counted = rows.groupBy("first_word", "second_word").agg(F.sum("texts").alias("texts"), F.sum("n").alias("occurrences")).checkpoint()
    total = counted.agg(F.sum("occurrences")).first()[0] or 0
    firsts = counted.groupBy("first_word").agg(F.sum("occurrences").alias("with_first"))
    seconds = counted.groupBy("second_word").agg(F.sum("occurrences").alias("with_second"))
    lift = F.col("occurrences") * F.lit(float(total)) / (F.col("with_first").cast("double") * F.col("with_second"))
    return (
        counted.where(F.col("texts") >= min_texts)
        .join(firsts, "first_word")
        .join(seconds, "second_word")
        .select("first_word", "second_word", "texts", "occurrences", lift.alias("lift"))
    )
