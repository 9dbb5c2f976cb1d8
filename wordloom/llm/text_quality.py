"""Quality rules: basic counts, and distance from the language's usual make-up.

Every text becomes two histograms: of its characters over a few classes (symbols,
further bytes of non-ASCII characters, white space, characters in words), and of its words over the most common words of its language.  The mean histograms of all
texts of a language are that language's reference.  A text whose Jensen-Shannon
distance from either reference is large is unlike the language it is said to be
in.  Short texts vary too much to be judged this way and pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.documents import single_rows
from wordloom.llm.graph import stored
from wordloom.sources import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.26
MAX_WORD_DISTANCE = 0.27

# Very frequent words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del"),
}


def _covered(starts: Column, length: int) -> Column:
    """Number of words in windows that start at the ascending ``starts``."""
    zero = F.struct(F.lit(-length).alias("last"), F.lit(0).alias("total"))
    add = lambda acc, at: F.struct(at.alias("last"), (acc["total"] + F.least(F.lit(length), at - acc["last"])).alias("total"))
    return F.aggregate(starts, zero, add, lambda acc: acc["total"])


def _repeated_words(words: str, window: int) -> Column:
    """Number of words in windows that stand in the array ``words`` twice or more."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda k: F.xxhash64(F.slice(words, k, F.lit(window))))
    placed = lambda h: F.array_sort(F.transform(h, lambda x, k: F.struct(x.alias("hash"), k.alias("at"))))
    same = lambda p, a, b: F.coalesce(F.get(p, a)["hash"] == F.get(p, b)["hash"], F.lit(False))
    twice = lambda p: F.filter(p, lambda x, k: same(p, k, k - 1) | same(p, k, k + 1))
    # One-element arrays hold a value that a lambda would otherwise compute for every element.
    once = F.transform(F.array(hashes), placed)
    return F.transform(once, lambda p: _covered(F.array_sort(F.transform(twice(p), lambda x: x["at"])), window))[0]


def with_counts(docs: DataFrame, window: int = 8) -> DataFrame:
    """``doc_id``, ``lang``, the counts that the basic rules use, and both histograms.

    Texts are dealt out by ``doc_id`` once.  Their words then become rows that are
    counted where they are, which needs no further shuffle.  Only texts in which a
    window repeats are looked at again for the extent of the repeats.
    """
    # A struct is never null itself, so the join needs no null filter on one side and both sides read one shuffle.
    texts = docs.select(F.struct("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"), "lang").repartition("doc")
    split = F.split(F.btrim("text", F.lit(WHITE_SPACE)), "[\\x20\\x09-\\x0D]+")
    known = F.create_map(*(x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))))
    words = texts.select("doc", "lang", split.alias("words"))
    words = words.select("doc", "lang", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("k"))
    at = lambda k: F.get("words", F.col("k") + k)
    whole = F.col("k") + window <= F.size("words")
    words = words.where(at(0) != "").select(
        "doc",
        F.when(whole, F.xxhash64(*map(at, range(window)))).otherwise(F.col("k")).alias("hash"),
        F.char_length(at(0)).alias("length"),
        F.coalesce(F.array_position(F.coalesce(known[F.col("lang")], F.array().cast("array<string>")), at(0)), F.lit(0)).alias("common"),
    )
    bins = 1 + max(map(len, COMMON_WORDS.values()))
    counted = words.groupBy("doc", "hash", "length", "common").agg(F.count("*").alias("n"))
    counted = counted.groupBy("doc").agg(
        F.sum("n").alias("n_words"),
        F.sum(F.col("n") * F.col("length")).alias("word_chars"),
        F.max("n").alias("most"),
        F.array(*(F.sum(F.when(F.col("common") == k, F.col("n")).otherwise(0)).cast("double") for k in range(bins))).alias("vocabulary"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    both = texts.join(counted, "doc", "left").withColumn("lines", lines).withColumn("n_symbols", F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"))
    both = both.withColumn("words", F.when(F.col("most") > 1, split))
    n = F.coalesce("word_chars", F.lit(0))
    characters = [F.col("n_symbols"), F.octet_length("text") - F.char_length("text"), F.char_length("text") - n, n]
    return both.select(
        "doc.doc_id",
        "lang",
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        n.alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("words").isNotNull(), _repeated_words("words", window)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.array(*(c.cast("double") for c in characters)).alias("characters"),
        F.when(F.col("lang").isin(*COMMON_WORDS), F.col("vocabulary")).alias("vocabulary"),
    )


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)
    return F.transform(histogram, lambda x: F.try_divide(x, total))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)) / 2)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Basic counts, distances from the language and a verdict for every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Repeated rows count once, and null
    ids are replaced as in :func:`~wordloom.llm.documents.with_ids`.  Returns ``doc_id``,
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in windows of eight that stand in the text twice),
    ``character_distance``, ``word_distance``, ``base_failed`` (under 20 words, or
    over 30 % repeated) and ``kept``.  A null text has no words.  A null or unknown
    language has its own reference for characters and none for words.
    """
    counts = stored(with_counts(single_rows(docs.select("doc_id", "text", "lang"))), "text-histograms")
    judged = F.col("n_words") >= MIN_WORDS
    sizes = {"characters": 4, "vocabulary": 1 + max(map(len, COMMON_WORDS.values()))}
    shares = counts.select("*", *(_shares(F.col(c)).alias(f"{c}_shares") for c in sizes)).withColumn("lang", F.coalesce("lang", F.lit("")))
    means = [F.array_compact(F.array(*(F.avg(F.get(f"{c}_shares", F.lit(k))) for k in range(n)))).alias(f"{c}_usual") for c, n in sizes.items()]
    references = shares.where(judged).groupBy("lang").agg(*means)
    distance = lambda c: F.when(judged & (F.size(f"{c}_usual") > 0), jensen_shannon(F.col(f"{c}_shares"), F.col(f"{c}_usual")))
    compared = shares.join(references, "lang", "left").withColumns({"character_distance": distance("characters"), "word_distance": distance("vocabulary")})
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    unlike = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance",
        failed.alias("base_failed"), (~failed & ~F.coalesce(unlike, F.lit(False))).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
