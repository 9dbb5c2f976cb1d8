"""Temperature mixing of sources, realised as budgeted block permutations.

A source with share s of all tokens gets the weight s**a / sum(s**a).  An exponent
of 1 keeps the shares, one of 0 makes all sources equal.  The exponent is found by
bisection, to reach a wanted entropy of the weights or to keep within a limit of
repetitions.  Each source then gives its documents in passes.  Every pass goes
through the source's blocks in a permuted order and ends with the source's budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.llm.documents import single_rows
from wordloom.llm.graph import stored
from wordloom.sources import read_table

MAX_REPEATS = 1.5
BLOCK_TOKENS = 1_000_000
"""Mean tokens in a block: the rows that one task puts in order."""
GRID = 64


def temperature(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The smallest exponent from 0 to 1 that keeps to the limit.

    ``shares`` has a row per source with its positive ``share`` of all tokens.
    With ``entropy`` (in nats), the weights' entropy is at most that; with
    ``max_repeats``, no source is repeated more than so many times as often as
    the least repeated one.  Each pass over the sources narrows the interval to
    a 64th.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        step = (high - low) / GRID
        tried = shares.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(GRID)))).withColumn("a", F.col("k") * step + low)
        power = F.pow("share", "a")
        rows = tried.groupBy("a").agg(
            F.sum(power).alias("total"), F.sum(power * F.log("share")).alias("logs"), F.max("share").alias("most"), F.min("share").alias("least")
        ).orderBy("a").collect()
        if not rows:
            return 1.0
        if entropy is not None:
            fits = [math.log(r.total) - r.a * r.logs / r.total <= entropy for r in rows]
        else:
            fits = [(r.most / r.least) ** (1 - r.a) <= max_repeats for r in rows]
        at = fits.index(True) if True in fits else GRID
        if at == 0:
            return low
        low, high = low + (at - 1) * step, low + at * step
    return high


def mix_sources(docs: DataFrame, seed: int = 0, budget: float | None = None, **limit: float) -> DataFrame:
    """Which documents to take, and how often, so that sources reach their weights.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Repeated rows count once, and null
    ids are replaced as in :func:`~wordloom.llm.documents.with_ids`.  Returns a
    row for every time a document is taken: ``doc_id``, ``source``, ``n_tokens``
    (its words), ``weight`` (of its source), ``pass`` (from 0) and ``mix_order``
    (sorting by it shuffles the mix).  ``budget`` is the mix's number of tokens; by
    default it is the smallest that takes every document once at least, so nothing
    is lost.  ``limit`` is ``entropy`` or ``max_repeats`` (see :func:`temperature`;
    1.5 repeats if neither is given).  A null source is a source of its own.
    Documents without words are taken in every full pass, at least once by default.
    """
    n_tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    rows = stored(single_rows(docs.select("doc_id", "source", "text")).select("doc_id", "source", n_tokens.alias("n_tokens"), F.xxhash64("doc_id", F.lit(seed)).alias("place")), "document-sizes")
    rows = rows.withColumn("key", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")))
    sources = stored(rows.groupBy("key").agg(F.sum("n_tokens").alias("tokens")), "source-sizes")
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    full = sources.where("tokens > 0").withColumn("share", F.col("tokens") / total)
    exponent = temperature(full, **(limit or {"max_repeats": MAX_REPEATS}))
    sums = full.agg(F.sum(F.pow("share", F.lit(exponent))).alias("all"), F.max(F.pow("share", F.lit(1 - exponent))).alias("most")).first()
    scale = (sums.all or 1.0) * (sums.most or 1.0) if budget is None else budget / total
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / total, F.lit(exponent)) / (sums.all or 1.0)).otherwise(0.0)
    passes = F.when(F.col("tokens") > 0, F.round(F.col("weight") * scale * total / F.col("tokens"), 9)).otherwise(1.0)
    sources = (
        sources.withColumn("weight", weight)
        .withColumn("passes", passes)
        .withColumn("whole", F.floor("passes").cast("int"))
        .withColumn("quota", (F.col("passes") - F.col("whole")) * F.col("tokens"))
        .withColumn("blocks", F.ceil(F.greatest("tokens", F.lit(1)) / BLOCK_TOKENS))
    )
    rows = rows.join(sources, "key").withColumn("block", F.pmod("place", "blocks"))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("key", "block").agg(F.sum("n_tokens").alias("size")).withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0)))
    inside = Window.partitionBy("key", "block").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("ahead") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    times = F.col("whole") + (ahead < F.col("quota")).cast("int")
    return (
        rows.join(blocks.select("key", "block", "ahead"), ["key", "block"])
        .withColumn("times", times)
        .where("times > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
        .select("doc_id", "source", "n_tokens", "weight", "pass", F.xxhash64("place", "pass").alias("mix_order"))
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents that evens out their sources, none repeated over 1.5 times."""
    return mix_sources(read_table(spark, tables_dir, "documents"), max_repeats=MAX_REPEATS)
