"""A training corpus from raw documents: clean, without copies, mixed and tokenized.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it
kept.  All but the last return the columns of ``docs``.  Documents without an id get
rows of their own with an id made from their content, and a document delivered several
times counts once; only after mixing do repeated rows mean repeated documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import byte_pairs, repeated_passages, similar_sets, source_mixing, toxicity
from wordloom.llm.documents import single_rows, with_ids
from wordloom.llm.graph import stored
from wordloom.sources import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all else in one column, so that no name clashes with a result's."""
    return docs.select("doc_id", "text", F.struct(F.lit(0), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels table, accepts."""
    docs = single_rows(docs)
    net = toxicity.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return _unpacked(toxicity.score_texts(_packed(docs), net).where(F.col("score") < toxicity.THRESHOLD), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group sharing 80 % of its five-word sequences."""
    docs = single_rows(docs)
    groups = similar_sets.similar_documents(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; the rest of a text keeps its lines."""
    docs = single_rows(docs)
    found = repeated_passages.remove_repeated_passages(_packed(docs), white_space=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _unpacked(found.withColumn("text", text), docs.columns).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents; those of small sources come again until the sources have their weights."""
    docs = single_rows(docs)
    taken = source_mixing.mix_sources(docs, max_repeats=source_mixing.MAX_REPEATS).select("doc_id")
    return docs.join(taken, "doc_id").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``ids`` of every row."""
    docs = with_ids(docs)
    encoded = byte_pairs.encode(docs, byte_pairs.tokenizer_path())
    return docs.select("doc_id", "source").join(encoded, "doc_id").select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if k + 1 < len(STAGES):
            docs = stored(docs, name.replace(" ", "-"))
    return docs
