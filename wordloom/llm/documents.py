"""An id and a single row for every document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.graph import stored


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` in every row.

    A row without one gets a number from 2**62 up, made from its other columns, so
    that it comes after the usual ids and equal rows stay one document.
    """
    made = F.shiftrightunsigned(F.xxhash64(*(c for c in docs.columns if c != "doc_id")), 2) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made))


def single_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ids as :func:`with_ids` gives them, and one row for each.

    Rows of one id are deliveries of the same document.  Unless some repeat, only
    the ids are shuffled.
    """
    ids = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).union(with_ids(docs.where("doc_id IS NULL")).select("doc_id"))
    again = stored(ids.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    docs = with_ids(docs)
    if again.isEmpty():
        return docs
    once = stored(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "repeated-rows")
    return docs.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(once)
