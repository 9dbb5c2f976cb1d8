"""Bounded-memory summary of frequent items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, item_col: str, min_share: float, max_error: float) -> DataFrame:
    """Items whose share of all items may reach ``min_share``, with estimates.

    Reports every item with true share >= ``min_share``; every reported item has
    share >= ``min_share - max_error``; each ``estimated_count`` is at most
    ``max_error * N`` above the true count of the N items.  One pass with Spark's
    frequent-items sketch, whose size depends on ``max_error`` alone.
    """
    # A sketch of m slots errs by at most 3.5 N / m and fills three quarters of them.
    tracked = math.ceil(0.75 * 2 ** math.ceil(math.log2(3.5 / max_error)))
    most = math.ceil(1 / (min_share - max_error))
    top = F.expr(f"approx_top_k(_item, {most}, {max(tracked, most)})")
    found = items.select(F.col(item_col).alias("_item")).where("_item IS NOT NULL").agg(top.alias("top"), F.count("*").alias("n"))
    return found.select("n", F.inline("top")).where(F.col("count") >= min_share * F.col("n")).select(F.col("item").alias(item_col), F.col("count").alias("estimated_count"))
