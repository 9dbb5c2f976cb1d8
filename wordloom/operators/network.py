"""Who is central in a network of people who appear in groups together.

Two members are linked once for every group that has both.  A member's score is a base
share plus what its neighbours pass on, each dividing its own score among its links
(PageRank on an undirected network).  Links are never listed: every group adds up what
its members give and each takes the sum without its own part, so the work grows with
the memberships and not with the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.runtime import ensure_checkpoint_dir

PASSED_ON = 0.85
"""Share of a member's score that goes to its neighbours."""
SETTLED = 1e-5
"""Largest relative change of a score with which the search ends."""
MAX_STEPS = 200


def central_members(rows: DataFrame, group: str, member: str) -> DataFrame:
    """``member``, ``groups`` (how many it is in) and ``score`` of all with a link.

    ``rows`` has one row for each member of each group, without nulls.  Scores average 1.
    They are found by Chebyshev iteration, which needs about a third of the steps of
    passing scores on over and over.  Raises ``RuntimeError`` if they don't settle.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select(F.col(group).alias("group"), F.col(member).alias("member")).checkpoint()
    sizes = rows.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("others"))
    joined = rows.join(sizes, "group").checkpoint()
    members = joined.groupBy("member").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(F.col("others") > 0).alias("shared"), F.sum("others").alias("links")
    )
    shared = joined.where("others > 0").select("group", "member")
    scores = members.where("links > 0").select("*", F.lit(1.0).alias("score"), F.lit(1.0).alias("before")).checkpoint()

    pace = 1.0
    for step in range(MAX_STEPS):
        given = F.col("score") / F.col("links")
        sums = shared.join(scores.select("member", given.alias("given")), "member").groupBy("group").agg(F.sum("given").alias("given"))
        taken = shared.join(sums, "group").groupBy("member").agg(F.sum("given").alias("taken"))
        passed = 1 - PASSED_ON + PASSED_ON * (F.col("taken") - F.col("shared") * given)
        score = F.col("before") + pace * (passed - F.col("before"))
        scores = scores.join(taken, "member").select("member", "groups", "shared", "links", score.alias("score"), F.col("score").alias("before")).checkpoint()
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.abs("score"))).first()[0]
        if change is None or change < SETTLED:
            return scores.select(F.col("member").alias(member), "groups", "score")
        pace = 1 / (1 - PASSED_ON**2 * pace / (4 if step else 2))
    raise RuntimeError(f"scores still change by {change:.2g} after {MAX_STEPS} steps")
