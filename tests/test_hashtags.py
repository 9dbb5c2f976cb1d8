"""Weekly top hashtags of a stream against counting all posts at once."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from tests.brute import table
from tests.test_stream_restarts import forget_last_commit
from wordloom.plans.streams import stream_top_hashtags
from wordloom.streaming import hashtags, jobs

TAG = re.compile(r"(?:^|(?<=[ \t\r\n]))#([^\W]+)")


def expected(posts) -> list[tuple]:
    weeks, seen = {}, set()
    for r in posts:
        if r["post_id"] in seen or r["text"] is None:
            continue
        seen.add(r["post_id"])
        day = r["posted_at"].date()
        weeks.setdefault(day - dt.timedelta(day.weekday()), Counter()).update({t.lower() for t in TAG.findall(r["text"])})
    return [(week, k + 1, tag, n) for week in sorted(weeks) for k, (tag, n) in enumerate(sorted(weeks[week].items(), key=lambda c: (-c[1], c[0]))[:10])]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_posts_of_a_table(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in stream_top_hashtags(spark, folder).collect())
    assert got == expected(table(folder, "sentiment_posts")) and got


def test_late_and_repeated_posts_and_restarts(spark, tmp_path):
    """Made-up posts arrive in any order, some again, with a crash between two batches."""
    rng = random.Random(4)
    texts = ["#One day #two", "a#no #ÉTÉ_1, #one #ONE", "#", None, "x\n#two\t#3 #three-four", "##no (#no)"]
    posts = [{"post_id": i, "posted_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 20)), "text": rng.choice(texts) if i % 3 else f"#tag{i % 40}"} for i in range(300)]
    arriving = posts + rng.sample(posts, 80)
    rng.shuffle(arriving)
    source, checkpoint, out = (str(tmp_path / n) for n in ("in", "checkpoint", "out"))
    for k in range(3):
        rows = [(p["post_id"], p["posted_at"], p["posted_at"], "someone", "web", 1, p["text"]) for p in arriving[k::3]]
        spark.createDataFrame(rows, jobs.POST_SCHEMA).coalesce(1).write.parquet(f"{source}/{k}")
        hashtags.stream_top_hashtags(spark, source, checkpoint, out)
        if k == 1:
            forget_last_commit(checkpoint)
            hashtags.stream_top_hashtags(spark, source, checkpoint, out)
    assert sorted(tuple(r) for r in hashtags.read_top_hashtags(spark, out).collect()) == expected(posts)
