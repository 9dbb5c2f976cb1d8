"""Record jobs: CSV round trip, upserts, quarantine reasons."""

from __future__ import annotations

import numpy as np
import pytest

from tests.brute import table
from tests.oracle import norm
from wordloom.operators.network import central_members
from wordloom.sources.files import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_members_without_links(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "team int, name string")
    assert central_members(rows, "team", "name").collect() == []
    pair = central_members(rows.union(spark.createDataFrame([(1, "c")], rows.schema)), "team", "name").collect()
    assert sorted((r.name, r.groups, round(r.score, 4)) for r in pair) == [("a", 1, 1.0), ("c", 1, 1.0)]
