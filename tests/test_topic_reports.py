"""Reports on raw topics against their reference SQL, and exact medians of skewed groups."""

from __future__ import annotations

import random

import pytest

from shoptide.operators.quantiles import exact_medians
from shoptide.plans import topic_reports as R
from shoptide.plans import topic_sql as S

from .compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_lag_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(R.topic_lag_by_partition(spark, folder), folder, S.TOPIC_LAG_BY_PARTITION_SQL) > 0


def test_medians_of_hot_and_tiny_groups(spark):
    chance = random.Random(1)
    rows = [("hot", chance.randint(-5_000, 5_000)) for _ in range(3_000)] + [(None, 4), (None, 9), ("one", -7), ("none", None), ("same", 3), ("same", 3)]
    groups = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    want = {key: sorted(values)[(len(values) + 1) // 2 - 1] for key, values in groups.items() if None not in values}
    found = exact_medians(spark.createDataFrame(rows, "k STRING, v LONG"), ["k"], "v", 100).collect()
    assert {row.k: row.median for row in found} == want and len(found) == len(want)
