"""Customer and product reports against their reference SQL, and their operators on small skewed rows.  All rows written here are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoptide.operators.attribution import last_before
from shoptide.operators.baskets import item_pairs
from shoptide.plans import customer_reports as R
from shoptide.plans import customer_sql as S

from .compare import assert_same_rows

CASES = [
    (R.device_identity_groups, S.DEVICE_IDENTITY_GROUPS_SQL),
    (R.order_attribution, S.ORDER_ATTRIBUTION_SQL),
    (R.bought_together, S.BOUGHT_TOGETHER_SQL),
    (R.product_stats, S.PRODUCT_STATS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, plan, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(plan(spark, folder), folder, sql) > 0


def test_chains_and_hubs_form_one_group(spark):
    chain = [(f"u{i}", f"m{j:03d}") for i in range(40) for j in (i, i + 1)]  # each user links two neighbours
    hub = [("many", f"x{i:03d}") for i in range(300)] + [("m000", "x000"), ("solo", "Z")]
    rows = R.identity_groups(spark.createDataFrame(chain + hub + hub[:5], "uid STRING, mid STRING")).collect()
    assert {(r.group_id, r.devices, r.users) for r in rows} == {("m000", 41, 40), ("x000", 300, 2), ("Z", 1, 1)}
    assert len(rows) == 342


def test_last_event_before_each_order(spark):
    chance = random.Random(3)
    events = [(chance.choice(["hot", "hot", "hot", "b", None]), chance.randint(-50, 400), i) for i in range(600)]
    orders = [(i, chance.choice(["hot", "b", "c", None]), chance.randint(-50, 400)) for i in range(200)] + [(500, "b", None)]
    found = last_before(
        spark.createDataFrame(orders, "id INT, user STRING, at LONG"),
        spark.createDataFrame(events, "user STRING, at LONG, n INT").select("user", "at", F.struct("at", "n").alias("event")), reach=7, bucket=10)
    want = {i: max(((at, n) for user, at, n in events if at_order is not None and user == buyer and buyer and at_order - 7 <= at <= at_order), default=None)
            for i, buyer, at_order in orders}
    assert {r.id: tuple(r["last"]) if r["last"] else None for r in found.collect()} == want


def test_pairs_of_a_huge_basket(spark):
    rows = [(1, i) for i in range(120)] + [(2, 3), (2, 5), (2, 5), (3, 5), (None, 1), (4, None)]
    found = {(r.item_a, r.item_b): tuple(r)[2:] for r in item_pairs(spark.createDataFrame(rows, "basket INT, item INT"), block=10).collect()}
    assert len(found) == 120 * 119 // 2
    assert found[3, 5] == (2, 2, 3, 2 * 3 / (2 * 3)) and found[0, 1] == (1, 1, 1, 3.0)
