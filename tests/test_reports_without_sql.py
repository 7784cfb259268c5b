"""Reports that no single SQL statement states exactly, checked against brute-force versions.

Keyword folding is recomputed in plain Python; approximate counts and
quantiles are checked against exact values within their stated error; the
dimension history is replayed change by change.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict

import pytest

from shoptide.plans import access_reports, change_reports, log_reports
from shoptide.plans.changes_sql import ROUTED_CHANGES_CTE
from shoptide.plans.logs_sql import VALID_LOGS_CTE

from .compare import duck_rows


def test_search_keywords_fold_case_width_and_spaces(spark, sf_small):
    _, rows = duck_rows(sf_small, "WITH " + VALID_LOGS_CTE + """
        SELECT day, mid, json_extract_string(j, '$.page.item') FROM pages
        WHERE json_type(j, '$.page.item_type') = 'VARCHAR' AND json_extract_string(j, '$.page.item_type') = 'keyword'
          AND json_type(j, '$.page.item') = 'VARCHAR'""")
    searches, devices = defaultdict(int), defaultdict(set)
    for day, mid, item in rows:
        keyword = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", item).lower()).strip()
        if keyword:
            searches[(day, keyword)] += 1
            devices[(day, keyword)].add(mid)
    want = {k: (n, len(devices[k])) for k, n in searches.items()}
    got = {(r["day"], r["keyword"]): (r["searches"], r["devices"])
           for r in log_reports.search_keyword_daily(spark, sf_small).collect()}
    assert got == want
    assert any(not k[1].isascii() for k in got)


def _within(estimate, exact, rel=0.05, slack=2):
    return abs(estimate - exact) <= max(rel * exact, slack)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_device_count_within_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, rows = duck_rows(folder, "WITH " + VALID_LOGS_CTE + "SELECT day, count(DISTINCT mid) FROM logs GROUP BY day")
    exact = dict(rows)
    got = {r["day"]: r["devices"] for r in log_reports.approx_device_count_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_approx_region_users_within_error(spark, sf_small):
    _, rows = duck_rows(sf_small, """
        SELECT CAST(to_timestamp(epoch_ms(access_time) // 86400000 * 86400) AS DATE), region, count(DISTINCT user_id)
        FROM page_access GROUP BY 1, 2""")
    exact = {(d, r): n for d, r, n in rows}
    got = {(r["day"], r["region"]): r["users"] for r in access_reports.approx_region_users_daily(spark, sf_small).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_duration_quantiles_hit_allowed_ranks(spark, sf_small):
    _, rows = duck_rows(sf_small, "WITH " + VALID_LOGS_CTE + """
        SELECT page_id, CAST(json_extract(j, '$.page.during_time') AS BIGINT) FROM pages
        WHERE json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT')""")
    values = defaultdict(list)
    for page, during in rows:
        values[page].append(during)
    got = {r["page_id"]: r for r in log_reports.approx_page_duration_quantiles(spark, sf_small).collect()}
    assert set(got) == set(values)
    for page, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[page]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[page][col]]
            assert any(abs(r - target) <= slack for r in ranks), (page, col)


def test_hot_items_support_and_counts(spark, sf_small):
    _, rows = duck_rows(sf_small, "WITH " + VALID_LOGS_CTE + """
        SELECT json_extract_string(el, '$.item'), count(*) FROM displays GROUP BY 1""")
    exact = dict(rows)
    total = sum(exact.values())
    got = {r["item"]: r["impressions"] for r in log_reports.approx_hot_items(spark, sf_small).collect()}
    assert {i for i, f in exact.items() if f >= 0.001 * total} <= set(got)
    assert all(exact[i] >= 0.0005 * total and abs(got[i] - exact[i]) <= 0.0005 * total for i in got)


def test_dimension_history_replays_changes(spark, sf_small):
    _, rows = duck_rows(sf_small, "WITH " + ROUTED_CHANGES_CTE + """
        SELECT dim_table, row_key, seq, ts, col, val FROM dim_writes ORDER BY seq""")
    changes = defaultdict(dict)
    times = {}
    for table, key, seq, ts, col, val in rows:
        changes[(table, key, seq)][col] = val
        times[seq] = ts
    state, versions = defaultdict(dict), defaultdict(list)
    for (table, key, seq), written in sorted(changes.items(), key=lambda kv: kv[0][2]):
        new = {**state[(table, key)], **written}
        if new != state[(table, key)] or not versions[(table, key)]:
            versions[(table, key)].append((seq, times[seq], new))
        state[(table, key)] = new
    want = set()
    for (table, key), vs in versions.items():
        for i, (seq, ts, attrs) in enumerate(vs):
            valid_to = vs[i + 1][1] if i + 1 < len(vs) else None
            want.add((table, key, i + 1, ts, valid_to, seq, tuple(sorted(attrs.items()))))
    got = {(r["dim_table"], r["row_key"], r["version"], r["valid_from"], r["valid_to"], r["change_seq"],
            tuple(sorted(r["attrs"].items()))) for r in change_reports.dim_history(spark, sf_small).collect()}
    assert got == want
    assert any(v[2] > 1 for v in got)
