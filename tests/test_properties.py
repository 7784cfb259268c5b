"""Property tests: the distributed operators against short sequential models.

Inputs are small random event sequences made up by Hypothesis.  Bounces and
sessions run with tiny time buckets, so per-device order is stitched across
many bucket edges.
"""

from __future__ import annotations

import json
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoptide.operators import changes as C
from shoptide.operators import dimensions as D
from shoptide.operators import logs as L
from shoptide.operators import visits as VS

from .test_edge_cases import RULE_SCHEMA, T0, raw_rows

DAY = 86_400_000
STEP = 2_500
TIMEOUT = 10_000

event = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.booleans(),
                  st.sampled_from(["1", "0", None]), st.sampled_from([0, 0, 1]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _messages(events):
    out = []
    for mid, step, entry, is_new, day in events:
        common = {"mid": mid} if is_new is None else {"mid": mid, "is_new": is_new}
        page = {"page_id": "home"} if entry else {"page_id": "cart", "last_page_id": "home"}
        out.append(json.dumps({"common": common, "page": page, "ts": T0 + day * DAY + step * STEP}))
    return out


def _pages(spark, events):
    return L.page_logs(L.repair_new_visitors(L.valid_logs(raw_rows(spark, _messages(events)))))


def _rows(events):
    """(seq, mid, ts, entry, is_new) as the operators see them."""
    return [(i + 1, mid, T0 + day * DAY + step * STEP, entry, is_new)
            for i, (mid, step, entry, is_new, day) in enumerate(events)]


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25))
def test_repair_matches_model(spark, events):
    rows = _rows(events)
    first_claim = {}
    for _, mid, ts, _, is_new in rows:
        if is_new == "1":
            first_claim[mid] = min(first_claim.get(mid, ts // DAY), ts // DAY)
    want = {seq: ("0" if is_new == "1" and ts // DAY != first_claim[mid] else is_new)
            for seq, mid, ts, _, is_new in rows}
    got = {r["seq"]: r["is_new"] for r in _pages(spark, events).select("seq", "is_new").collect()}
    assert got == want


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25))
def test_unique_visits_match_model(spark, events):
    want = {}
    for seq, mid, ts, entry, _ in _rows(events):
        key = (mid, ts // DAY)
        if entry and key not in want:
            want[key] = seq
    got = {(r["mid"], (r["ts"]) // DAY): r["seq"] for r in VS.unique_visits(_pages(spark, events)).collect()}
    assert got == want


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25), st.sampled_from([2_000, 5_000, 3_600_000]))
def test_bounces_match_model(spark, events, bucket_ms):
    per_device = defaultdict(list)
    for seq, mid, ts, entry, _ in _rows(events):
        per_device[mid].append((ts, seq, entry))
    want = {}
    for rows in per_device.values():
        rows.sort()
        for i, (ts, seq, entry) in enumerate(rows):
            nxt = rows[i + 1][0] if i + 1 < len(rows) else None
            if entry and (nxt is None or nxt - ts >= TIMEOUT):
                want[seq] = nxt
    got = {r["seq"]: r["next_ts"] for r in VS.bounces(_pages(spark, events), TIMEOUT, bucket_ms).collect()}
    assert got == want


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25), st.sampled_from([2_000, 5_000]))
def test_sessions_match_model(spark, events, bucket_ms):
    per_device = defaultdict(list)
    for seq, mid, ts, entry, _ in _rows(events):
        per_device[mid].append((ts, seq, entry))
    expected = set()
    for mid, rows in per_device.items():
        rows.sort()
        current = None
        for ts, seq, entry in rows:
            if entry:
                if current:
                    expected.add(tuple(current))
                current = [mid, seq, ts, ts, 0]
            if current is not None:
                current[3] = ts
                current[4] += 1
        if current:
            expected.add(tuple(current))
    got = {(r["mid"], r["start_seq"], r["start_ts"], r["end_ts"], r["pages"])
           for r in VS.sessions(_pages(spark, events), bucket_ms).collect()}
    assert got == expected


change_op = st.tuples(st.sampled_from([1, 2]), st.dictionaries(st.sampled_from(["a", "b"]),
                                                               st.one_of(st.none(), st.integers(0, 3)), max_size=2))


@SETTINGS
@given(st.lists(change_op, min_size=1, max_size=12))
def test_dimension_upserts_match_model(spark, ops):
    rules = spark.createDataFrame([("t", "insert", "dim_t", "hbase", "id,a,b", None, None)], RULE_SCHEMA)
    values = [json.dumps({"table": "t", "type": "insert", "ts": 1, "data": {"id": key, **cols}}) for key, cols in ops]
    routed = C.route_changes(C.valid_changes(raw_rows(spark, values)), rules, 1)
    model = defaultdict(dict)
    for key, cols in ops:
        model[str(key)].update({"id": str(key), **{c: (None if v is None else str(v)) for c, v in cols.items()}})
    want = {(k, c, v) for k, row in model.items() for c, v in row.items()}
    got = {(r["row_key"], r["column"], r["value"]) for r in D.final_state(D.dimension_changes(routed)).collect()}
    assert got == want
