"""Hand-built edge cases for log cleaning, visits, routing, dimensions, orders and windows.

All messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoptide.functions import variant as V
from shoptide.operators import changes as C
from shoptide.operators import dimensions as D
from shoptide.operators import logs as L
from shoptide.operators import orders as O
from shoptide.operators import visits as VS
from shoptide.plans import change_reports, log_reports
from shoptide.plans.access_reports import region_pv_sql
from shoptide.sources.rules import RuleSetError, validate_rules

DAY = 86_400_000
T0 = 1_777_852_800_000  # 2026-05-04 00:00:00 UTC


def raw_rows(spark, values):
    """(seq, ingest_time, value) rows; seq follows list order."""
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(i + 1, base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq LONG, ingest_time TIMESTAMP, value STRING")


def log(mid, ts, page=None, last=None, is_new="0", start=None, displays=None, **extra):
    doc = {"common": {"mid": mid, "is_new": is_new}, "ts": ts}
    if start is not None:
        doc["start"] = start
    if page is not None:
        doc["page"] = {"page_id": page}
        if last is not None:
            doc["page"]["last_page_id"] = last
    if displays is not None:
        doc["displays"] = displays
    doc.update(extra)
    return json.dumps(doc)


def test_log_rejects_reasons_in_order(spark):
    raw = raw_rows(spark, [
        '{"common": {"mid": "m1"', "", None, "null", "[1, 2]", '"text"',
        '{"ts": 5}', '{"common": "x", "ts": 5}', '{"common": {"mid": ""}, "ts": 5}',
        '{"common": {"mid": 7}, "ts": 5}', '{"common": {"mid": "m1"}}', '{"common": {"mid": "m1"}, "ts": "5"}',
        '{"common": {"mid": "m1"}, "ts": 1.5}', log("m1", T0, page="home"),
    ])
    got = {r["seq"]: r["reason"] for r in L.log_rejects(raw).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json", 6: "not_json",
                   7: "no_common", 8: "no_common", 9: "no_mid", 10: "no_mid", 11: "no_ts", 12: "no_ts",
                   13: "no_ts"}


def _split(spark, values):
    return {(r["kind"], r["seq"], r["display_index"]): r
            for r in L.split_rows(L.repair_new_visitors(L.valid_logs(raw_rows(spark, values)))).collect()}


def test_repair_keeps_first_claim_day(spark):
    rows = _split(spark, [log("a", T0, page="home", is_new="1"), log("a", T0 + 1000, page="home", is_new="1"),
                          log("a", T0 + DAY, page="home", is_new="1"),
                          log("b", T0, page="home", is_new="0"), log("b", T0 + DAY, page="home", is_new="1")])
    assert [rows[("page", s, None)]["is_new"] for s in (1, 2, 3, 4, 5)] == ["1", "1", "0", "0", "1"]


def test_repair_uses_earliest_claim_day_not_arrival(spark):
    rows = _split(spark, [log("a", T0 + DAY, page="home", is_new="1"), log("a", T0, page="home", is_new="1")])
    assert rows[("page", 1, None)]["is_new"] == "0"
    assert rows[("page", 2, None)]["is_new"] == "1"


def test_split_start_page_and_displays(spark):
    rows = _split(spark, [
        log("a", T0, start={}, page="home"),
        log("a", T0 + 1, start={"entry": "icon"}, displays=[{"item": "1"}]),
        log("a", T0 + 2, page="good_list", displays=[{"item": "1"}, {"item": "2", "page_id": "own"}]),
    ])
    kinds = sorted(k for k in rows)
    assert kinds == [("display", 3, 1), ("display", 3, 2), ("page", 1, None), ("page", 3, None), ("start", 2, None)]
    assert rows[("display", 3, 2)]["page_id"] == "good_list"
    assert rows[("display", 3, 2)]["mid"] is None


def test_repaired_document_keeps_unknown_fields(spark):
    value = ('{"common":{"mid":"a","is_new":"1","extra":{"deep":[1,2.5]}},"page":{"page_id":"home"},'
             '"ts":%d,"n":12345678901,"f":true}')
    raw = raw_rows(spark, [value % T0, value % (T0 + DAY)])
    logs = L.repair_new_visitors(L.valid_logs(raw))
    docs = {r["seq"]: json.loads(r["doc"]) for r in logs.select("seq", L.repaired_document(logs).alias("doc")).collect()}
    assert docs[1] == json.loads(value % T0)
    assert docs[2]["common"]["is_new"] == "0"
    assert docs[2]["common"]["extra"] == {"deep": [1, 2.5]}
    assert docs[2]["n"] == 12345678901 and docs[2]["f"] is True


def _pages(spark, values):
    return L.page_logs(L.repair_new_visitors(L.valid_logs(raw_rows(spark, values))))


def test_unique_visit_day_boundary_and_arrival_order(spark):
    midnight = T0 + DAY
    pages = _pages(spark, [log("a", midnight - 1, page="home"), log("a", midnight, page="home"),
                           log("b", T0, page="home"), log("b", T0 + DAY, page="home"), log("b", T0 + 5, page="x"),
                           log("c", T0, page="home", last="x")])
    got = sorted((r["mid"], r["day"], r["seq"]) for r in VS.unique_visits(pages).collect())
    assert got == [("a", "20260504", 1), ("a", "20260505", 2), ("b", "20260504", 3), ("b", "20260505", 4)]


@pytest.mark.parametrize("gap,bounces", [(9_999, False), (10_000, True)])
def test_bounce_threshold(spark, gap, bounces):
    pages = _pages(spark, [log("a", T0, page="home"), log("a", T0 + gap, page="cart", last="home")])
    got = [r["seq"] for r in VS.bounces(pages).collect()]
    assert got == ([1] if bounces else [])


def test_bounce_next_entry_cancels_and_is_assessed(spark):
    pages = _pages(spark, [log("a", T0, page="home"), log("a", T0 + 5_000, page="home")])
    got = [(r["seq"], r["next_ts"]) for r in VS.bounces(pages).collect()]
    assert got == [(2, None)]


def test_bounce_order_crosses_bucket_edges(spark):
    hour = 3_600_000
    pages = _pages(spark, [log("a", T0 + hour - 3_000, page="home"), log("a", T0 + hour + 2_000, page="x", last="home"),
                           log("a", T0 + 5 * hour, page="home"), log("a", T0 + 9 * hour, page="y", last="home")])
    got = sorted((r["seq"], r["next_ts"]) for r in VS.bounces(pages, bucket_ms=hour).collect())
    assert got == [(3, T0 + 9 * hour)]


def test_sessions_cut_at_entries(spark):
    pages = _pages(spark, [log("a", T0, page="x", last="y"), log("a", T0 + 1, page="home"),
                           log("a", T0 + 2, page="cart", last="home"), log("a", T0 + 3, page="home"),
                           log("a", T0 + 4, page="pay", last="home")])
    got = sorted((r["start_seq"], r["pages"], r["entry_page"], r["exit_page"])
                 for r in VS.sessions(pages, bucket_ms=2).collect())
    assert got == [(2, 2, "home", "cart"), (4, 2, "home", "pay")]


def test_funnel_steps_must_follow_in_order(spark):
    pages = _pages(spark, [log("a", T0 + 1, page="cart", last="x"), log("a", T0 + 2, page="good_detail", last="x"),
                           log("a", T0 + 3, page="cart", last="x"), log("a", T0 + 4, page="payment", last="x"),
                           log("b", T0, page="good_detail", last="x")])
    got = {r["mid"]: r["reached"] for r in VS.funnel(pages).collect()}
    assert got == {"a": 2, "b": 1}


# Routing and dimensions ---------------------------------------------------------

RULES = [
    ("user_info", "insert", "dim_user_info", "hbase", "id,name,b", None, " SALT_BUCKETS = 3"),
    ("user_info", "update", "dim_user_info", "hbase", "id,name,b", None, None),
    ("order_info", "insert", "dwd_order_info", "kafka", "id, name", None, None),
    ("cart_info", "insert", "dws_cart_add", "clickhouse", "id", None, None),
    ("coupon_info", "insert", "dim_coupon_info", "hbase", "", "code", None),
]
RULE_SCHEMA = ("source_table STRING, operate_type STRING, sink_table STRING, sink_type STRING, "
               "sink_columns STRING, sink_pk STRING, sink_extend STRING")


def change(table, kind, data, ts=1_777_852_800):
    return json.dumps({"database": "shop", "table": table, "type": kind, "ts": ts, "data": data})


def _routed(spark, values):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    return C.route_changes(C.valid_changes(raw_rows(spark, values)), rules, len(RULES))


def test_column_lists_are_split_once_a_rule(spark):
    plan = _routed(spark, [change("order_info", "insert", {"id": 1})])._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "map_filter" in line]
    assert filters and not any("split(" in line for line in filters)


def test_change_rejects(spark):
    raw = raw_rows(spark, ['{"type": "insert", "data": {"id": 1}}', change("t", "insert", None),
                           change("t", "insert", {}), '{"table": 5, "data": {"id": 1}}', "junk",
                           change("t", "insert", [1])])
    got = {r["seq"]: r["reason"] for r in C.change_rejects(raw).collect()}
    assert got == {1: "no_table", 2: "no_data", 3: "no_data", 4: "no_table", 5: "not_json", 6: "no_data"}


def test_routing_rewrites_bootstrap_and_prunes_columns(spark):
    routed = {r["seq"]: r for r in _routed(spark, [
        change("user_info", "bootstrap-insert", {"id": 1, "name": "x", "other": 2}),
        change("order_info", "insert", {"id": 1, "name": "x"}),
        change("cart_info", "insert", {"id": 1}),
        change("User_info", "insert", {"id": 1}),
        change("coupon_info", "insert", {"code": "c", "z": 1}),
    ]).collect()}
    assert set(routed) == {1, 2, 5}
    assert routed[1]["operate_type"] == "insert" and routed[1]["columns"] == ["id", "name"]
    assert routed[2]["columns"] == ["id"]
    assert routed[5]["columns"] == ["code", "z"]


def test_dimension_upserts_keep_absent_and_take_null(spark):
    routed = _routed(spark, [change("user_info", "insert", {"id": 1, "name": "a", "b": 7.0}),
                             change("user_info", "update", {"id": 1, "name": "c"}),
                             change("user_info", "update", {"id": 1, "b": None}),
                             change("user_info", "update", {"name": "no key"}),
                             change("coupon_info", "insert", {"code": "k1", "z": 12.50})])
    state = {(r["dim_table"], r["row_key"], r["column"]): r["value"]
             for r in D.final_state(D.dimension_changes(routed)).collect()}
    assert state == {("dim_user_info", "1", "id"): "1", ("dim_user_info", "1", "name"): "c",
                     ("dim_user_info", "1", "b"): None, ("dim_coupon_info", "k1", "code"): "k1",
                     ("dim_coupon_info", "k1", "z"): "12.5"}


def test_dimension_history_versions(spark):
    routed = _routed(spark, [change("user_info", "insert", {"id": 1, "name": "a"}, ts=10),
                             change("user_info", "update", {"id": 1, "name": "a"}, ts=20),
                             change("user_info", "update", {"id": 1, "name": "b"}, ts=30),
                             change("user_info", "update", {"id": 1, "b": None}, ts=40)])
    got = [(r["version"], r["valid_from"], r["valid_to"], r["change_seq"], dict(r["attrs"]))
           for r in D.history(D.dimension_changes(routed)).orderBy("version").collect()]
    assert got == [(1, 10, 30, 1, {"id": "1", "name": "a"}), (2, 30, 40, 3, {"id": "1", "name": "b"}),
                   (3, 40, None, 4, {"id": "1", "name": "b", "b": None})]


def test_rule_sets_must_be_non_empty_and_unambiguous(spark):
    with pytest.raises(RuleSetError):
        validate_rules(spark.createDataFrame([], RULE_SCHEMA))
    with pytest.raises(RuleSetError):
        validate_rules(spark.createDataFrame(RULES + [RULES[0]], RULE_SCHEMA))
    assert validate_rules(spark.createDataFrame(RULES, RULE_SCHEMA))[1] == len(RULES)


def test_lookup_miss_and_lowest_key(spark):
    dims = spark.createDataFrame([("2", "x", "b"), ("1", "x", "a"), ("3", "y", "c")], "row_key STRING, code STRING, v STRING")
    facts = spark.createDataFrame([(1, "x", "old"), (2, "z", "old"), (3, None, "old")], "id INT, code STRING, v STRING")
    got = {r["id"]: r["v"] for r in D.enrich(facts, dims, F.col("code"), {"v": "v"}, on="code").collect()}
    assert got == {1: "a", 2: "old", 3: "old"}
    probes = D.lookup(facts.select("id", "code"), F.col("code"), dims, ["v"], on="code")
    assert {r["id"]: (r["found"], r["v"]) for r in probes.collect()} == {1: (True, "a"), 2: (False, None),
                                                                         3: (False, None)}


# Orders ------------------------------------------------------------------------

def _orders(spark, line_offsets):
    base = "2026-05-04 10:00:00"
    base_sec = 1_777_888_800
    values = [change("order_info", "insert", {"id": "7", "order_statue": "1001", "create_time": base,
                                              "total_amount": 10.5})]
    for i, off in enumerate(line_offsets):
        t = dt.datetime.fromtimestamp(base_sec + off, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        values.append(change("order_detail", "insert", {"id": 100 + i, "order_id": 7, "create_time": t}))
    values.append(change("order_info", "insert", {"id": 8, "create_time": "2026-05-32 10:00:00"}))
    rules = spark.createDataFrame([
        ("order_info", "insert", "dwd_order_info", "kafka", "", None, None),
        ("order_detail", "insert", "dwd_order_detail", "kafka", "", None, None)], RULE_SCHEMA)
    return C.route_changes(C.valid_changes(raw_rows(spark, values)), rules, 2)


@pytest.mark.parametrize("band,pairs", [((-5, 5), 3), ((0, 0), 1)])
def test_interval_join_band_is_inclusive(spark, band, pairs):
    routed = _orders(spark, [-6, -5, 0, 5, 6])
    headers = O.accepted(O.parse_headers(routed))
    lines = O.accepted(O.parse_lines(routed))
    joined = O.interval_join(headers, lines, *band)
    assert joined.count() == pairs
    row = joined.first()
    assert row["order_status"] == "1001" and row["order_id"] == 7


def test_headers_with_impossible_dates_are_rejected(spark):
    rejects = {r["header_seq"]: r["reject"] for r in O.parse_headers(_orders(spark, [])).collect()}
    assert rejects == {1: None, 2: "bad_create_time"}


# Windows -----------------------------------------------------------------------

def test_region_windows_begin_on_even_minutes(spark):
    """Made-up accesses: on a window's first and last moment, repeated, and without a region."""
    start = 1_777_896_000_000  # 2026-05-04 12:00:00 UTC
    rows = [(start, "Harbour", "a"), (start + 119_999, "Harbour", "b"), (start + 120_000, "Harbour", "a"),
            (start + 120_000, "Harbour", "a"), (start + 130_000, "Valley", "c"), (start + 250_000, None, "d")]
    df = spark.createDataFrame(rows, "ms LONG, region STRING, user_id STRING").select(
        F.timestamp_millis("ms").alias("access_time"), "region", "user_id")
    got = sorted((r["region"] or "", r["win_start"].strftime("%H:%M"), r["win_end"].strftime("%H:%M"), r["pv"])
                 for r in region_pv_sql(spark, df, view="window_accesses").collect())
    assert got == [("", "12:04", "12:06", 0), ("Harbour", "12:00", "12:02", 2), ("Harbour", "12:02", "12:04", 2),
                   ("Valley", "12:02", "12:04", 1)]


# Numbers that no calendar holds ---------------------------------------------------

def test_time_keys_of_any_number(spark):
    from shoptide.functions import timekeys as T
    df = spark.createDataFrame([(1_777_896_000_000,), (1_777_896_000_000_000_000,), (-(2**63),), (None,)], "n LONG")
    ms = df.select(T.day_key(F.col("n")).alias("day"), T.utc_hour_of_millis(F.col("n")).alias("hour")).collect()
    assert [r["day"] for r in ms] == ["20260504", None, None, None]
    assert [r["hour"] is None for r in ms] == [False, True, True, True]
    seconds = df.select(T.seconds_to_date_text(F.col("n")).alias("d"), T.utc_hour_of_seconds(F.col("n")).alias("h")).collect()
    assert [tuple(r) for r in seconds] == [(None, None)] * 4


def test_a_dimension_row_without_the_wanted_columns_is_found(spark):
    from shoptide.operators.dimensions import dimension_rows, dimension_tables
    state = spark.createDataFrame([("dim_sku_info", "7", "sku_name", "Lamp")],
                                  "dim_table STRING, row_key STRING, column STRING, value STRING")
    assert [tuple(r) for r in dimension_rows(state, "dim_sku_info", ["price"]).collect()] == [("7", None)]
    assert dimension_tables(state, {"dim_sku_info": ["price"]})["dim_sku_info"].count() == 1


def test_a_future_event_time_stays_at_arrival(spark):
    from shoptide.streaming.jobs import _clock
    arrival = F.timestamp_millis(F.lit(1_000_000)).alias("ingest_time")
    df = spark.createDataFrame([(5,), (999_000,), (10**12,)], "ts LONG").select("ts", arrival)
    assert [r[0] for r in df.select(_clock(F.col("ts"), 10_000)).collect()] == [990_000, 999_000, 1_000_000]


def test_numbers_stay_as_written(spark):
    # Made-up messages written by hand, since Python would rewrite their numbers.
    data = r'{"id":7,"name":12.50,"b":{"x":[1e3,-0.0],"y":"a \"1.50\" \\"}}'
    changes = raw_rows(spark, ['{"table":"user_info","type":"insert","data":%s}' % data,
                               '{"table":"user_info","type":"update","data":{"id":7,"name":12345678901234567.89}}'])
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    rows = [r["text_data"] for r in C.with_text_data(C.route_changes(C.valid_changes(changes), rules)).orderBy("seq").collect()]
    assert rows[0] == {"id": "7", "name": "12.50", "b": r'{"x":[1e3,-0.0],"y":"a \"1.50\" \\"}'}
    assert rows[1]["name"] == "12345678901234567.89"

    page = '{"common":{"mid":"a","is_new":"1","v":1.10},"page":{"page_id":"p"},"x":[2.0,"3.0",true],"displays":[{"pos":1.0}],"ts":%d}'
    logs = L.repair_new_visitors(L.valid_logs(raw_rows(spark, [page % T0, page % (T0 + 86_400_000)])))
    first, second = logs.orderBy("seq").select(L.repaired_document(logs).alias("value")).collect()
    assert first["value"] == page % T0
    assert sorted(second["value"]) == sorted((page % (T0 + 86_400_000)).replace('"1"', '"0"')) and '"v":1.10' in second["value"]
    shown = L.display_documents(L.page_logs(logs)).first()["value"]
    assert json.loads(shown) == {"pos": 1.0, "page_id": "p"} and '"pos":1.0' in shown


def test_long_texts_are_quoted_without_a_deep_stack(spark):
    text = '{"a":"%s","b":[%s1.50]}' % ("x\\n" * 300_000, "true," * 200_000)
    rows = spark.createDataFrame([(text,)], "value STRING").select(V.quote_numbers(F.col("value")).alias("q"))
    row = rows.select(F.length("q").alias("n"), V.unquote_numbers(F.col("q")).alias("back")).first()
    assert row["n"] == len(text) + 3 and row["back"] == text


@pytest.mark.parametrize("report", [
    "device_retention", "bounce", "late_log_rows", "visitor_stats_window", "unique_visit", "page_sessions", "hourly_active_devices",
    "daily_bounce_rate", "new_visitor_daily", "conversion_funnel_daily", "device_profile"])
def test_log_reports_survive_any_time(spark, tmp_path, report):
    times = [T0, T0 + 5, 2**63 - 1, -2**63, 0, 10**17]
    raw_rows(spark, [log("a", ts, page="home", is_new="1") for ts in times]).write.parquet(f"{tmp_path}/base_log.parquet")
    assert getattr(log_reports, report)(spark, str(tmp_path)).collect() is not None


@pytest.mark.parametrize("report", ["replication_lag_hourly", "change_counts_hourly", "dim_history"])
def test_change_reports_survive_any_time(spark, tmp_path, report):
    spark.createDataFrame(RULES, RULE_SCHEMA).write.parquet(f"{tmp_path}/table_process.parquet")
    changes = [json.dumps({"table": "user_info", "type": "insert", "ts": ts, "data": {"id": i}})
               for i, ts in enumerate([1_777_852_800, 2**63 - 1, -2**63, 1_777_852_800 * 10**9])]
    raw_rows(spark, changes).write.parquet(f"{tmp_path}/base_db.parquet")
    assert getattr(change_reports, report)(spark, str(tmp_path)).collect() is not None
