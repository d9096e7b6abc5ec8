"""Golden cases: small inputs built here, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventscope.functions.report import ITEM_LABELS, leaderboard
from eventscope.plans import items, logins, orders, traffic
from eventscope.sources import access_log, behavior_csv, tables

BEHAVIOR_CSV = [
    "1,100,7,pv,1511658000",
    "2,100,7,pv,1511658010",
    "3,200,7,pv,1511658020",
    "4,300,8,pv,1511658030",
    "5,400,8,pv,1511658040",
    "6,400,8,buy,1511658050",
    "7,200,7,pv,1511658300",
]


def _lines(spark, lines, file="behavior/dt=2017-11-26/part-0.csv"):
    return spark.createDataFrame([(file, i + 1, l) for i, l in enumerate(lines)],
                                 tables.RAW_LINES)


def _utc(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp()) if ts.tzinfo is None else int(ts.timestamp())


def test_hot_items_from_csv(spark):
    typed = behavior_csv.ingest_behavior(_lines(spark, BEHAVIOR_CSV))
    events = typed.withColumn("epoch_seconds", F.unix_seconds("event_time"))
    rows = items.hot_items(events).orderBy("window_end", "rnk").collect()
    assert len(rows) == 37
    by_end = {}
    for r in rows:
        by_end.setdefault(_utc(r.window_end), []).append((r.item_id, r.cnt, r.rnk))
    first = 1511658300  # 2017-11-26 01:05 UTC
    assert by_end[first] == [(100, 2, 1), (200, 1, 2), (300, 1, 3)]
    for k in range(1, 12):
        assert by_end[first + 300 * k] == [(100, 2, 1), (200, 2, 2), (300, 1, 3)]
    assert by_end[first + 300 * 12] == [(200, 1, 1)]


def test_item_report_layout(spark):
    typed = behavior_csv.ingest_behavior(_lines(spark, BEHAVIOR_CSV))
    events = typed.withColumn("epoch_seconds", F.unix_seconds("event_time"))
    report = leaderboard(items.hot_items(events), "item_id", ITEM_LABELS) \
        .orderBy("window_end").first().report
    assert report == (
        "====================================\n"
        "时间: 2017-11-26 01:05:00.0\n"
        "No1:  商品ID=100  浏览量=2\n"
        "No2:  商品ID=200  浏览量=1\n"
        "No3:  商品ID=300  浏览量=1\n"
        "====================================\n\n")


def test_report_does_not_depend_on_session_zone(spark):
    typed = behavior_csv.ingest_behavior(_lines(spark, BEHAVIOR_CSV))
    events = typed.withColumn("epoch_seconds", F.unix_seconds("event_time"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        report = leaderboard(items.hot_items(events), "item_id", ITEM_LABELS) \
            .orderBy("window_end").first().report
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert "时间: 2017-11-26 01:05:00.0\n" in report


# Access-log sample line (a public demo log line) and offset variants.
LOG_SAMPLE = ("83.149.9.216 - - 17/05/2015:10:05:03 +0000 GET "
              "/presentations/logstash-monitorama-2013/images/kibana-search.png")


def test_access_log_sample(spark):
    df = _lines(spark, [LOG_SAMPLE, LOG_SAMPLE.replace("+0000", "+0800")], "access/x.log")
    rows = access_log.ingest_access_log(df).orderBy("line_no").collect()
    assert [r.ip for r in rows] == ["83.149.9.216"] * 2
    assert rows[0].user_id == "-" and rows[0].method == "GET"
    assert _utc(rows[0].event_time) == 1431857103
    assert _utc(rows[1].event_time) == 1431828303
    req = access_log.ingest_access_log(df.where("line_no = 1"))
    ends = sorted(_utc(r.window_end) for r in traffic.url_window_counts(req).collect())
    assert ends[0] == 1431857105 and ends[-1] == 1431857160 and len(ends) == 12


@pytest.mark.parametrize("line,reason", [
    ("", "too_few_fields"),
    ("user_id,item_id,category_id,behavior,timestamp", "bad_user_id"),
    ("1,2,3,pv", "too_few_fields"),
    ("u123,2,3,pv,1511658000", "bad_user_id"),
    ("1,12a7,3,pv,1511658000", "bad_item_id"),
    ("1,2,,pv,1511658000", "bad_category_id"),
    ("1,2,3000000000,pv,1511658000", "bad_category_id"),
    ("1,2,3,pv, 1511658000", "bad_time"),
    ("1,2,3,pv,1511658000000", "bad_time"),
    (" 1,2,3,pv,1511658000", "bad_user_id"),
    ("1,2,3,pv,1511658000,extra", None),
    ("+1,-2,3,,1511658000", None),
    ("99999999999999999999,2,3,pv,1", "bad_user_id"),
    ("1,2,3,pv,-62135596800", None),
    ("1,2,3,pv,-62135596801", "bad_time"),
    ("1,2,3,pv,253402300799", None),
    ("1,2,3,pv,253402300800", "bad_time"),
])
def test_behavior_line_checks(spark, line, reason):
    parsed = behavior_csv.parse_behavior_lines(_lines(spark, [line])).select("reason").first()
    assert parsed.reason == reason


@pytest.mark.parametrize("line,reason", [
    ("", "too_few_tokens"),
    ("1.2.3.4 - - 05/03/2026:10:00:00 +0000", "too_few_tokens"),
    ("1.2.3.4 - - 05/03/2026:10:00:00 +0000 GET", "too_few_tokens"),
    ("1.2.3.4 - - 05/03/2026:10:00:00 +0000 GET /a", None),
    ("1.2.3.4  - 05/03/2026:10:00:00 +0000 GET /a", None),
    ("1.2.3.4 - -  05/03/2026:10:00:00 +0000 GET /a", "bad_time"),
    ("1.2.3.4 - - 31/02/2026:10:00:00 +0000 GET /a", "bad_time"),
    ("1.2.3.4 - - 99/13/2026:10:00:00 +0000 GET /a", "bad_time"),
    ("1.2.3.4 - - 2026-03-05:10:00:00 +0000 GET /a", "bad_time"),
    ("1.2.3.4 - - 5/3/2026:10:00:00 +0000 GET /a", "bad_time"),
    ("1.2.3.4 - - 05/03/2026:10:00:00.123 +0000 GET /a", "bad_time"),
    ("1.2.3.4 - - 05/03/2026:24:00:00 +0000 GET /a", "bad_time"),
    ("1.2.3.4 - - 05/03/2026:23:59:60 +0000 GET /a", "bad_time"),
    ("1.2.3.4 - - 29/02/2024:23:59:59 +0000 GET /a", None),
    ("1.2.3.4 - - 05/03/2026:10:00:00 +08:00 GET /a", "bad_offset"),
    ("1.2.3.4 - - 05/03/2026:10:00:00 +1500 GET /a", "bad_offset"),
    ("1.2.3.4 - - 05/03/2026:10:00:00 -1460 GET /a", "bad_offset"),
    ("1.2.3.4 - - 05/03/2026:10:00:00 -1400 get /a?x=1 HTTP/1.1 200 5", None),
])
def test_access_log_line_checks(spark, line, reason):
    parsed = access_log.parse_access_log_lines(_lines(spark, [line], "access/x.log")).select("reason").first()
    assert parsed.reason == reason


def test_access_log_offset_sign(spark):
    rows = access_log.ingest_access_log(_lines(spark, [
        "a - - 05/03/2026:10:00:00 -0500 GET /a",
        "a - - 05/03/2026:10:00:00 +0530 GET /a",
    ], "access/x.log")).orderBy("line_no").collect()
    base = int(datetime(2026, 3, 5, 10, tzinfo=timezone.utc).timestamp())
    assert _utc(rows[0].event_time) == base + 5 * 3600
    assert _utc(rows[1].event_time) == base - 5 * 3600 - 1800


def _logins(spark, rows):
    """rows: (user, ip, type, seconds[, seq]); seq defaults to position."""
    out = [(r[0], r[1], r[2], r[3], r[4] if len(r) > 4 else i) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, tables.LOGIN_EVENTS)


F3 = [(1, "192.168.0.1", "fail", 1558430842), (1, "192.168.0.2", "fail", 1558430843),
      (1, "192.168.0.3", "fail", 1558430844), (2, "192.168.10.10", "success", 1558430845)]
F4 = [(1, "192.168.0.1", "fail", 1558430832)] + F3[1:]


def test_burst_sample(spark):
    rows = logins.login_fail_bursts(_logins(spark, F3)).collect()
    assert [(r.user_id, r.ip, r.event_type, r.epoch_seconds, r.fail_count) for r in rows] == \
        [(1, "192.168.0.1", "fail", 1558430842, 3)]
    rep = logins.login_fail_repeat(_logins(spark, F3)).collect()
    assert [(r.user_id, r.ip, r.epoch_seconds, r.fail_count) for r in rep] == \
        [(1, "192.168.0.1", 1558430842, 3)]


def test_pair_sample(spark):
    rows = logins.login_fail_pairs(_logins(spark, F4)).orderBy("seq").collect()
    assert [(r.user_id, r.ip, r.event_type) for r in rows] == [(1, "192.168.0.3", "fail")]


@pytest.mark.parametrize("events,burst,pair", [
    ([("fail", 0), ("fail", 2)], [0], []),
    ([("fail", 0), ("fail", 3)], [], []),
    ([("fail", 0), ("success", 1), ("fail", 1)], [0], []),
    ([("success", 0), ("fail", 2), ("fail", 3)], [], [3]),
    ([("fail", 0), ("fail", 1), ("fail", 2)], [0], [1, 2]),
])
def test_burst_and_pair_boundaries(spark, events, burst, pair):
    df = _logins(spark, [(7, "ip", t, s) for t, s in events])
    got_burst = sorted(r.epoch_seconds for r in logins.login_fail_bursts(df).collect())
    got_pair = sorted(r.epoch_seconds for r in logins.login_fail_pairs(df).collect())
    assert got_burst == burst
    assert got_pair == pair


def _orders(spark, rows):
    out = [(r[0], r[1], r[2], r[3] if len(r) > 3 else i) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, tables.ORDER_EVENTS)


def test_order_sample(spark):
    df = _orders(spark, [(1, "create", 1558430842), (1, "pay", 1558431848),
                         (2, "create", 1558430843), (2, "pay", 1558430844)])
    rows = orders.order_results(orders.create_outcomes(df)).orderBy("order_id").collect()
    assert [(r.order_id, r.status) for r in rows] == [(1, "timeout"), (2, "success")]


@pytest.mark.parametrize("events,outcomes,routed", [
    ([("create", 0), ("pay", 899)], ["success"], ["success"]),
    ([("create", 0), ("pay", 900)], ["timeout"], ["timeout"]),
    ([("create", 0)], ["timeout"], ["timeout"]),
    ([("pay", 0)], [], []),
    ([("create", 0), ("modify", 10), ("pay", 20)], ["interrupted"], []),
    ([("create", 0), ("create", 10), ("pay", 20)], ["interrupted", "success"], ["success"]),
    ([("create", 0), (None, 5), ("pay", 6)], ["interrupted"], []),
    ([("CREATE", 0), ("pay", 5)], [], []),
])
def test_order_boundaries(spark, events, outcomes, routed):
    df = _orders(spark, [(9, t, s) for t, s in events])
    out = orders.create_outcomes(df)
    assert [r.status for r in out.orderBy("epoch_seconds").collect()] == outcomes
    assert [r.status for r in orders.order_results(out).orderBy("create_seq").collect()] == routed


def test_repeated_create_follows_its_twin(spark):
    df = _orders(spark, [(5, "create", 0, 10), (5, "create", 0, 10), (5, "pay", 30, 11)])
    out = orders.create_outcomes(df).collect()
    assert sorted(r.status for r in out) == ["interrupted", "success"]
    status = orders.order_status(df).collect()
    assert [(r.status, r.create_seq) for r in status] == [("success", 10)]
