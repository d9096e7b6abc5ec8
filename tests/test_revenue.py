"""Revenue, channels, recommendations and live payments over made-up visits and orders."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from eventscope.plans import recommend, revenue
from eventscope.sources import tables
from eventscope.streaming import payments, windows

DAY = 86_400


def test_a_rerun_replaces_its_days(spark, tmp_path):
    """Order 3 turns out to be paid a day earlier, which leaves its old day empty."""
    events = [(1, "create", 10, 0), (1, "pay", 20, 1), (1, "pay", 20, 1), (2, "pay", 4000, 2), (3, "pay", DAY + 5, 3), (4, "Pay", 6, 4)]
    orders = spark.createDataFrame([(1, None, None, 500, 0), (3, None, None, -20, 0)], tables.SHOP_ORDERS)
    path = str(tmp_path / "revenue")

    def publish(rows):
        sums, unpriced = revenue.publish_revenue(spark.createDataFrame(rows, tables.ORDER_EVENTS), orders, path)
        hours = sums.select("grain", F.unix_seconds("period_start"), "paid_orders", "unpriced_orders", "revenue_cents", "in_time_revenue_cents")
        return {tuple(r) for r in hours.collect()}, [r.order_id for r in unpriced.collect()]

    first_hours = {("hour", 0, 1, 0, 500, 500), ("hour", 3600, 1, 1, 0, 0)}
    sums, unpriced = publish(events)
    assert sums == first_hours | {("day", 0, 2, 1, 500, 500), ("hour", DAY, 1, 0, -20, 0), ("day", DAY, 1, 0, -20, 0)}
    assert unpriced == [2]
    for _ in range(2):
        sums, unpriced = publish([*events, (3, "pay", 7300, 5)])
        assert sums == first_hours | {("hour", 7200, 1, 0, -20, 0), ("day", 0, 3, 1, 480, 500)}
        assert unpriced == [2]


@pytest.mark.parametrize("bucket", [3, 40, DAY])
def test_credit_goes_to_the_latest_earlier_channel(spark, bucket):
    rnd = random.Random(bucket)
    sessions = [(k, rnd.randint(-30, 60), rnd.choice([1, 1, 1, 2, 3]), rnd.choice(["direct"] * 3 + ["ads", "email", "Direct"])) for k in range(300)]
    expected = {}
    for k, start, device, channel in sessions:
        before = [(s, other, c) for other, s, d, c in sessions if d == device and c != "direct" and start - 5 <= s < start]
        expected[k] = channel if channel != "direct" else max(before)[2] if before else "direct"
    df = spark.createDataFrame(sessions, "session_id bigint, start_seconds bigint, device_id bigint, channel string")
    got = revenue.credited_sessions(df, within=5, bucket_seconds=bucket).collect()
    assert len(got) == 300 and {r.session_id: r.channel for r in got} == expected


def _visits(rows):
    return [(s, d, None, channel, action, item, None, at, seq) for seq, (s, d, channel, action, item, at) in enumerate(rows)]


def test_sessions_past_midnight_and_on_two_devices(spark):
    rows = _visits([(1, 7, "", "view", 1, DAY - 10), (1, 8, "ads", "cart", 1, DAY + 10), (1, 7, "email", "order", None, DAY + 20),
                    (2, 7, None, "VIEW", 1, DAY - 5), (3, 9, "ads", None, 1, 5)])
    got = {tuple(r)[1:] for r in revenue.channel_conversion_daily(spark.createDataFrame(rows + rows, tables.SESSION_EVENTS)).collect()}
    assert got == {("ads", 2, 3, 1, 1, 1, 0.5, 15.0), ("direct", 1, 1, 1, 0, 0, 0.0, 0.0)}


def _recommended(spark, rows, **options):
    events = spark.createDataFrame(rows, tables.SESSION_EVENTS)
    found = {}
    for r in recommend.item_recommendations(events, until=1000, **options).orderBy("device_id", "rank").collect():
        found.setdefault(r.device_id, []).append(r)
    return events, found


def test_recommendations_are_new_ranked_and_as_many_as_exist(spark):
    """Devices prefer one of two groups of items; device 99 knows all items but one."""
    rnd, rows = random.Random(5), []
    for device in range(40):
        for k in range(8):
            rows.append((device, device, None, "view", rnd.randrange(30) + 100 * (device % 2), 10 * k))
        rows.append((device, device, None, "view", 500, 90))
    items = sorted({r[4] for r in rows})
    rows += [(99, 99, None, "view", item, 5) for item in items[1:]] + [(5, 5, None, "view", 999, 1000), (6, 6, None, "view", None, 1)]
    events, found = _recommended(spark, _visits(rows + rows[:50]))
    assert set(found) == {*range(40), 99} and [r.item_id for r in found[99]] == [items[0]]
    same_group = 0
    for device, best in found.items():
        own = {r[4] for r in rows if r[1] == device and r[5] < 1000}
        assert [r.rank for r in best] == list(range(1, len(best) + 1)) and len(best) == min(10, len(items) - len(own & set(items)))
        assert len({r.item_id for r in best}) == len(best) and not own & {r.item_id for r in best} and 999 not in {r.item_id for r in best}
        assert [r.score for r in best] == sorted((r.score for r in best), reverse=True)
        same_group += sum(r.item_id // 100 == device % 2 for r in best if device < 40)
    assert same_group > 350


def test_popular_items_fill_up_across_blocks_of_ranks(spark):
    """Device 1 knows the 150 most popular items and has no neighbours to learn from."""
    rows = [(d, d, None, "view", item, DAY * item) for d in (1, 2) for item in range(150)]
    rows += [(3, 3, None, "view", item, DAY * item) for item in range(150, 165)]
    events = spark.createDataFrame(_visits(rows), tables.SESSION_EVENTS)
    best = recommend.item_recommendations(events, until=DAY * 1000).where("device_id = 1").collect()
    assert len(best) == 10 and {r.item_id for r in best} <= set(range(150, 165)) and {r.score for r in best} == {0.0}


def test_candidates_are_told_apart_only_where_a_device_is(spark):
    events = spark.createDataFrame(_visits([(1, 1, None, "view", 7, 5), (2, 2, None, "view", 8, 5)]), tables.SESSION_EVENTS)
    plan = recommend.item_recommendations(events, until=1000)._jdf.queryExecution().executedPlan().toString()
    above, found, _ = plan.partition("Generate inline")
    assert found and "hashpartitioning(device_id" not in above


def test_no_visits_give_no_recommendations(spark):
    assert _recommended(spark, [])[1] == {}


def test_recommendations_beat_the_plain_list(spark, sf01):
    events = tables.session_events(spark, sf01)
    recommended = recommend.item_recommendations(events)
    quality = recommend.recommendation_quality(events, recommended).first()
    assert quality.hits >= 2 * quality.plain_hits > 0


def test_live_payments_across_splits_and_a_restart(spark, tmp_path):
    """Order 4 has no row, order 5's comes after the wait; order 2's payment is delivered twice."""
    paid = [[(1, "pay", 100, 1), (2, "pay", 110, 2)], [(2, "pay", 110, 2), (3, "create", 120, 3), (4, "pay", 130, 4)],
            [(5, "pay", 140, 5), (1, "pay", 150, 6)], [(-1, "pay", 10 ** 6, 7)]]
    placed = [[(2, 20, None, 200, 90)], [(1, None, None, 100, 95), (3, 30, None, 300, 95)], [(5, 50, None, 500, 900)], [(-2, None, None, None, 10 ** 6)]]
    folders = [str(tmp_path / name) for name in ("paid", "placed")]
    streams = []
    for folder, schema in zip(folders, (tables.ORDER_EVENTS, tables.SHOP_ORDERS)):
        os.makedirs(folder)
        streams.append(spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for part in (slice(0, 2), slice(2, 4)):  # the query ends after the first two files and goes on with the others
        for folder, schema, files in zip(folders, (tables.ORDER_EVENTS, tables.SHOP_ORDERS), (paid, placed)):
            for rows in files[part]:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        query = windows.start_append(payments.match_payments(*streams, wait="5 minutes", delay="20 minutes"), out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [
        (1, 1, 100, "matched", None, 100), (2, 2, 110, "matched", 20, 200), (4, 4, 130, "unknown_order", None, None),
        (5, 5, 140, "unknown_order", None, None), (6, 1, 150, "matched", None, 100)]
