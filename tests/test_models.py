"""Randomised histories checked against small plain-Python models.

Histories have many tied timestamps, exact repeats, unknown and null event
types and one hot key.  Bucket widths are tiny so that the skew-safe scans
stitch many buckets together.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventscope.operators.bursts import detect_bursts
from eventscope.operators.keyed import floor_div, with_next, with_prior
from eventscope.operators.sequences import match_sequence
from eventscope.operators.windows import panes_to_windows, window_spec
from eventscope.sources import tables

TYPES = ["fail", "fail", "fail", "success", "FAIL", None, "logout"]


def history(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        user = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)
        t = rnd.randint(-20, 120)
        seq += 1
        row = (user, rnd.choice(["a", "b", None]), rnd.choice(TYPES), t, seq)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    return rows


def burst_model(rows, horizon, min_count):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    out = set()
    for key, evs in by_key.items():
        evs.sort(key=lambda r: (r[3], r[4]))
        timers, buf = [], []

        def fire(limit):
            nonlocal buf
            for t in sorted(set(x for x in timers if x <= limit)):
                if len(buf) >= min_count:
                    f = buf[0]
                    out.add((key, f[1], f[2], f[3], f[4], len(buf), t))
                buf = []
            timers[:] = [x for x in timers if x > limit]

        for e in evs:
            fire(e[3] - 1)
            if e[2] == "fail":
                buf.append(e)
            timers.append(e[3] + horizon)
        fire(float("inf"))
    return out


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("horizon,bucket", [(2, 3), (2, 86400), (5, 5), (7, 4)])
def test_bursts_match_timer_model(spark, seed, horizon, bucket):
    rows = history(seed)
    df = spark.createDataFrame(rows, tables.LOGIN_EVENTS)
    got = detect_bursts(df, "user_id", "epoch_seconds", F.col("event_type") == "fail",
                        ["seq", "ip", "event_type"], horizon=horizon, min_count=2,
                        bucket_seconds=bucket)
    got = {(r.user_id, r.first.ip, r.first.event_type, r.first.epoch_seconds,
            r.first.seq, r.fail_count, r.flush_at) for r in got.collect()}
    assert got == burst_model(rows, horizon, 2)


def _sorted_by_key(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for evs in by_key.values():
        evs.sort(key=lambda r: (r[3], r[4]))
    return by_key


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("bucket", [1, 4, 60, 3600])
def test_next_event_matches_model(spark, seed, bucket):
    rows = history(seed)
    df = spark.createDataFrame(rows, tables.LOGIN_EVENTS)
    got = with_next(df, "user_id", "epoch_seconds", "seq", ["event_type"],
                    bucket_seconds=bucket)
    got = [(r.user_id, r.seq, r.epoch_seconds, r.next_seq, r.next_epoch_seconds,
            r.next_event_type) for r in got.collect()]
    expected = []
    for key, evs in _sorted_by_key(rows).items():
        for i, e in enumerate(evs):
            n = evs[i + 1] if i + 1 < len(evs) else None
            expected.append((key, e[4], e[3], n and n[4], n and n[3], n and n[2]))
    key = lambda x: tuple((v is None, "" if v is None else v) for v in x)
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("seed", range(6))
def test_sequence_outcomes_match_model(spark, seed):
    rnd = random.Random(100 + seed)
    kinds = ["create", "pay", "modify", "CREATE", None, "pay", "create"]
    rows, seq = [], 0
    for _ in range(250):
        seq += 1
        row = (rnd.randint(1, 5), rnd.choice(kinds), rnd.randint(0, 4000), seq)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    df = spark.createDataFrame(rows, tables.ORDER_EVENTS)
    got = match_sequence(df, "order_id", F.col("event_type") == "create",
                         F.col("event_type") == "pay", 900, bucket_seconds=300)
    got = sorted((r.order_id, r.seq, r.status) for r in got.collect())
    expected = []
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for key, evs in by_key.items():
        evs.sort(key=lambda r: (r[2], r[3]))
        for i, e in enumerate(evs):
            if e[1] != "create":
                continue
            n = evs[i + 1] if i + 1 < len(evs) else None
            if n is None or n[2] - e[2] >= 900:
                s = "timeout"
            elif n[1] == "pay":
                s = "success"
            else:
                s = "interrupted"
            expected.append((key, e[3], s))
    assert got == sorted(expected)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("width", [1, 7, 10 ** 6])
def test_prior_max_and_sum_match_model(spark, seed, width):
    rows = history(seed)
    df = spark.createDataFrame(rows, tables.LOGIN_EVENTS)
    mx = with_prior(df, "user_id", ["seq"], floor_div(F.col("seq"), width),
                    F.col("epoch_seconds"), how="max", out="m")
    # Rows tied on the whole order are exact copies and may see each other, so
    # compare what the late-event reports use: how far a row is behind.
    got = [(r.user_id, r.seq, r.m - r.epoch_seconds if r.m is not None and r.m > r.epoch_seconds
            else None) for r in mx.collect()]
    expected = []
    for r in rows:
        earlier = [x[3] for x in rows if x[0] == r[0] and x[4] < r[4]]
        m = max(earlier) if earlier else None
        expected.append((r[0], r[4], m - r[3] if m is not None and m > r[3] else None))
    key = lambda x: tuple((v is None, 0 if v is None else v) for v in x)
    assert sorted(got, key=key) == sorted(expected, key=key)

    sm = with_prior(df, "user_id", ["epoch_seconds", "seq"],
                    floor_div(F.col("epoch_seconds"), width),
                    F.when(F.col("event_type") == "fail", 0).otherwise(1),
                    how="sum", out="s", inclusive=True)
    got = sorted((r.user_id, r.seq, r.epoch_seconds, r.s) for r in sm.collect())
    expected = []
    for key_, evs in _sorted_by_key(rows).items():
        run = 0
        for e in evs:
            run += 0 if e[2] == "fail" else 1
            expected.append((key_, e[4], e[3], run))
    assert got == sorted(expected)


@pytest.mark.parametrize("size, slide", [(12, 3), (7, 3), (5, 5), (2, 6)])
def test_running_sums_equal_a_count_of_each_window(spark, size, slide):
    rnd = random.Random(size)
    pane = window_spec(size, slide)[2]
    panes = {(rnd.choice(["a", "b", None]), rnd.randrange(-40, 80) // pane * pane): rnd.randint(1, 4) for _ in range(60)}
    expected = defaultdict(lambda: [0, 0])
    for (key, start), n in panes.items():
        ends = [e for e in range(-60, 120) if e % slide == 0 and start < e <= start + size]
        for k, e in enumerate(ends):
            expected[key, e][0] += n
            expected[key, e][1] += n * (k == 0)
    df = spark.createDataFrame([(*k, n) for k, n in panes.items()], "key string, pane_start bigint, pane_cnt bigint")
    found = panes_to_windows(df, "key", size, slide, on_time="early").select("key", F.unix_seconds("window_end"), "cnt", "early")
    assert {(r[0], r[1]): [r[2], r[3]] for r in found.collect()} == dict(expected)
