"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from eventscope.operators import approx
from eventscope.plans import items, orders, traffic
from tests.reference import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def _within(est, exact):
    return abs(est - exact) <= max(1, 0.05 * exact)


def test_hourly_visitors(spark, base_dir):
    got = [r.asDict() for r in items.approx_hourly_unique_visitors_query(spark, base_dir).collect()]
    exact = {r.hour_start.replace(tzinfo=None): r for r in
             items.hourly_unique_visitors_query(spark, base_dir).collect()}
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["hour_start"].replace(tzinfo=None)]
        assert r["page_views"] == e.page_views
        assert _within(r["visitors"], e.visitors)


def test_item_daily_visitors(spark, base_dir):
    con = duck(base_dir)
    exact = {(d, i): (pv, v) for d, i, pv, v in con.sql(
        "SELECT CAST(make_timestamp(epoch_seconds * 1000000) AS DATE), item_id, count(*), "
        "count(DISTINCT user_id) FROM behavior_events WHERE behavior = 'pv' GROUP BY ALL").fetchall()}
    got = items.approx_item_daily_visitors_query(spark, base_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        pv, v = exact[(r.day, r.item_id)]
        assert r.page_views == pv and _within(r.visitors, v)


def test_minute_clients(spark, base_dir):
    con = duck(base_dir)
    exact = {m.replace(tzinfo=None): (n, c) for m, n, c in con.sql(
        f"SELECT date_trunc('minute', event_time), count(*), count(DISTINCT ip) "
        f"FROM ({traffic.INGEST_ACCESS_LOG_SQL}) GROUP BY ALL").fetchall()}
    got = traffic.approx_minute_clients_query(spark, base_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[r.minute_start.replace(tzinfo=None)]
        assert r.requests == n and _within(r.clients, c)


def _check_heavy_hitters(got, counts, total, eps, k):
    """``got``: ranked (key, cnt); ``counts``: exact counts of the group."""
    ranked = sorted(counts.values(), reverse=True)
    ck = ranked[k - 1] if len(ranked) >= k else 0
    assert len(got) == min(k, len(counts))
    keys = {key for key, _ in got}
    for key, cnt in got:
        assert counts.get(key, 0) <= cnt <= counts.get(key, 0) + eps * total
    for key, c in counts.items():
        if c > ck + eps * total:
            assert key in keys


def test_top_items_overall(spark, base_dir):
    con = duck(base_dir)
    counts = dict(con.sql("SELECT item_id, count(*) FROM behavior_events "
                          "WHERE behavior = 'pv' GROUP BY ALL").fetchall())
    rows = items.approx_top_items_overall_query(spark, base_dir).orderBy("rnk").collect()
    assert [r.rnk for r in rows] == list(range(1, len(rows) + 1))
    _check_heavy_hitters([(r.item_id, r.cnt) for r in rows], counts,
                         sum(counts.values()), 0.0001, 20)


def test_hot_urls_hourly(spark, base_dir):
    con = duck(base_dir)
    per_hour = {}
    for h, u, n in con.sql(f"SELECT date_trunc('hour', event_time), url, count(*) "
                           f"FROM ({traffic.INGEST_ACCESS_LOG_SQL}) GROUP BY ALL").fetchall():
        per_hour.setdefault(h.replace(tzinfo=None), {})[u] = n
    got = {}
    for r in traffic.approx_hot_urls_hourly_query(spark, base_dir).collect():
        got.setdefault(r.hour_start.replace(tzinfo=None), []).append((r.rnk, r.url, r.cnt))
    assert set(got) == set(per_hour)
    for h, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        counts = per_hour[h]
        _check_heavy_hitters([(u, c) for _, u, c in rows], counts,
                             sum(counts.values()), 0.001, 5)


def test_payment_delay_quantiles(spark, base_dir):
    con = duck(base_dir)
    delays = {}
    for d, x in con.sql(f"SELECT CAST(make_timestamp(create_seconds * 1000000) AS DATE), "
                        f"delay_seconds FROM ({orders.PAYMENT_DELAYS_SQL})").fetchall():
        delays.setdefault(d, []).append(x)
    got = orders.approx_payment_delay_quantiles_query(spark, base_dir).collect()
    assert {r.day for r in got} == set(delays)
    for r in got:
        xs = sorted(delays[r.day])
        n = len(xs)
        assert r.paid == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(rank - q * n) <= slack for rank in ranks)


def test_frequency_summary_merges_each_count_a_few_times(monkeypatch):
    rows, concat = [], pd.concat
    monkeypatch.setattr(approx, "MERGED_ROWS", 1000)
    monkeypatch.setattr(approx.pd, "concat", lambda parts: rows.append(sum(map(len, parts))) or concat(parts))
    batches = (pd.DataFrame({"g": 0, "k": range(100 * i, 100 * i + 100)}) for i in range(400))
    found = concat(list(approx._local_summary(["g"], "k", 0.0, 5)(batches)))
    assert len(found) == 40_000 and found["c"].sum() == 40_000
    assert sum(rows) < 5 * 40_000
