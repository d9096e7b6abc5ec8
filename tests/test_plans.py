"""Physical plans: filters reach the scan, top-N limits before the shuffle,
batch detectors stay on the JVM and never sort a whole key in one window."""

from __future__ import annotations

import re

import pytest

from eventscope.plans import items, logins, orders, traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_page_view_filter_reaches_the_scan(spark, sf001):
    plan = _plan(items.hot_items_query(spark, sf001))
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_seconds:bigint>" in plan


@pytest.mark.parametrize("query", [items.leaderboard_report_query, items.hot_items_by_behavior_query])
def test_rows_are_dealt_before_they_are_counted_per_item(spark, sf001, query):
    first, found, scanned = _plan(query(spark, sf001)).rpartition("Exchange hashpartitioning")
    assert found and "Aggregate" in first and "Aggregate" not in scanned


@pytest.mark.parametrize("query", [items.item_window_counts_query, items.hot_items_query])
def test_windows_are_summed_where_panes_are_fanned_out(spark, sf001, query):
    after, found, _ = _plan(query(spark, sf001)).partition("Generate explode")
    assert found and not re.search(r"hashpartitioning\([^)]*item_id", after)


def test_windows_are_summed_without_holding_them(spark, sf001):
    above, found, _ = _plan(items.item_window_counts_query(spark, sf001)).partition("Generate explode")
    assert found and "Aggregate" not in above and "Sort" not in above


def test_visitors_are_told_apart_for_ranked_items_only(spark, sf001):
    assert "Join" in _plan(items.top_items_daily_query(spark, sf001)).partition("user_id")[2].partition("Scan")[0]


def test_sessions_and_order_status_are_made_in_small_parts(spark, sf001):
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    for df in (items.user_sessions_query(spark, sf001), orders.order_status(orders.order_events(spark, sf001))):
        assert set(re.findall(r"hashpartitioning\([^)]*, (\d+)\)", _plan(df))) == {str(parts)}


def test_top_n_limits_before_the_shuffle(spark, sf001):
    for df in (items.hot_items_query(spark, sf001), traffic.hot_urls_query(spark, sf001)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan


def test_batch_detectors_run_without_python(spark, sf001):
    for df in (logins.login_fail_burst_query(spark, sf001),
               logins.login_fail_pair_query(spark, sf001),
               logins.login_fail_runs_query(spark, sf001),
               orders.sequence_match_query(spark, sf001),
               orders.order_status_merge_query(spark, sf001),
               traffic.late_log_lines_query(spark, sf001),
               items.hot_items_query(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "PythonUDF" not in plan


def test_keyed_windows_are_partitioned_by_key_and_bucket(spark, sf001):
    for df, bucket in ((logins.login_fail_burst_query(spark, sf001), "_b#"),
                       (orders.sequence_match_query(spark, sf001), "_bucket#"),
                       (logins.late_login_events_query(spark, sf001), "_bucket#")):
        opt = _optimized(df)
        # every window over events is partitioned by the key and a bucket,
        # never by the key alone
        assert re.search(r"windowspecdefinition\(\w+#\d+L?, " + bucket, opt)
        assert "SinglePartition" not in _plan(df)


def test_no_cross_join_or_cartesian_product(spark, sf001):
    for df in (items.top_items_overall_query(spark, sf001),
               items.approx_top_items_overall_query(spark, sf001),
               traffic.approx_hot_urls_hourly_query(spark, sf001),
               logins.account_attack_summary_query(spark, sf001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
