"""Every query with a reference statement returns exactly its rows."""

from __future__ import annotations

import pytest

from eventscope.plans import accounts, catalog, clients, ingest, items, logins, orders, revenue, traffic
from tests.reference import assert_same, duck

CASES = {
    "event_time": (items.event_time_query, items.EVENT_TIME_SQL),
    "user_sessions": (items.user_sessions_query, items.USER_SESSIONS_SQL),
    "user_retention": (items.user_retention_query, items.USER_RETENTION_SQL),
    "cart_abandonment": (items.cart_abandonment_query, items.CART_ABANDONMENT_SQL),
    "order_lifecycle_durations": (orders.order_lifecycle_durations_query, orders.ORDER_LIFECYCLE_DURATIONS_SQL),
    "payment_survival": (orders.payment_survival_query, orders.PAYMENT_SURVIVAL_SQL),
    "account_takeovers": (accounts.account_takeovers_query, accounts.ACCOUNT_TAKEOVERS_SQL),
    "login_to_purchase": (accounts.login_to_purchase_query, accounts.LOGIN_TO_PURCHASE_SQL),
    "bought_together": (catalog.bought_together_query, catalog.BOUGHT_TOGETHER_SQL),
    "trending_items": (catalog.trending_items_query, catalog.TRENDING_ITEMS_SQL),
    "item_category_history": (catalog.item_category_history_query, catalog.ITEM_CATEGORY_HISTORY_SQL),
    "periodic_clients": (clients.periodic_clients_query, clients.PERIODIC_CLIENTS_SQL),
    "paid_revenue_job": (revenue.paid_revenue_job_query, revenue.PAID_REVENUE_SQL),
    "channel_revenue_job": (revenue.channel_revenue_job_query, revenue.CHANNEL_REVENUE_SQL),
    "channel_conversion_daily": (revenue.channel_conversion_daily_query, revenue.CHANNEL_CONVERSION_SQL),
    "behavior_funnel_daily": (items.behavior_funnel_daily_query, items.BEHAVIOR_FUNNEL_DAILY_SQL),
    "filter_page_views": (items.filter_page_views_query, items.FILTER_PAGE_VIEWS_SQL),
    "item_window_counts": (items.item_window_counts_query, items.ITEM_WINDOW_COUNTS_SQL),
    "hot_items": (items.hot_items_query, items.HOT_ITEMS_SQL),
    "leaderboard_report": (items.leaderboard_report_query, items.LEADERBOARD_REPORT_SQL),
    "hot_items_job": (items.hot_items_job_query, items.HOT_ITEMS_JOB_SQL),
    "result_sink": (items.result_sink_query, items.RESULT_SINK_SQL),
    "hot_categories": (items.hot_categories_query, items.HOT_CATEGORIES_SQL),
    "hot_items_by_behavior": (items.hot_items_by_behavior_query, items.HOT_ITEMS_BY_BEHAVIOR_SQL),
    "hourly_behavior_counts": (items.hourly_behavior_counts_query, items.HOURLY_BEHAVIOR_COUNTS_SQL),
    "hourly_unique_visitors": (items.hourly_unique_visitors_query, items.HOURLY_UNIQUE_VISITORS_SQL),
    "top_items_daily": (items.top_items_daily_query, items.TOP_ITEMS_DAILY_SQL),
    "top_items_overall": (items.top_items_overall_query, items.TOP_ITEMS_OVERALL_SQL),
    "item_conversion_daily": (items.item_conversion_daily_query, items.ITEM_CONVERSION_DAILY_SQL),
    "user_daily_activity": (items.user_daily_activity_query, items.USER_DAILY_ACTIVITY_SQL),
    "item_category_conflicts": (items.item_category_conflicts_query, items.ITEM_CATEGORY_CONFLICTS_SQL),
    "behavior_events_invalid": (items.behavior_events_invalid_query, items.BEHAVIOR_EVENTS_INVALID_SQL),
    "ingest_behavior_csv": (ingest.ingest_behavior_csv_query, ingest.INGEST_BEHAVIOR_CSV_SQL),
    "behavior_bad_lines": (ingest.behavior_bad_lines_query, ingest.BEHAVIOR_BAD_LINES_SQL),
    "ingest_access_log": (ingest.ingest_access_log_query, ingest.INGEST_ACCESS_LOG_SQL),
    "access_log_bad_lines": (ingest.access_log_bad_lines_query, ingest.ACCESS_LOG_BAD_LINES_SQL),
    "url_window_counts": (traffic.url_window_counts_query, traffic.URL_WINDOW_COUNTS_SQL),
    "hot_urls": (traffic.hot_urls_query, traffic.HOT_URLS_SQL),
    "hot_urls_job": (traffic.hot_urls_job_query, traffic.HOT_URLS_JOB_SQL),
    "hot_client_ips": (traffic.hot_client_ips_query, traffic.HOT_CLIENT_IPS_SQL),
    "hourly_requests": (traffic.hourly_requests_query, traffic.HOURLY_REQUESTS_SQL),
    "late_log_lines": (traffic.late_log_lines_query, traffic.LATE_LOG_LINES_SQL),
    "login_fail_burst": (logins.login_fail_burst_query, logins.LOGIN_FAIL_BURST_SQL),
    "login_fail_burst_job": (logins.login_fail_burst_job_query, logins.LOGIN_FAIL_BURST_SQL),
    "ip_fail_burst": (logins.ip_fail_burst_query, logins.IP_FAIL_BURST_SQL),
    "login_fail_repeat": (logins.login_fail_repeat_query, logins.LOGIN_FAIL_REPEAT_SQL),
    "login_fail_pair": (logins.login_fail_pair_query, logins.LOGIN_FAIL_PAIR_SQL),
    "login_fail_pair_job": (logins.login_fail_pair_job_query, logins.LOGIN_FAIL_PAIR_SQL),
    "login_fail_runs": (logins.login_fail_runs_query, logins.LOGIN_FAIL_RUNS_SQL),
    "account_attack_summary": (logins.account_attack_summary_query, logins.ACCOUNT_ATTACK_SUMMARY_SQL),
    "login_events_dedupe": (logins.login_events_dedupe_query, logins.LOGIN_EVENTS_DEDUPE_SQL),
    "login_events_invalid": (logins.login_events_invalid_query, logins.LOGIN_EVENTS_INVALID_SQL),
    "late_login_events": (logins.late_login_events_query, logins.LATE_LOGIN_EVENTS_SQL),
    "hourly_login_outcomes": (logins.hourly_login_outcomes_query, logins.HOURLY_LOGIN_OUTCOMES_SQL),
    "ip_user_spread": (logins.ip_user_spread_query, logins.IP_USER_SPREAD_SQL),
    "typed_events": (orders.typed_events_query, orders.TYPED_EVENTS_SQL),
    "sequence_match": (orders.sequence_match_query, orders.SEQUENCE_MATCH_SQL),
    "order_outcomes": (orders.order_outcomes_query, orders.ORDER_OUTCOMES_SQL),
    "order_timeout_job": (orders.order_timeout_job_query, orders.ORDER_OUTCOMES_SQL),
    "order_paid": (orders.order_paid_query, orders.ORDER_PAID_SQL),
    "order_timeout": (orders.order_timeout_query, orders.ORDER_TIMEOUT_SQL),
    "payment_delays": (orders.payment_delays_query, orders.PAYMENT_DELAYS_SQL),
    "hourly_order_outcomes": (orders.hourly_order_outcomes_query, orders.HOURLY_ORDER_OUTCOMES_SQL),
    "orphan_payments": (orders.orphan_payments_query, orders.ORPHAN_PAYMENTS_SQL),
    "order_events_dedupe": (orders.order_events_dedupe_query, orders.ORDER_EVENTS_DEDUPE_SQL),
    "order_events_invalid": (orders.order_events_invalid_query, orders.ORDER_EVENTS_INVALID_SQL),
    "late_order_events": (orders.late_order_events_query, orders.LATE_ORDER_EVENTS_SQL),
    "open_orders_at": (orders.open_orders_at_query, orders.OPEN_ORDERS_AT_SQL),
    "order_status_merge": (orders.order_status_merge_query, orders.ORDER_STATUS_MERGE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(base_dir):
    return duck(base_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, base_dir, con, name):
    query, sql = CASES[name]
    assert_same(query(spark, base_dir), con, sql)
