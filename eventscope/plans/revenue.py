"""Revenue of paid orders, and the marketing channels that bring visits and revenue.

``paid_revenue_job_query`` publishes revenue per hour and day, ``channel_revenue_job_query``
credits each paid web order to a channel, and ``channel_conversion_daily`` says how
visits of each channel end.  A session's channel is the first one that its events
name, ``'direct'`` if none does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.time import SECONDS_PER_DAY, hour_start, to_instant, utc_day
from eventscope.operators.keyed import floor_div, with_prior
from eventscope.operators.sequences import SUCCESS
from eventscope.plans.orders import ORDER_OUTCOMES_SQL, PAY, create_outcomes
from eventscope.session import new_path
from eventscope.sources.sinks import replace_days, save_table
from eventscope.sources.tables import order_events, session_events, shop_orders

DIRECT = "direct"
#: A visit without a channel of its own is credited to one at most this much earlier.
CREDIT_SECONDS = 7 * SECONDS_PER_DAY


# -- paid revenue ------------------------------------------------------------------

def first_payments(events: DataFrame) -> DataFrame:
    """Each paid order once, with the time of its earliest payment."""
    return (events.where(F.col("event_type") == PAY).groupBy("order_id")
            .agg(F.min("epoch_seconds").alias("pay_seconds")))


def paid_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid orders with their amount, null where unknown, and whether a create was paid in time."""
    in_time = (create_outcomes(events).where(F.col("status") == SUCCESS)
               .select("order_id").distinct().withColumn("in_time", F.lit(True)))
    return (first_payments(events)
            .join(orders.select("order_id", "amount_cents"), "order_id", "left")
            .join(in_time, "order_id", "left")
            .select("order_id", utc_day("pay_seconds").alias("day"), "pay_seconds", "amount_cents",
                    F.coalesce("in_time", F.lit(False)).alias("in_time")))


def revenue_by_period(paid: DataFrame) -> DataFrame:
    """One row per UTC hour and one per UTC day with a paid order; days are summed from their hours."""
    amount = F.col("amount_cents")
    hours = paid.groupBy("day", hour_start("pay_seconds").alias("hour")).agg(
        F.count("*").alias("paid_orders"), F.count_if(amount.isNull()).alias("unpriced_orders"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("revenue_cents"),
        F.coalesce(F.sum(F.when(F.col("in_time"), amount)), F.lit(0)).alias("in_time_revenue_cents"))
    day_start = to_instant(F.unix_date("day").cast("bigint") * SECONDS_PER_DAY)
    periods = hours.withColumn("_period", F.explode(F.array(
        F.struct(F.lit("hour").alias("grain"), F.col("hour").alias("period_start")),
        F.struct(F.lit("day").alias("grain"), day_start.alias("period_start")))))
    sums = ["paid_orders", "unpriced_orders", "revenue_cents", "in_time_revenue_cents"]
    return periods.groupBy("day", "_period").agg(*[F.sum(c).alias(c) for c in sums]).select(
        "day", "_period.*", *sums)


def publish_revenue(events: DataFrame, orders: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write revenue to ``path/revenue`` and the paid orders without a known amount to ``path/unpriced``.

    Every day with a payment in ``events`` is replaced in both tables, so a rerun with
    late events or corrected amounts counts nothing twice.  Returns both tables.
    """
    paid = save_table(events.sparkSession, paid_orders(events, orders), "paid_orders")
    days = events.where(F.col("event_type") == PAY).select(utc_day("epoch_seconds").alias("day"))
    unpriced = paid.where(F.col("amount_cents").isNull()).select("day", "order_id", "pay_seconds")
    return (replace_days(revenue_by_period(paid), days, f"{path}/revenue"),
            replace_days(unpriced, days, f"{path}/unpriced"))


# -- sessions and their channels -----------------------------------------------------

def _first_channel() -> Column:
    """The first channel that a group's events name, as a struct that a later ``min`` can merge."""
    return F.min(F.when(F.col("channel") != "", F.struct("epoch_seconds", "seq", "channel")))


def session_starts(events: DataFrame) -> DataFrame:
    """Each session once: start, the device of its first event and its channel."""
    return (events.groupBy("session_id")
            .agg(F.min(F.struct("epoch_seconds", "seq", "device_id")).alias("_first"), _first_channel().alias("_named"))
            .select("session_id", F.col("_first.epoch_seconds").alias("start_seconds"), "_first.device_id",
                    F.coalesce("_named.channel", F.lit(DIRECT)).alias("channel")))


def credited_sessions(sessions: DataFrame, within: int = CREDIT_SECONDS,
                      bucket_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Sessions with the channel that gets the credit for their orders.

    A direct session is credited to the channel of the device's latest earlier session
    that has one and started at most ``within`` seconds before.  The search is a running
    maximum over time buckets, so one very busy device spreads over tasks.
    """
    named = F.col("channel") != DIRECT
    # direct sessions sort first within a second, so that they only see earlier seconds
    found = with_prior(sessions.withColumn("_named", named), "device_id", ["start_seconds", "_named"],
                       floor_div(F.col("start_seconds"), bucket_seconds),
                       F.when(named, F.struct("start_seconds", "session_id", "channel")), out="_before")
    recent = F.col("_before.start_seconds") >= F.col("start_seconds") - within
    return found.select("session_id", F.when(named, F.col("channel")).otherwise(
        F.coalesce(F.when(recent, F.col("_before.channel")), F.lit(DIRECT))).alias("channel"))


def channel_revenue(sessions: DataFrame, events: DataFrame, orders: DataFrame,
                    within: int = CREDIT_SECONDS) -> DataFrame:
    """Paid web orders and their revenue per UTC day of payment and credited channel."""
    web = orders.where(F.col("session_id").isNotNull()).select("order_id", "session_id", "amount_cents")
    return (first_payments(events).join(web, "order_id")
            .join(credited_sessions(session_starts(sessions), within), "session_id")
            .groupBy(utc_day("pay_seconds").alias("day"), "channel")
            .agg(F.count("*").alias("orders"), F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("revenue_cents")))


def channel_conversion_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and channel, how many sessions bounce, fill a cart and order.

    Events are first reduced to one row per session and device.  All measures are
    minima and maxima, so events delivered twice change nothing.  A session counts on
    the row of its first device; the rows of other devices only add to ``devices``.
    """
    at = F.struct("epoch_seconds", "seq")
    parts = events.groupBy("session_id", "device_id").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), _first_channel().alias("_named"),
        *[F.max(F.col("action").eqNullSafe(action)).alias(action) for action in ("cart", "order")])
    sessions = parts.groupBy("session_id").agg(
        F.min(F.struct("_first", "device_id")).alias("_start"), F.max("_last").alias("_end"),
        F.coalesce(F.min("_named")["channel"], F.lit(DIRECT)).alias("channel"),
        F.max("cart").alias("cart"), F.max("order").alias("order"))
    start = F.col("_start._first")
    rows = parts.select("session_id", "device_id").join(sessions, "session_id").withColumn(
        "_main", F.col("device_id") == F.col("_start.device_id"))
    duration = F.col("_end.epoch_seconds") - start["epoch_seconds"]
    return (rows.groupBy(utc_day(start["epoch_seconds"]).alias("day"), "channel")
            .agg(F.count_if("_main").alias("sessions"), F.count_distinct("device_id").alias("devices"),
                 F.count_if(F.col("_main") & (start == F.col("_end"))).alias("bounced"),
                 F.count_if(F.col("_main") & F.col("cart")).alias("cart_sessions"),
                 F.count_if(F.col("_main") & F.col("order")).alias("order_sessions"),
                 F.avg(F.when(F.col("_main"), duration)).alias("avg_seconds"))
            .select("day", "channel", "sessions", "devices", "bounced", "cart_sessions", "order_sessions",
                    (F.col("order_sessions") / F.col("sessions")).alias("order_rate"), "avg_seconds"))


# -- queries -------------------------------------------------------------------------

def paid_revenue_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish revenue and unpriced orders of the order tables; returns the revenue."""
    revenue, _ = publish_revenue(order_events(spark, base_dir), shop_orders(spark, base_dir), new_path(spark, "revenue"))
    return revenue.drop("day")


def channel_revenue_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish revenue by day and channel; a rerun replaces every day with a payment."""
    events = order_events(spark, base_dir)
    days = events.where(F.col("event_type") == PAY).select(utc_day("epoch_seconds").alias("day"))
    return replace_days(channel_revenue(session_events(spark, base_dir), events, shop_orders(spark, base_dir)),
                        days, new_path(spark, "channel_revenue"))


def channel_conversion_daily_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel conversion of the session table."""
    return channel_conversion_daily(session_events(spark, base_dir))


PAID_REVENUE_SQL = f"""
WITH p AS (SELECT order_id, min(epoch_seconds) AS t FROM order_events WHERE event_type = 'pay' GROUP BY 1),
     s AS (SELECT DISTINCT order_id FROM ({ORDER_OUTCOMES_SQL}) WHERE status = 'success'),
     o AS (SELECT t, amount_cents AS amount, s.order_id IS NOT NULL AS in_time
           FROM p LEFT JOIN shop_orders USING (order_id) LEFT JOIN s USING (order_id)),
     g AS (SELECT * FROM o CROSS JOIN (VALUES ('hour', 3600), ('day', 86400)) AS u (grain, width))
SELECT grain, make_timestamp((t - ((t % width) + width) % width) * 1000000) AS period_start, count(*) AS paid_orders,
       count(*) FILTER (amount IS NULL) AS unpriced_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue_cents,
       CAST(coalesce(sum(amount) FILTER (in_time), 0) AS BIGINT) AS in_time_revenue_cents
FROM g GROUP BY ALL
"""

_SESSIONS = """
    e AS (SELECT DISTINCT * FROM session_events),
    n AS (SELECT session_id, arg_min(channel, (epoch_seconds, seq)) AS named FROM e WHERE channel <> '' GROUP BY 1),
    s AS (SELECT session_id, min(epoch_seconds) AS started, max(epoch_seconds) AS ended, count(*) AS events,
                 arg_min(device_id, (epoch_seconds, seq)) AS device_id, coalesce(any_value(named), 'direct') AS channel,
                 coalesce(bool_or(action = 'cart'), false) AS cart, coalesce(bool_or(action = 'order'), false) AS ordered
          FROM e LEFT JOIN n USING (session_id) GROUP BY 1)
"""

CHANNEL_REVENUE_SQL = f"""
WITH {_SESSIONS},
    c AS (SELECT s.session_id, CASE WHEN s.channel <> 'direct' THEN s.channel ELSE coalesce((
              SELECT arg_max(x.channel, (x.started, x.session_id)) FROM s x WHERE x.device_id = s.device_id
              AND x.channel <> 'direct' AND x.started < s.started AND x.started >= s.started - 604800), 'direct') END AS channel
          FROM s),
    p AS (SELECT order_id, min(epoch_seconds) AS t FROM order_events WHERE event_type = 'pay' GROUP BY 1)
SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS day, channel, count(*) AS orders,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS revenue_cents
FROM p JOIN shop_orders USING (order_id) JOIN c USING (session_id) GROUP BY ALL
"""

CHANNEL_CONVERSION_SQL = f"""
WITH {_SESSIONS},
    d AS (SELECT started, s.channel, e.device_id FROM s JOIN e USING (session_id)),
    v AS (SELECT CAST(make_timestamp(started * 1000000) AS DATE) AS day, channel, count(DISTINCT device_id) AS devices
          FROM d GROUP BY ALL),
    r AS (SELECT CAST(make_timestamp(started * 1000000) AS DATE) AS day, channel, count(*) AS sessions,
                 count(*) FILTER (events = 1) AS bounced, count(*) FILTER (cart) AS cart_sessions,
                 count(*) FILTER (ordered) AS order_sessions, avg(ended - started) AS avg_seconds FROM s GROUP BY ALL)
SELECT day, channel, sessions, devices, bounced, cart_sessions, order_sessions,
       order_sessions / sessions AS order_rate, avg_seconds FROM r JOIN v USING (day, channel)
"""
