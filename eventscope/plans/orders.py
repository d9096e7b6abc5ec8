"""Order life-cycle analytics: create-then-pay matching and its reports.

Every create (``event_type`` exactly ``'create'``) gets one outcome from the
very next event of its order, ordered by ``(epoch_seconds, seq)``: a ``pay``
less than 15 minutes later is a ``success``, another event first is
``interrupted``, and no next event within the bound is a ``timeout``.  The
input is complete, so creates still open at its end time out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.time import hour_start, to_instant, utc_day
from eventscope.operators.approx import approx_quantiles
from eventscope.operators.keyed import finer, floor_div, time_buckets, with_next, with_prior
from eventscope.operators.quality import not_in, quarantine
from eventscope.operators.sequences import (
    INTERRUPTED, SUCCESS, TIMEOUT, match_sequence)
from eventscope.session import new_path
from eventscope.sources.sinks import read_if_exists, save_table, write_deduplicated, write_partitions
from eventscope.sources.tables import order_events

CREATE, PAY = "create", "pay"
# The life-cycle events an order may have.
ORDER_EVENT_TYPES = ["create", "pay", "modify", "cancel"]
PAY_WITHIN_SECONDS = 900


def is_type(t: str) -> Column:
    return F.col("event_type").eqNullSafe(t)


def typed_order_events(events: DataFrame) -> DataFrame:
    """Order events with an event-time instant; nothing dropped or fixed."""
    return events.select("order_id", "event_type",
                         to_instant("epoch_seconds").alias("event_time"), "seq")


def create_outcomes(events: DataFrame, within: int = PAY_WITHIN_SECONDS) -> DataFrame:
    """One row per create: its outcome and the next event of its order."""
    m = match_sequence(events, "order_id", is_type(CREATE), is_type(PAY), within,
                       payload=["event_type"])
    return m.select("order_id", "seq", "epoch_seconds", "status",
                    F.col("next_seq"), F.col("next_event_type").alias("next_type"),
                    F.col("gap").alias("gap_seconds"))


def order_results(outcomes: DataFrame) -> DataFrame:
    """Paid and timed-out creates (interrupted ones yield nothing)."""
    return (outcomes.where(F.col("status").isin(SUCCESS, TIMEOUT))
                    .select("order_id", "status", F.col("seq").alias("create_seq"),
                            F.when(F.col("status") == SUCCESS, F.col("next_seq"))
                             .alias("pay_seq")))


def route_order_results(results: DataFrame, path: str) -> tuple[str, str]:
    """Write paid and timed-out orders to two outputs in one pass.

    The table is partitioned by ``status``; each output is one partition
    folder, and re-writing replaces the statuses present.
    """
    write_partitions(results, path, ["status"])
    return f"{path}/status={SUCCESS}", f"{path}/status={TIMEOUT}"


def payment_delays(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("status") == SUCCESS)
                    .select("order_id", F.col("seq").alias("create_seq"),
                            F.col("next_seq").alias("pay_seq"),
                            F.col("epoch_seconds").alias("create_seconds"),
                            F.col("gap_seconds").alias("delay_seconds")))


def approx_payment_delay_quantiles(outcomes: DataFrame) -> DataFrame:
    delays = payment_delays(outcomes)
    q = approx_quantiles("delay_seconds", [0.5, 0.9, 0.99])
    return (delays.groupBy(utc_day("create_seconds").alias("day"))
                  .agg(F.count(F.lit(1)).alias("paid"), q.alias("_q"))
                  .select("day", "paid", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def hourly_order_outcomes(outcomes: DataFrame) -> DataFrame:
    s = F.col("status")
    out = (outcomes.groupBy(hour_start("epoch_seconds").alias("hour_start"))
                   .agg(F.count(F.lit(1)).alias("creates"),
                        F.count_if(s == SUCCESS).alias("paid"),
                        F.count_if(s == TIMEOUT).alias("timed_out"),
                        F.count_if(s == INTERRUPTED).alias("interrupted")))
    return out.withColumn("timeout_rate", F.col("timed_out") / F.col("creates"))


def orphan_payments(events: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Pays with no create of the same order before them."""
    bucketed = time_buckets(events, "epoch_seconds", bucket_seconds)
    scanned = with_prior(bucketed, "order_id", ["epoch_seconds", "seq"], F.col("_bucket"),
                         F.when(is_type(CREATE), 1).otherwise(0), how="sum",
                         out="_creates_before")
    return (scanned.where(is_type(PAY) & (F.col("_creates_before") == 0))
                   .select("order_id", "seq", "epoch_seconds"))


def late_order_events(events: DataFrame, bucket_seqs: int = 1_000_000) -> DataFrame:
    scanned = with_prior(events, "order_id", ["seq"],
                         floor_div(F.col("seq"), bucket_seqs),
                         F.col("epoch_seconds"), how="max", out="_m")
    return (scanned.where(F.col("_m") > F.col("epoch_seconds"))
                   .select("order_id", "seq", "event_type", "epoch_seconds",
                           (F.col("_m") - F.col("epoch_seconds")).alias("behind_seconds")))


def order_events_invalid(events: DataFrame) -> DataFrame:
    return quarantine(events, [
        ("null_event_type", F.col("event_type").isNull()),
        ("unknown_event_type", not_in(F.col("event_type"), ORDER_EVENT_TYPES)),
    ])


def open_orders_at(events: DataFrame, at: int, within: int = PAY_WITHIN_SECONDS) -> DataFrame:
    """Creates still waiting at ``at``: the last event of their order so far
    and less than ``within`` seconds old.

    An order whose last event is older has none in that time, so only the events
    of that time are read, and each order's last one is found by an aggregate.
    """
    t = F.col("epoch_seconds")
    last = (events.where((t <= at) & (t > at - within)).groupBy("order_id")
                  .agg(F.max(F.struct("epoch_seconds", "seq", "event_type")).alias("_last")))
    return (last.where(F.col("_last.event_type") == CREATE)
                .select("order_id", F.col("_last.seq").alias("create_seq"),
                        F.col("_last.epoch_seconds").alias("create_seconds"),
                        (F.col("_last.epoch_seconds") + within).alias("deadline_seconds")))


# -- current status per order, merged batch by batch -------------------------

# An order's status takes several sorts and sums at once, so it is worked out in this many times the tasks of a shuffle.
STATUS_TASKS = 8


def order_status(events: DataFrame, within: int = PAY_WITHIN_SECONDS) -> DataFrame:
    """One row per order with a create: outcome of its last create, that
    create's seq and the order's latest event time.

    Events are dealt by order once, in small parts, and stay there for all steps."""
    events = finer(events, STATUS_TASKS, "order_id")
    outcomes = match_sequence(events, "order_id", is_type(CREATE), is_type(PAY), within)
    # Of exact copies of the last create, the later one is the copy whose next
    # event is not its own twin.
    later_copy = F.coalesce(F.col("next_seq") != F.col("seq"), F.lit(True))
    last_create = (outcomes.groupBy("order_id")
                           .agg(F.max(F.struct("epoch_seconds", "seq",
                                               later_copy.alias("later"), "status"))
                                 .alias("_last")))
    last_event = events.groupBy("order_id").agg(
        F.max("epoch_seconds").alias("last_event_seconds"))
    return (last_create.join(last_event, "order_id")
                       .select("order_id", F.col("_last.status").alias("status"),
                               F.col("_last.seq").alias("create_seq"),
                               "last_event_seconds"))


def merge_order_batch(spark: SparkSession, batch: DataFrame, batch_id: int,
                      history_path: str, status_path: str,
                      within: int = PAY_WITHIN_SECONDS) -> str:
    """Upsert one batch of order events into the current-status table.

    The batch is stored in the event history under its ``batch_id``.  Orders it
    touches are re-evaluated from their history up to this batch, so late events
    correct earlier outcomes; other orders keep their rows from the newest version
    with a smaller id.  Each merge writes the version of its own id and returns
    its path, and never reads what it writes, so that a replay after a restart
    gives the same version again.
    """
    write_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                     history_path, ["batch_id"])
    history = spark.read.parquet(history_path).where(F.col("batch_id") <= batch_id)
    touched = (history.where(F.col("batch_id") == batch_id).select("order_id").distinct())
    merged = order_status(history.drop("batch_id").join(touched, "order_id", "left_semi"), within)
    versions = read_if_exists(spark, status_path)
    if versions is not None:
        before = versions.where(F.col("version") < batch_id)
        newest = before.agg(F.max("version")).first()[0]
        if newest is not None:
            kept = before.where(F.col("version") == newest).drop("version")
            merged = kept.join(touched, "order_id", "left_anti").unionByName(merged)
    path = f"{status_path}/version={batch_id}"
    merged.write.mode("overwrite").parquet(path)
    return path


# -- life cycle of each order -------------------------------------------------

def order_lifecycle_durations(events: DataFrame) -> DataFrame:
    """Per order, seconds from its first create to what follows it: the first pay,
    the first cancel and the last event, and how many modifications follow."""
    rows = events.select("order_id", "event_type", "epoch_seconds", "seq").distinct()
    at = F.struct("epoch_seconds", "seq")
    created = (rows.where(F.col("event_type") == CREATE).groupBy("order_id")
                   .agg(F.min(at).alias("_created")))
    start = F.col("_created.epoch_seconds")

    def first_after(t: str) -> Column:
        return F.min(F.when(F.col("event_type") == t, F.col("epoch_seconds"))) - F.first(start)

    return (rows.join(created, "order_id").where(at >= F.col("_created"))
                .groupBy("order_id")
                .agg(F.first(start).alias("create_seconds"),
                     first_after(PAY).alias("pay_after_seconds"),
                     first_after("cancel").alias("cancel_after_seconds"),
                     (F.max("epoch_seconds") - F.first(start)).alias("last_after_seconds"),
                     F.count_if(F.col("event_type") == "modify").alias("modifies")))


def order_lifecycle_durations_query(spark, base_dir):
    return order_lifecycle_durations(order_events(spark, base_dir))


# -- how long orders wait for payment ------------------------------------------

#: Waits are multiplied up in ranges of an hour, then from range to range.
SURVIVAL_BUCKET_SECONDS = 3600


def payment_survival(events: DataFrame, bucket_seconds: int = SURVIVAL_BUCKET_SECONDS) -> DataFrame:
    """Share of orders still unpaid after each waiting time (the Kaplan-Meier estimate).

    An order waits from its first create to the first pay or cancel after it.  A cancel,
    or the end of the data for orders without either, ends the wait without a payment:
    the order counts among those at risk up to then and says nothing about later.
    Orders are first counted per second of waiting.  The running sums and products over
    those counts are stitched together from ranges of waits, so none runs in one task.
    """
    at = F.struct("epoch_seconds", "seq")
    created = (events.where(F.col("event_type") == CREATE).groupBy("order_id").agg(F.min(at).alias("_created")))
    ended = (events.where(F.col("event_type").isin(PAY, "cancel")).join(created, "order_id").where(at > F.col("_created"))
             .groupBy("order_id").agg(F.min(F.struct("epoch_seconds", "seq", "event_type")).alias("_end")))
    last = events.agg(F.max("epoch_seconds")).first()[0]
    wait = F.coalesce("_end.epoch_seconds", F.lit(last).cast("bigint")) - F.col("_created.epoch_seconds")
    waits = (created.join(ended, "order_id", "left")
             .groupBy(wait.alias("after_seconds"))
             .agg(F.count("*").alias("_ended"), F.count_if(F.col("_end.event_type").eqNullSafe(PAY)).alias("paid"))
             .withColumn("_range", floor_div(F.col("after_seconds"), bucket_seconds)))
    later = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = (waits.groupBy("_range").agg(F.sum("_ended").alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_beyond")))
    longest_first = Window.partitionBy("_range").orderBy(F.col("after_seconds").desc())
    paid = (waits.join(beyond, "_range")
            .withColumn("at_risk", F.sum("_ended").over(longest_first) + F.col("_beyond"))
            .where("paid > 0").withColumn("_stay", 1 - F.col("paid") / F.col("at_risk")))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (paid.groupBy("_range").agg(F.product("_stay").alias("_all"))
              .select("_range", F.coalesce(F.product("_all").over(earlier), F.lit(1.0)).alias("_before")))
    return paid.join(before, "_range").select(
        "after_seconds", "at_risk", "paid",
        (F.product("_stay").over(Window.partitionBy("_range").orderBy("after_seconds")) * F.col("_before")).alias("unpaid_share"))


def payment_survival_query(spark, base_dir):
    return payment_survival(order_events(spark, base_dir))


PAYMENT_SURVIVAL_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events),
     c AS (SELECT order_id, min((epoch_seconds, seq)) AS created FROM e WHERE event_type = 'create' GROUP BY 1),
     x AS (SELECT order_id, min((epoch_seconds, seq, event_type)) AS ended FROM e JOIN c USING (order_id)
           WHERE event_type IN ('pay', 'cancel') AND (epoch_seconds, seq) > created GROUP BY 1),
     w AS (SELECT coalesce(ended[1], (SELECT max(epoch_seconds) FROM e)) - created[1] AS after_seconds,
                  coalesce(ended[3] = 'pay', false) AS is_paid FROM c LEFT JOIN x USING (order_id)),
     n AS (SELECT after_seconds, count(*) AS n, count(*) FILTER (is_paid) AS paid FROM w GROUP BY 1),
     r AS (SELECT after_seconds, paid, CAST(sum(n) OVER (ORDER BY after_seconds DESC) AS BIGINT) AS at_risk FROM n)
SELECT after_seconds, at_risk, paid, product(1 - paid / at_risk) OVER (ORDER BY after_seconds) AS unpaid_share
FROM r WHERE paid > 0
"""


# -- queries -----------------------------------------------------------------

def _outcomes(spark, base_dir):
    return create_outcomes(order_events(spark, base_dir))


def typed_events_query(spark, base_dir):
    return typed_order_events(order_events(spark, base_dir))


def sequence_match_query(spark, base_dir):
    return _outcomes(spark, base_dir)


def order_outcomes_query(spark, base_dir):
    return order_results(_outcomes(spark, base_dir))


def order_timeout_job_query(spark, base_dir):
    """The order job: paid and timed-out orders routed to two outputs."""
    path = new_path(spark, "order_results")
    results = order_results(_outcomes(spark, base_dir))
    route_order_results(results, path)
    return spark.read.schema(results.schema).parquet(path).select("order_id", "status", "create_seq", "pay_seq")


def order_paid_query(spark, base_dir):
    return order_results(_outcomes(spark, base_dir)).where(F.col("status") == SUCCESS)


def order_timeout_query(spark, base_dir):
    return order_results(_outcomes(spark, base_dir)).where(F.col("status") == TIMEOUT)


def payment_delays_query(spark, base_dir):
    return payment_delays(_outcomes(spark, base_dir))


def approx_payment_delay_quantiles_query(spark, base_dir):
    return approx_payment_delay_quantiles(_outcomes(spark, base_dir))


def hourly_order_outcomes_query(spark, base_dir):
    return hourly_order_outcomes(_outcomes(spark, base_dir))


def orphan_payments_query(spark, base_dir):
    return orphan_payments(order_events(spark, base_dir))


def order_events_dedupe_query(spark, base_dir):
    """Exactly-once copy of the order events, written to a table."""
    return write_deduplicated(order_events(spark, base_dir), new_path(spark, "order_events_dedupe"))


def order_events_invalid_query(spark, base_dir):
    return save_table(spark, order_events_invalid(order_events(spark, base_dir)),
                      "order_events_quarantine")


def late_order_events_query(spark, base_dir):
    return late_order_events(order_events(spark, base_dir))


# Moment of the open-orders snapshot: 2026-03-05 12:00:00 UTC.
OPEN_ORDERS_AT = 1772712000


def open_orders_at_query(spark, base_dir):
    return open_orders_at(order_events(spark, base_dir), OPEN_ORDERS_AT)


def order_status_merge_query(spark, base_dir):
    """Merge the whole order table as one batch into a fresh status table."""
    root = new_path(spark, "order_status")
    version = merge_order_batch(spark, order_events(spark, base_dir), 0,
                                f"{root}/history", f"{root}/status")
    return spark.read.parquet(version)


# -- reference SQL (DuckDB, tables as views under their names) ---------------

SEQUENCE_MATCH_SQL = """
WITH n AS (
  SELECT *, lead(seq) OVER w AS next_seq, lead(event_type) OVER w AS next_type,
         lead(epoch_seconds) OVER w - epoch_seconds AS gap_seconds
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY epoch_seconds, seq))
SELECT order_id, seq, epoch_seconds,
       CASE WHEN gap_seconds IS NULL OR gap_seconds >= 900 THEN 'timeout'
            WHEN next_type = 'pay' THEN 'success' ELSE 'interrupted' END AS status,
       next_seq, next_type, gap_seconds
FROM n WHERE event_type = 'create'
"""

ORDER_OUTCOMES_SQL = f"""
SELECT order_id, status, seq AS create_seq, CASE WHEN status = 'success' THEN next_seq END AS pay_seq
FROM ({SEQUENCE_MATCH_SQL}) WHERE status IN ('success', 'timeout')
"""

ORDER_PAID_SQL = f"SELECT * FROM ({ORDER_OUTCOMES_SQL}) WHERE status = 'success'"
ORDER_TIMEOUT_SQL = f"SELECT * FROM ({ORDER_OUTCOMES_SQL}) WHERE status = 'timeout'"

PAYMENT_DELAYS_SQL = f"""
SELECT order_id, seq AS create_seq, next_seq AS pay_seq, epoch_seconds AS create_seconds,
       gap_seconds AS delay_seconds
FROM ({SEQUENCE_MATCH_SQL}) WHERE status = 'success'
"""

HOURLY_ORDER_OUTCOMES_SQL = f"""
SELECT *, timed_out / creates AS timeout_rate FROM (
  SELECT make_timestamp((epoch_seconds - ((epoch_seconds % 3600) + 3600) % 3600) * 1000000) AS hour_start,
         count(*) AS creates,
         count(*) FILTER (WHERE status = 'success') AS paid,
         count(*) FILTER (WHERE status = 'timeout') AS timed_out,
         count(*) FILTER (WHERE status = 'interrupted') AS interrupted
  FROM ({SEQUENCE_MATCH_SQL}) GROUP BY ALL)
"""

ORPHAN_PAYMENTS_SQL = """
SELECT order_id, seq, epoch_seconds FROM (
  SELECT *, coalesce(sum(CASE WHEN event_type = 'create' THEN 1 ELSE 0 END)
            OVER (PARTITION BY order_id ORDER BY epoch_seconds, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS creates_before
  FROM order_events)
WHERE event_type = 'pay' AND creates_before = 0
"""

ORDER_EVENTS_DEDUPE_SQL = "SELECT DISTINCT * FROM order_events"

ORDER_EVENTS_INVALID_SQL = """
SELECT *, CASE WHEN event_type IS NULL THEN 'null_event_type' ELSE 'unknown_event_type' END AS reason
FROM order_events
WHERE event_type IS NULL OR event_type NOT IN ('create', 'pay', 'modify', 'cancel')
"""

LATE_ORDER_EVENTS_SQL = """
SELECT order_id, seq, event_type, epoch_seconds, m - epoch_seconds AS behind_seconds FROM (
  SELECT *, max(epoch_seconds) OVER (PARTITION BY order_id ORDER BY seq
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM order_events)
WHERE m > epoch_seconds
"""

OPEN_ORDERS_AT_SQL = f"""
SELECT order_id, seq AS create_seq, epoch_seconds AS create_seconds, epoch_seconds + 900 AS deadline_seconds
FROM (SELECT *, lead(seq) OVER (PARTITION BY order_id ORDER BY epoch_seconds, seq) AS next_seq
      FROM order_events WHERE epoch_seconds <= {OPEN_ORDERS_AT})
WHERE event_type = 'create' AND next_seq IS NULL AND {OPEN_ORDERS_AT} - epoch_seconds < 900
"""

ORDER_STATUS_MERGE_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY order_id
                      ORDER BY epoch_seconds DESC, seq DESC, coalesce(next_seq <> seq, true) DESC) AS r
           FROM ({SEQUENCE_MATCH_SQL})),
l AS (SELECT order_id, max(epoch_seconds) AS last_event_seconds FROM order_events GROUP BY ALL)
SELECT s.order_id, status, seq AS create_seq, last_event_seconds
FROM s JOIN l ON s.order_id = l.order_id WHERE r = 1
"""

TYPED_EVENTS_SQL = """
SELECT order_id, event_type, make_timestamp(epoch_seconds * 1000000) AS event_time, seq FROM order_events
"""


ORDER_LIFECYCLE_DURATIONS_SQL = """
WITH e AS (SELECT DISTINCT order_id, event_type, epoch_seconds, seq FROM order_events),
c AS (SELECT order_id, min((epoch_seconds, seq)) AS created, arg_min(epoch_seconds, (epoch_seconds, seq)) AS t
      FROM e WHERE event_type = 'create' GROUP BY order_id)
SELECT e.order_id, t AS create_seconds,
       min(epoch_seconds) FILTER (event_type = 'pay') - t AS pay_after_seconds,
       min(epoch_seconds) FILTER (event_type = 'cancel') - t AS cancel_after_seconds,
       max(epoch_seconds) - t AS last_after_seconds,
       count(*) FILTER (event_type = 'modify') AS modifies
FROM e JOIN c USING (order_id) WHERE (epoch_seconds, seq) >= created
GROUP BY e.order_id, t
"""
