"""Failed-login detectors and login analytics.

Two detectors answer different questions and are deliberately separate:

* the **burst** detector collects a user's failures until a flush timer fires
  and alerts with the first failure of every flush holding two or more
  (``operators.bursts``);
* the **pair** detector alerts when a failure is immediately followed, within
  the bound, by another failure, reporting the second one
  (``operators.keyed.with_next``).

They disagree on the bound, on intervening successes and on which event is
reported, so neither is implemented through the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.time import hour_start, utc_day
from eventscope.operators.bursts import burst_flushes, detect_bursts
from eventscope.operators.keyed import floor_div, time_buckets, with_next, with_prior
from eventscope.operators.quality import not_in, quarantine
from eventscope.session import new_path
from eventscope.sources.sinks import save_table, write_deduplicated
from eventscope.sources.tables import login_events

FAIL, SUCCESS = "fail", "success"
HORIZON_SECONDS = 2
MIN_FAILURES = 2
PAIR_WITHIN_SECONDS = 2

def is_failure() -> Column:
    """``event_type`` exactly ``'fail'``; other spellings and nulls are not."""
    return F.col("event_type").eqNullSafe(FAIL)


def is_success() -> Column:
    return F.col("event_type").eqNullSafe(SUCCESS)


# -- burst detector ----------------------------------------------------------

def login_fail_bursts(events: DataFrame, horizon: int = HORIZON_SECONDS,
                      min_count: int = MIN_FAILURES) -> DataFrame:
    """Alerts of the flush-timer burst detector, one per ``(user, flush)``."""
    bursts = detect_bursts(events, "user_id", "epoch_seconds", is_failure(),
                           ["seq", "ip", "event_type"], horizon=horizon,
                           min_count=min_count)
    return bursts.select("user_id", "first.ip", "first.event_type",
                         "first.epoch_seconds", "first.seq", "fail_count", "flush_at")


def login_fail_repeat(events: DataFrame, min_count: int = MIN_FAILURES) -> DataFrame:
    """First failure of every user with ``min_count`` or more failures overall.

    A plain aggregate per user, combined map-side, so a heavily attacked
    account costs no more than any other.
    """
    per_user = (events.where(is_failure())
                      .groupBy("user_id")
                      .agg(F.count(F.lit(1)).alias("fail_count"),
                           F.min(F.struct("epoch_seconds", "seq", "ip")).alias("first")))
    return (per_user.where(F.col("fail_count") >= min_count)
                    .select("user_id", "first.ip", "first.epoch_seconds", "first.seq",
                            "fail_count"))


def ip_fail_bursts(events: DataFrame, horizon: int = HORIZON_SECONDS,
                   min_count: int = MIN_FAILURES) -> DataFrame:
    """The burst detector keyed by client address (null addresses excluded).

    The flush time is found once per (address, second) and then joined to the
    failures of each account, so a busy address costs one sorted row per second.
    """
    events = events.where(F.col("ip").isNotNull())
    flushes = (burst_flushes(events, "ip", "epoch_seconds", is_failure(), ["seq"], horizon=horizon)
               .select("ip", F.col("first.epoch_seconds").alias("second"), "flush_at"))
    per_user = (events.where(is_failure())
                      .groupBy("ip", F.col("epoch_seconds").alias("second"), "user_id")
                      .agg(F.count(F.lit(1)).alias("fails"),
                           F.min(F.struct("epoch_seconds", "seq", "user_id")).alias("first")))
    per_flush = (per_user.join(flushes, ["ip", "second"]).groupBy("ip", "flush_at")
                         .agg(F.sum("fails").cast("bigint").alias("fail_count"),
                              F.count_distinct("user_id").alias("users"),
                              F.min("first").alias("first")))
    return (per_flush.where(F.col("fail_count") >= min_count)
                     .select("ip", "flush_at", "fail_count", "users", "first.user_id",
                             "first.epoch_seconds", "first.seq"))


def account_attack_summary(events: DataFrame, horizon: int = HORIZON_SECONDS,
                           min_count: int = MIN_FAILURES) -> DataFrame:
    """Per account with at least one burst alert: alerts and failure profile."""
    alerts = (login_fail_bursts(events, horizon, min_count)
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("alerts")))
    fail = is_failure()
    profile = (events.groupBy("user_id")
                     .agg(F.count_if(fail).alias("failures"),
                          F.count_distinct(F.when(fail, F.col("ip"))).alias("fail_ips"),
                          F.min(F.when(fail, F.col("epoch_seconds"))).alias("first_fail_seconds"),
                          F.max(F.when(fail, F.col("epoch_seconds"))).alias("last_fail_seconds"),
                          F.count_if(is_success()).alias("successes")))
    return alerts.join(profile, "user_id", "inner").select(
        "user_id", "alerts", "failures", "fail_ips", "first_fail_seconds",
        "last_fail_seconds", "successes")


# -- pair detector and runs --------------------------------------------------

def login_fail_pairs(events: DataFrame, within: int = PAIR_WITHIN_SECONDS) -> DataFrame:
    """A failure directly followed by another failure less than ``within``
    seconds later; one row for the second failure, with the first's seq."""
    flagged = events.withColumn("_fail", is_failure())
    nxt = with_next(flagged, "user_id", "epoch_seconds", "seq",
                    payload=["ip", "event_type", "_fail"])
    hit = (F.col("_fail") & F.col("next__fail")
           & ((F.col("next_epoch_seconds") - F.col("epoch_seconds")) < within))
    return nxt.where(hit).select(
        "user_id", F.col("next_ip").alias("ip"),
        F.col("next_event_type").alias("event_type"),
        F.col("next_epoch_seconds").alias("epoch_seconds"),
        F.col("next_seq").alias("seq"), F.col("seq").alias("first_seq"))


def login_fail_runs(events: DataFrame, min_count: int = 2,
                    bucket_seconds: int = 86400) -> DataFrame:
    """Maximal runs of consecutive failures per user (any other event ends a run).

    A run is identified by the number of non-failure events up to it, a
    running sum stitched across time buckets; runs crossing a bucket boundary
    therefore get one id and are aggregated as one group.
    """
    fail = is_failure()
    bucketed = time_buckets(events.withColumn("_fail", fail), "epoch_seconds",
                            bucket_seconds)
    scanned = with_prior(bucketed, "user_id", ["epoch_seconds", "seq"], F.col("_bucket"),
                         F.when(fail, 0).otherwise(1), how="sum", out="_run",
                         inclusive=True)
    runs = (scanned.where(F.col("_fail"))
                   .groupBy("user_id", "_run")
                   .agg(F.count(F.lit(1)).alias("fail_count"),
                        F.min(F.struct("epoch_seconds", "seq")).alias("_first"),
                        F.max(F.struct("epoch_seconds", "seq")).alias("_last"),
                        F.count_distinct("ip").alias("ips")))
    return (runs.where(F.col("fail_count") >= min_count)
                .select("user_id", F.col("_first.seq").alias("first_seq"),
                        F.col("_last.seq").alias("last_seq"), "fail_count",
                        F.col("_first.epoch_seconds").alias("first_seconds"),
                        F.col("_last.epoch_seconds").alias("last_seconds"), "ips"))


# -- data quality and rollups -------------------------------------------------

def login_events_invalid(events: DataFrame) -> DataFrame:
    return quarantine(events, [
        ("null_event_type", F.col("event_type").isNull()),
        ("unknown_event_type", not_in(F.col("event_type"), [FAIL, SUCCESS])),
        ("null_ip", F.col("ip").isNull()),
    ])


def late_login_events(events: DataFrame, bucket_seqs: int = 1_000_000) -> DataFrame:
    """Events that arrived after a later-timed event of the same user."""
    scanned = with_prior(events, "user_id", ["seq"],
                         floor_div(F.col("seq"), bucket_seqs),
                         F.col("epoch_seconds"), how="max", out="_m")
    return (scanned.where(F.col("_m") > F.col("epoch_seconds"))
                   .select("user_id", "seq", "event_type", "epoch_seconds",
                           (F.col("_m") - F.col("epoch_seconds")).alias("behind_seconds")))


def ip_user_spread(events: DataFrame) -> DataFrame:
    """Per client address and UTC day: accounts tried, failures and successes.

    One address trying many accounts is the signature of credential stuffing,
    which per-account detectors miss.  Rows without an address take no part.
    """
    fail, ok = is_failure(), is_success()
    return (events.where(F.col("ip").isNotNull())
                  .groupBy("ip", utc_day("epoch_seconds").alias("day"))
                  .agg(F.count_distinct("user_id").alias("accounts"),
                       F.count_distinct(F.when(fail, F.col("user_id"))).alias("failed_accounts"),
                       F.count_if(fail).alias("failures"),
                       F.count_if(ok).alias("successes"),
                       F.min("epoch_seconds").alias("first_seconds"),
                       F.max("epoch_seconds").alias("last_seconds")))


def hourly_login_outcomes(events: DataFrame) -> DataFrame:
    fail, ok = is_failure(), is_success()
    return (events.groupBy(hour_start("epoch_seconds").alias("hour_start"))
                  .agg(F.count_if(fail).alias("fails"),
                       F.count_if(ok).alias("successes"),
                       F.count_if(~fail & ~ok).alias("others"),
                       F.count_distinct(F.when(fail, F.col("user_id"))).alias("failing_users")))


# -- queries -----------------------------------------------------------------

def login_fail_burst_query(spark, base_dir):
    return login_fail_bursts(login_events(spark, base_dir))


def login_fail_burst_job_query(spark, base_dir):
    """The burst job: typed read, alerts written as a table, read back."""
    return save_table(spark, login_fail_bursts(login_events(spark, base_dir)),
                      "login_fail_alerts")


def login_fail_repeat_query(spark, base_dir):
    return login_fail_repeat(login_events(spark, base_dir))


def login_fail_pair_query(spark, base_dir):
    return login_fail_pairs(login_events(spark, base_dir))


def login_fail_pair_job_query(spark, base_dir):
    return save_table(spark, login_fail_pairs(login_events(spark, base_dir)),
                      "login_fail_pair_alerts")


def ip_fail_burst_query(spark, base_dir):
    return ip_fail_bursts(login_events(spark, base_dir))


def login_fail_runs_query(spark, base_dir):
    return login_fail_runs(login_events(spark, base_dir))


def account_attack_summary_query(spark, base_dir):
    return account_attack_summary(login_events(spark, base_dir))


def login_events_dedupe_query(spark, base_dir):
    """Exactly-once copy of the login events, written to a table."""
    return write_deduplicated(login_events(spark, base_dir), new_path(spark, "login_events_dedupe"))


def login_events_invalid_query(spark, base_dir):
    return save_table(spark, login_events_invalid(login_events(spark, base_dir)),
                      "login_events_quarantine")


def late_login_events_query(spark, base_dir):
    return late_login_events(login_events(spark, base_dir))


def ip_user_spread_query(spark, base_dir):
    return ip_user_spread(login_events(spark, base_dir))


def hourly_login_outcomes_query(spark, base_dir):
    return hourly_login_outcomes(login_events(spark, base_dir))


# -- reference SQL (DuckDB, tables as views under their names) ---------------
# The burst statements use the closed form of the flush timer: a failure at t
# is flushed at 2 + the least event time of its key within [t - 2, t].

LOGIN_FAIL_BURST_SQL = """
WITH f AS (
  SELECT *, 2 + min(epoch_seconds) OVER (PARTITION BY user_id ORDER BY epoch_seconds
                RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS flush_at
  FROM login_events),
g AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, flush_at) AS fail_count,
         row_number() OVER (PARTITION BY user_id, flush_at ORDER BY epoch_seconds, seq) AS r
  FROM f WHERE event_type = 'fail')
SELECT user_id, ip, event_type, epoch_seconds, seq, fail_count, flush_at
FROM g WHERE r = 1 AND fail_count >= 2
"""

IP_FAIL_BURST_SQL = """
WITH f AS (
  SELECT *, 2 + min(epoch_seconds) OVER (PARTITION BY ip ORDER BY epoch_seconds
                RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS flush_at
  FROM login_events WHERE ip IS NOT NULL),
g AS (
  SELECT *, count(*) OVER (PARTITION BY ip, flush_at) AS fail_count,
         row_number() OVER (PARTITION BY ip, flush_at ORDER BY epoch_seconds, seq) AS r
  FROM f WHERE event_type = 'fail'),
u AS (SELECT ip, flush_at, count(DISTINCT user_id) AS users FROM g GROUP BY ALL)
SELECT g.ip, g.flush_at, fail_count, users, user_id, epoch_seconds, seq
FROM g JOIN u ON g.ip = u.ip AND g.flush_at = u.flush_at
WHERE r = 1 AND fail_count >= 2
"""

LOGIN_FAIL_REPEAT_SQL = """
SELECT user_id, ip, epoch_seconds, seq, fail_count FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS fail_count,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_seconds, seq) AS r
  FROM login_events WHERE event_type = 'fail')
WHERE r = 1 AND fail_count >= 2
"""

LOGIN_FAIL_PAIR_SQL = """
WITH n AS (
  SELECT *, lead(ip) OVER w AS n_ip, lead(event_type) OVER w AS n_type,
         lead(epoch_seconds) OVER w AS n_t, lead(seq) OVER w AS n_seq
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_seconds, seq))
SELECT user_id, n_ip AS ip, n_type AS event_type, n_t AS epoch_seconds, n_seq AS seq, seq AS first_seq
FROM n WHERE event_type = 'fail' AND n_type = 'fail' AND n_t - epoch_seconds < 2
"""

LOGIN_FAIL_RUNS_SQL = """
WITH r AS (
  SELECT *, sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END)
            OVER (PARTITION BY user_id ORDER BY epoch_seconds, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM login_events)
SELECT user_id, arg_min(seq, (epoch_seconds, seq)) AS first_seq, arg_max(seq, (epoch_seconds, seq)) AS last_seq,
       count(*) AS fail_count, min(epoch_seconds) AS first_seconds, max(epoch_seconds) AS last_seconds,
       count(DISTINCT ip) AS ips
FROM r WHERE event_type = 'fail' GROUP BY user_id, run HAVING count(*) >= 2
"""

ACCOUNT_ATTACK_SUMMARY_SQL = f"""
WITH a AS (SELECT user_id, count(*) AS alerts FROM ({LOGIN_FAIL_BURST_SQL}) GROUP BY ALL)
SELECT a.user_id, alerts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(DISTINCT ip) FILTER (WHERE event_type = 'fail') AS fail_ips,
       min(epoch_seconds) FILTER (WHERE event_type = 'fail') AS first_fail_seconds,
       max(epoch_seconds) FILTER (WHERE event_type = 'fail') AS last_fail_seconds,
       count(*) FILTER (WHERE event_type = 'success') AS successes
FROM a JOIN login_events e ON a.user_id = e.user_id GROUP BY a.user_id, alerts
"""

LOGIN_EVENTS_DEDUPE_SQL = "SELECT DISTINCT * FROM login_events"

LOGIN_EVENTS_INVALID_SQL = """
SELECT *, CASE WHEN event_type IS NULL THEN 'null_event_type'
               WHEN event_type NOT IN ('fail', 'success') THEN 'unknown_event_type'
               WHEN ip IS NULL THEN 'null_ip' END AS reason
FROM login_events
WHERE event_type IS NULL OR event_type NOT IN ('fail', 'success') OR ip IS NULL
"""

LATE_LOGIN_EVENTS_SQL = """
SELECT user_id, seq, event_type, epoch_seconds, m - epoch_seconds AS behind_seconds FROM (
  SELECT *, max(epoch_seconds) OVER (PARTITION BY user_id ORDER BY seq
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM login_events)
WHERE m > epoch_seconds
"""

IP_USER_SPREAD_SQL = """
SELECT ip, CAST(make_timestamp(epoch_seconds * 1000000) AS DATE) AS day,
       count(DISTINCT user_id) AS accounts,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS failed_accounts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(*) FILTER (WHERE event_type = 'success') AS successes,
       min(epoch_seconds) AS first_seconds, max(epoch_seconds) AS last_seconds
FROM login_events WHERE ip IS NOT NULL GROUP BY ALL
"""

HOURLY_LOGIN_OUTCOMES_SQL = """
SELECT make_timestamp((epoch_seconds - ((epoch_seconds % 3600) + 3600) % 3600) * 1000000) AS hour_start,
       count(*) FILTER (WHERE event_type = 'fail') AS fails,
       count(*) FILTER (WHERE event_type = 'success') AS successes,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('fail', 'success')) AS others,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS failing_users
FROM login_events GROUP BY ALL
"""
