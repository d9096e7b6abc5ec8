"""Burst detection under a flush timer.

Model: every event of a key at time ``e`` sets a timer at ``e + horizon``; a
timer at ``T`` fires after all events with time ``<= T`` and takes every
buffered failure not yet taken; a flush holding at least ``min_count``
failures raises one alert for the first of them.  No timer is cancelled and a
success does not clear the buffer, so an earlier event's timer can split two
close failures.

Closed form: a failure at ``t`` is taken by the earliest timer at or after
``t``, which belongs to the earliest event in ``[t - horizon, t]``.  So its
flush time is ``F = horizon + min{e : t - horizon <= e <= t}``, and grouping
failures by ``(key, F)`` needs no recursion.

Plan, built for skewed keys:

1. Pre-aggregate to one row per ``(key, second)``: whether any event happened,
   how many failures and the first failure.  Map-side combining makes a hot
   key cost at most one row per distinct second.
2. For each failure second ``t`` find the least event time ``>= t - horizon``
   with an O(n) scan: probes at ``t - horizon`` and event rows are sorted in
   *descending* time inside ``(key, bucket)`` partitions and a running
   ``last(event, ignorenulls)`` picks the nearest event at or after the probe.
   Events in the first ``horizon`` seconds of a bucket are copied into the
   previous bucket, so a probe always sees every candidate.
3. Group the probes by ``(key, F)``: failure count and first failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.operators.keyed import floor_div


def _names(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def burst_flushes(df: DataFrame, keys, time_col: str, is_failure: Column,
                  first_fields: list[str], horizon: int = 2,
                  bucket_seconds: int = 86400) -> DataFrame:
    """Failures grouped by second, each with its flush time.

    Output: ``*keys, fails, first, flush_at`` where ``first`` is the
    struct ``(time, *first_fields)`` of the first failure of the row by
    ``(time, first_fields...)``.  ``first_fields`` normally starts with the
    arrival sequence, which breaks ties between failures in one second.
    """
    keys = _names(keys)
    bucket_seconds = max(int(bucket_seconds), int(horizon))
    t = F.col(time_col)
    fail = F.coalesce(is_failure, F.lit(False))

    # 1. distinct event seconds, and failures per second
    seconds = df.select(*keys, t.alias("_t")).distinct()
    failures = (df.where(fail)
                  .groupBy(*keys, t.alias("_t"))
                  .agg(F.count(F.lit(1)).alias("fails"),
                       F.min(F.struct(t.alias(time_col),
                                      *[F.col(c) for c in first_fields])).alias("first")))

    # 2. probes and events in (key, bucket) partitions
    events = seconds.select(*keys, F.col("_t").alias("_pos"), F.col("_t").alias("_event"),
                            floor_div(F.col("_t"), bucket_seconds).alias("_b"))
    copies = (seconds.where(F.pmod(F.col("_t"), F.lit(bucket_seconds)) <= horizon)
                     .select(*keys, F.col("_t").alias("_pos"), F.col("_t").alias("_event"),
                             (floor_div(F.col("_t"), bucket_seconds) - 1).alias("_b")))
    probes = failures.select(*keys, "fails", "first",
                             (F.col("_t") - horizon).alias("_pos"),
                             floor_div(F.col("_t") - horizon, bucket_seconds).alias("_b"))
    tagged = (events.unionByName(copies)
                    .withColumn("_kind", F.lit(0))
                    .unionByName(probes.withColumn("_kind", F.lit(1)),
                                 allowMissingColumns=True))
    w = (Window.partitionBy(*keys, "_b")
               .orderBy(F.col("_pos").desc(), F.col("_kind").asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    anchored = tagged.withColumn("_anchor", F.last("_event", ignorenulls=True).over(w))
    return (anchored.where(F.col("_kind") == 1)
                    .select(*keys, "fails", "first",
                            (F.col("_anchor") + horizon).alias("flush_at")))


def detect_bursts(df: DataFrame, keys, time_col: str, is_failure: Column,
                  first_fields: list[str], horizon: int = 2, min_count: int = 2,
                  bucket_seconds: int = 86400) -> DataFrame:
    """One row per ``(key, flush_at)`` taking at least ``min_count`` failures.

    Output: ``*keys, flush_at, fail_count, first`` (struct of the first
    failure: ``time_col`` then ``first_fields``).
    """
    keys = _names(keys)
    flushes = burst_flushes(df, keys, time_col, is_failure, first_fields,
                            horizon=horizon, bucket_seconds=bucket_seconds)
    return (flushes.groupBy(*keys, "flush_at")
                   .agg(F.sum("fails").cast("bigint").alias("fail_count"),
                        F.min("first").alias("first"))
                   .where(F.col("fail_count") >= min_count))
