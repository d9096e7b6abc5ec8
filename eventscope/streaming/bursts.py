"""The flush-timer burst detector on an unbounded login stream.

``stream_fail_bursts`` keeps state per hash bucket of users and applies the
closed form of the timer, vectorised over the bucket: a final failure at
``t`` is flushed at ``F = horizon + min{event time in [t - horizon, t]}``,
and the group ``(user, F)`` is reported once the watermark reaches ``F``.
The state holds the events not yet final, the distinct event times of the
last horizon and the flush groups not yet due.

Only items at or behind the watermark are final. Rows that arrive
at or behind the current watermark are dropped on arrival, so later calls
can never insert an event before one already processed.  Group timeouts are
set to the earliest pending item, and empty state is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("epoch_seconds", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("fail_count", T.LongType()),
    T.StructField("flush_at", T.LongType()),
])

#: State groups of a stream.  A cluster with more shuffle partitions needs more.
BUCKETS = 64

BUCKET_STATE_SCHEMA = T.StructType([
    # events not yet final
    T.StructField("p_user", T.ArrayType(T.LongType())),
    T.StructField("p_t", T.ArrayType(T.LongType())),
    T.StructField("p_seq", T.ArrayType(T.LongType())),
    T.StructField("p_fail", T.ArrayType(T.BooleanType())),
    T.StructField("p_ip", T.ArrayType(T.StringType())),
    T.StructField("p_type", T.ArrayType(T.StringType())),
    # distinct event times of the last horizon before the watermark
    T.StructField("r_user", T.ArrayType(T.LongType())),
    T.StructField("r_t", T.ArrayType(T.LongType())),
    # flush groups not yet due: key, flush time, failures taken, first failure
    T.StructField("g_user", T.ArrayType(T.LongType())),
    T.StructField("g_flush", T.ArrayType(T.LongType())),
    T.StructField("g_n", T.ArrayType(T.LongType())),
    T.StructField("g_t", T.ArrayType(T.LongType())),
    T.StructField("g_seq", T.ArrayType(T.LongType())),
    T.StructField("g_ip", T.ArrayType(T.StringType())),
    T.StructField("g_type", T.ArrayType(T.StringType())),
])

_EVENT_COLS = ["user_id", "epoch_seconds", "seq", "is_fail", "ip", "event_type"]


def _bucket_burst_fn(horizon: int, min_count: int):
    """State function for one bucket of users, vectorised with pandas.

    Uses the closed form of the timer: a final failure at ``t`` is taken by
    the flush at ``F = horizon + min{event time in [t - horizon, t]}``, and
    the group ``(user, F)`` is complete once the watermark reaches ``F``.
    """
    def step(key, frames: Iterator[pd.DataFrame], state: GroupState):
        wm = state.getCurrentWatermarkMs()
        parts = []
        if state.exists:
            (p_user, p_t, p_seq, p_fail, p_ip, p_type, r_user, r_t,
             g_user, g_flush, g_n, g_t, g_seq, g_ip, g_type) = state.get
            parts.append(pd.DataFrame({"user_id": p_user, "epoch_seconds": p_t, "seq": p_seq,
                                       "is_fail": p_fail, "ip": p_ip, "event_type": p_type}))
            recent = pd.DataFrame({"user_id": r_user, "epoch_seconds": r_t})
            groups = pd.DataFrame({"user_id": g_user, "flush_at": g_flush, "fail_count": g_n,
                                   "epoch_seconds": g_t, "seq": g_seq, "ip": g_ip,
                                   "event_type": g_type})
        else:
            recent = pd.DataFrame({"user_id": [], "epoch_seconds": []})
            groups = pd.DataFrame({c: [] for c in ["user_id", "flush_at", "fail_count",
                                                   "epoch_seconds", "seq", "ip", "event_type"]})
        for pdf in frames:
            # Spark's own late-row filter uses the previous batch's watermark;
            # rows at or behind the current one are dropped here.
            parts.append(pdf.loc[pdf["epoch_seconds"] * 1000 > wm, _EVENT_COLS])
        pending = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=_EVENT_COLS)
        pending = pending.astype({"user_id": "int64", "epoch_seconds": "int64", "seq": "int64",
                                  "is_fail": "bool"})
        is_final = pending["epoch_seconds"] * 1000 <= wm
        final, later = pending[is_final], pending[~is_final]

        times = (pd.concat([recent, final[["user_id", "epoch_seconds"]]], ignore_index=True)
                   .astype("int64").drop_duplicates()
                   .sort_values("epoch_seconds", kind="stable"))
        fails = final[final["is_fail"]].copy()
        if len(fails):
            fails["probe"] = fails["epoch_seconds"] - horizon
            fails = fails.sort_values("probe", kind="stable")
            anchored = pd.merge_asof(
                fails, times.rename(columns={"epoch_seconds": "anchor"}),
                left_on="probe", right_on="anchor", by="user_id", direction="forward")
            anchored["flush_at"] = anchored["anchor"].astype("int64") + horizon
            anchored = anchored.sort_values(["user_id", "flush_at", "epoch_seconds", "seq"],
                                            kind="stable")
            anchored["fail_count"] = 1
            groups = pd.concat([groups, anchored[groups.columns]], ignore_index=True)
            groups = groups.astype({"user_id": "int64", "flush_at": "int64",
                                    "fail_count": "int64", "epoch_seconds": "int64",
                                    "seq": "int64"})
            groups = groups.sort_values(["user_id", "flush_at", "epoch_seconds", "seq"],
                                        kind="stable")
            # the first row of each (user, flush) is its first failure (nulls
            # kept as they are); the count is the sum over the rows
            counts = groups.groupby(["user_id", "flush_at"], sort=False)["fail_count"].sum()
            groups = groups.drop_duplicates(["user_id", "flush_at"], keep="first")
            groups = groups.assign(fail_count=counts.reindex(
                pd.MultiIndex.from_frame(groups[["user_id", "flush_at"]])).to_numpy())
        due = groups["flush_at"] * 1000 <= wm
        alerts = groups[due & (groups["fail_count"] >= min_count)]
        groups = groups[~due]
        recent = times[times["epoch_seconds"] >= wm // 1000 - horizon]

        if len(later) or len(groups) or len(recent):
            state.update((
                later["user_id"].tolist(), later["epoch_seconds"].tolist(),
                later["seq"].tolist(), later["is_fail"].tolist(),
                later["ip"].tolist(), later["event_type"].tolist(),
                recent["user_id"].tolist(), recent["epoch_seconds"].tolist(),
                groups["user_id"].tolist(), groups["flush_at"].tolist(),
                groups["fail_count"].tolist(), groups["epoch_seconds"].tolist(),
                groups["seq"].tolist(), groups["ip"].tolist(), groups["event_type"].tolist()))
            nxt = list(later["epoch_seconds"]) + list(groups["flush_at"])
            # recent times anchor later flushes until they are out of reach
            nxt += list(recent["epoch_seconds"] + horizon + 1)
            state.setTimeoutTimestamp(max(int(min(nxt)) * 1000 - 1, wm))
        else:
            state.remove()
        if len(alerts):
            yield alerts[[f.name for f in ALERT_SCHEMA.fields]]
    return step


def stream_fail_bursts(stream: DataFrame, delay: str = "1 millisecond",
                       horizon: int = 2, min_count: int = 2,
                       buckets: int = BUCKETS) -> DataFrame:
    """Burst alerts on a login stream with ``user_id, ip, event_type,
    epoch_seconds, seq``; output columns as the batch detector.

    State is kept per *bucket* of users (a hash of the user id), so each call
    of the state function handles many users with vectorised pandas instead
    of paying the per-group overhead once per user.  ``buckets`` must stay
    the same for the life of a checkpoint.
    """
    prepared = (stream
                .withColumn("event_time", F.timestamp_seconds("epoch_seconds"))
                .withColumn("is_fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
                .withWatermark("event_time", delay)
                .select(F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("bucket"),
                        "user_id", "ip", "event_type", "epoch_seconds", "seq", "is_fail",
                        "event_time"))
    return (prepared.groupBy("bucket")
                    .applyInPandasWithState(_bucket_burst_fn(horizon, min_count),
                                            ALERT_SCHEMA, BUCKET_STATE_SCHEMA, "append",
                                            GroupStateTimeout.EventTimeTimeout))
