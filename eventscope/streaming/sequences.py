"""Matching of two events in direct succession, on unbounded order and login streams.

``applyInPandasWithState`` keeps, per hash bucket of orders, the events not
yet final and at most one *open* create per order (its last final event,
when that is a create).  Each call drops rows arriving at or behind the
current watermark, then walks the final events (at or behind the watermark)
of each order in ``(time, seq)`` order, vectorised over the bucket.  The
event right after an open create decides it: ``success`` for a pay less than
``within`` seconds later, ``timeout`` when the gap is ``within`` or more, and
nothing when interrupted.  A create with no final successor times out as
soon as the watermark reaches its deadline, even if the order never sends
another event.  The group timeout is the earliest pending event or open
deadline of the bucket, so silent orders are visited; empty state is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

RESULT_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("second_seq", T.LongType()),
    T.StructField("second_seconds", T.LongType()),
    T.StructField("second_note", T.StringType()),
])

PAIR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("epoch_seconds", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("first_seq", T.LongType()),
])

#: State groups of a stream.  A cluster with more shuffle partitions needs more.
BUCKETS = 64

BUCKET_STATE_SCHEMA = T.StructType([
    # events not yet final
    T.StructField("p_key", T.ArrayType(T.LongType())),
    T.StructField("p_t", T.ArrayType(T.LongType())),
    T.StructField("p_seq", T.ArrayType(T.LongType())),
    T.StructField("p_type", T.ArrayType(T.StringType())),
    T.StructField("p_note", T.ArrayType(T.StringType())),
    # open creates: the last final event of their key, still within the bound
    T.StructField("o_key", T.ArrayType(T.LongType())),
    T.StructField("o_t", T.ArrayType(T.LongType())),
    T.StructField("o_seq", T.ArrayType(T.LongType())),
])


def _bucket_match_fn(first: str, second: str, within: int):
    """State function for one bucket of keys, vectorised with pandas."""
    cols = ["key", "epoch_seconds", "seq", "event_type", "note"]

    def step(key, frames: Iterator[pd.DataFrame], state: GroupState):
        wm = state.getCurrentWatermarkMs()
        parts = []
        if state.exists:
            p_key, p_t, p_seq, p_type, p_note, o_key, o_t, o_seq = state.get
            parts.append(pd.DataFrame({"key": p_key, "epoch_seconds": p_t,
                                       "seq": p_seq, "event_type": p_type,
                                       "note": p_note}))
            opened = pd.DataFrame({"key": o_key, "epoch_seconds": o_t, "seq": o_seq})
        else:
            opened = pd.DataFrame({"key": [], "epoch_seconds": [], "seq": []})
        for pdf in frames:
            # Spark's own late-row filter uses the previous batch's watermark;
            # rows at or behind the current one are dropped here, so no row is
            # ever placed before an event already processed.
            parts.append(pdf.loc[pdf["epoch_seconds"] * 1000 > wm, cols])
        pending = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=cols)
        is_final = pending["epoch_seconds"] * 1000 <= wm
        final, later = pending[is_final], pending[~is_final]

        # Open creates precede every newly final event of their order.
        seqs = pd.concat([opened.assign(event_type=first, note=None, _open=0),
                          final.assign(_open=1)], ignore_index=True)
        seqs = seqs.astype({"key": "int64", "epoch_seconds": "int64", "seq": "int64"})
        seqs = seqs.sort_values(["key", "_open", "epoch_seconds", "seq"], kind="stable")
        same = seqs["key"].shift(-1) == seqs["key"]
        nxt_t = seqs["epoch_seconds"].shift(-1)
        nxt_type = seqs["event_type"].shift(-1)
        nxt_seq = seqs["seq"].shift(-1)
        is_first = seqs["event_type"] == first
        gap = nxt_t - seqs["epoch_seconds"]
        timeout = is_first & same & (gap >= within)
        success = is_first & same & (gap < within) & (nxt_type == second)
        still_open = seqs[is_first & ~same]
        expired = (still_open["epoch_seconds"] + within) * 1000 <= wm
        out = pd.concat([
            pd.DataFrame({"key": seqs.loc[success, "key"], "status": "success",
                          "first_seq": seqs.loc[success, "seq"],
                          "second_seq": nxt_seq[success].astype("int64"),
                          "second_seconds": nxt_t[success].astype("int64"),
                          "second_note": seqs["note"].shift(-1)[success]}),
            pd.DataFrame({"key": seqs.loc[timeout, "key"], "status": "timeout",
                          "first_seq": seqs.loc[timeout, "seq"]}),
            pd.DataFrame({"key": still_open.loc[expired, "key"], "status": "timeout",
                          "first_seq": still_open.loc[expired, "seq"]}),
        ], ignore_index=True)
        still_open = still_open[~expired]

        if len(later) or len(still_open):
            state.update((later["key"].astype("int64").tolist(),
                          later["epoch_seconds"].astype("int64").tolist(),
                          later["seq"].astype("int64").tolist(),
                          later["event_type"].tolist(),
                          later["note"].tolist(),
                          still_open["key"].tolist(),
                          still_open["epoch_seconds"].tolist(),
                          still_open["seq"].tolist()))
            due = list(later["epoch_seconds"].astype("int64")) + \
                list(still_open["epoch_seconds"] + within)
            state.setTimeoutTimestamp(max(int(min(due)) * 1000 - 1, wm))
        else:
            state.remove()
        if len(out):
            out = out.reindex(columns=[c.name for c in RESULT_SCHEMA.fields])
            yield out.astype({"second_seq": "Int64", "second_seconds": "Int64"})
    return step


def match_next(stream: DataFrame, key: str, first: str, second: str, within: int,
               delay: str = "1 millisecond", note: str | None = None,
               buckets: int = BUCKETS) -> DataFrame:
    """What directly follows each ``first`` event of a key: ``second`` in time, or nothing.

    ``stream`` has ``key``, ``event_type``, ``epoch_seconds`` and ``seq``; the second
    event's column ``note`` comes along in the result.  State is kept per *bucket*
    of keys (a hash of the key), so each call of the state function handles many
    keys with vectorised pandas.  ``buckets`` must stay the same for the life of a
    checkpoint: a key that moved to another bucket would lose its open event.
    """
    return (stream
            .withColumn("event_time", F.timestamp_seconds("epoch_seconds"))
            .withWatermark("event_time", delay)
            .select(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket"),
                    F.col(key).alias("key"), "event_type", "epoch_seconds", "seq",
                    (F.col(note) if note else F.lit(None)).cast("string").alias("note"), "event_time")
            .groupBy("bucket")
            .applyInPandasWithState(_bucket_match_fn(first, second, within),
                                    RESULT_SCHEMA, BUCKET_STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def stream_order_results(stream: DataFrame, delay: str = "1 millisecond",
                         within: int = 900, first: str = "create",
                         second: str = "pay", buckets: int = BUCKETS) -> DataFrame:
    """Paid and timed-out creates on an order-event stream with
    ``order_id, event_type, epoch_seconds, seq``."""
    return match_next(stream, "order_id", first, second, within, delay, buckets=buckets).select(
        F.col("key").alias("order_id"), "status", F.col("first_seq").alias("create_seq"),
        F.col("second_seq").alias("pay_seq"))


def stream_fail_pairs(stream: DataFrame, delay: str = "1 millisecond", within: int = 2,
                      buckets: int = BUCKETS) -> DataFrame:
    """Failed logins that directly follow another failure of the same user less than
    ``within`` seconds later, with the first one's seq."""
    found = match_next(stream, "user_id", "fail", "fail", within, delay, "ip", buckets)
    return found.where(F.col("status") == "success").select(
        F.col("key").alias("user_id"), F.col("second_note").alias("ip"), F.lit("fail").alias("event_type"),
        F.col("second_seconds").alias("epoch_seconds"), F.col("second_seq").alias("seq"), "first_seq")


def start_routed(results: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True):
    """Route success and timeout rows to separate outputs, exactly once.

    Each micro-batch is written under its ``batch_id`` and ``status``; the
    two outputs are ``path/status=success`` and ``path/status=timeout``, and
    a replayed batch overwrites its own partitions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("status", "batch_id").parquet(path))

    w = (results.writeStream.outputMode("append")
                .option("checkpointLocation", checkpoint).foreachBatch(write))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
