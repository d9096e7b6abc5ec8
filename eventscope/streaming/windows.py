"""Streaming sliding-window counts and rankings.

A window is emitted once, in append mode, after the watermark passes its
end; rows behind the watermark are left out of windows already closed but
still count in their open windows.  The watermark is computed from *every*
row: the row predicate is applied as ``count_if`` inside the aggregation,
not as a filter, because Spark would push such a filter below the watermark
and filtered-out rows would stop advancing event time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventscope.functions.time import floor_seconds, seconds
from eventscope.operators.keyed import floor_div
from eventscope.operators.ranking import top_n
from eventscope.operators.windows import panes_to_windows, window_spec

#: Compressed counts that one task reads to rank them.  Unpacked and sorted they take about thirty times as much memory.
SPLIT_BYTES = 8 << 20


@contextmanager
def small_splits(spark: SparkSession, most: int) -> Iterator[None]:
    """Within it, a task reads at most ``most`` bytes of files, so that more files make more tasks, not larger ones."""
    settings = {"spark.sql.files.maxPartitionBytes": most, "spark.sql.files.openCostInBytes": most // 32}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stream_window_counts(stream: DataFrame, keys, event_time: str, size, slide,
                         delay: str, where: Column | None = None,
                         out: str = "cnt", on_time: str | None = None) -> DataFrame:
    """Counts per key and sliding window on a stream, emitted once per window.

    Output (append mode): ``window_start, window_end, *keys, <out>`` with
    ``<out> >= 1``.  The column ``on_time``, if named, counts the rows for which the
    window is the first of theirs to close; ``rows_left_out`` needs it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    size_s, slide_s, _ = window_spec(size, slide)
    pred = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    totals = [F.count_if(pred).alias(out)]
    if on_time:
        first = F.unix_seconds(event_time) >= F.unix_seconds("window.end") - slide_s
        totals.append(F.count_if(pred & first).alias(on_time))
    counts = (stream.withWatermark(event_time, delay)
                    .withColumn("window", F.window(event_time, f"{size_s} seconds", f"{slide_s} seconds"))
                    .groupBy("window", *keys).agg(*totals))
    return (counts.where(F.col(out) > 0)
                  .select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *keys, out, *([on_time] if on_time else [])))


def start_window_counts(stream: DataFrame, keys, event_time: str, size, slide, delay: str, sink_path: str,
                        checkpoint: str, where: Column | None = None, out: str = "cnt", on_time: str | None = None,
                        publish: Callable[[DataFrame, int], None] | None = None,
                        available_now: bool = True, wait: int = 0, split_bytes: int = SPLIT_BYTES) -> StreamingQuery:
    """Write the counts of ``stream_window_counts``, each window once, for any number of keys.

    Between micro-batches it keeps one row per key and pane, in files under ``checkpoint``,
    and no count for every window in memory.  A micro-batch adds its panes and then writes
    the windows that have closed since the one before, in a ``batch_id`` partition
    of its own that a replay overwrites.  ``publish`` gets the rows written and the batch id;
    a task of it reads at most ``split_bytes`` of their files.

    Windows close ``wait`` micro-batches after the one that moved the watermark past their
    end.  With 1, the same late rows count as in ``stream_window_counts``, and one more
    micro-batch has to follow the last.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    size_s, slide_s, pane = window_spec(size, slide)
    pred = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    delay_us = round(seconds(delay) * 1_000_000)
    kept: set[int] = set()  # micro-batches of this run whose panes are still there

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        panes = (batch.where(F.col(event_time).isNotNull())
                      .groupBy(*keys, floor_seconds(F.unix_seconds(event_time), pane).alias("pane_start"))
                      .agg(F.count_if(pred).alias("pane_cnt"), F.max(F.unix_micros(event_time)).alias("latest")))
        added = f"{checkpoint}/panes/batch_id={batch_id}"
        panes.write.mode("overwrite").parquet(added)
        kept.add(batch_id)
        (spark.read.schema(panes.schema).parquet(added).agg(F.max("latest").alias("latest"))
              .write.mode("overwrite").parquet(f"{checkpoint}/clock/batch_id={batch_id}"))
        clock = spark.read.schema("latest bigint").parquet(f"{checkpoint}/clock").where(F.col("batch_id") <= batch_id)
        closed, closing = [None if t is None else (t - delay_us) // 1_000_000 for t in clock.agg(
            *[F.max(F.when(F.col("batch_id") <= last, F.col("latest"))) for last in (batch_id - wait - 1, batch_id - wait)]).first()]
        due = (spark.read.schema(panes.schema).parquet(f"{checkpoint}/panes")
                    .where((F.col("batch_id") <= batch_id) & (F.col("pane_cnt") > 0) & (F.col("pane_start") < F.lit(closing))))
        end = F.unix_seconds("window_end")
        if closed is not None:
            due = due.where(F.col("pane_start") >= closed - size_s)
        counts = panes_to_windows(due, keys, size_s, slide_s, out=out, on_time=on_time).where(end <= F.lit(closing))
        if closed is not None:
            counts = counts.where(end > closed)
        counts = counts.select("window_start", "window_end", *keys, out, *([on_time] if on_time else []))
        path = f"{sink_path}/batch_id={batch_id}"
        counts.write.mode("overwrite").option("parquet.block.size", split_bytes).parquet(path)
        if publish:
            with small_splits(spark, split_bytes):
                publish(spark.read.schema(counts.schema).parquet(path), batch_id)
        if closed is not None:  # all windows of these panes were written before this micro-batch, so no replay needs them
            over = clock.where(F.col("batch_id").isin(*kept) & (F.col("latest") < (closed - size_s) * 1_000_000))
            for done in [r.batch_id for r in over.select("batch_id").collect()]:
                (spark.createDataFrame([], panes.schema).coalesce(1).write.mode("overwrite")
                      .parquet(f"{checkpoint}/panes/batch_id={done}"))
                kept.remove(done)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(close)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def start_append(result: DataFrame, sink_path: str, checkpoint: str,
                 available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Write an append-mode stream to Parquet files, exactly once."""
    w = (result.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(sink_path)


def start_ranked_windows(counts: DataFrame, window_end: str, order_by: list[Column],
                         n: int, sink_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Rank each closed window once and append its top ``n`` rows.

    In append mode every window's final counts arrive in exactly one
    micro-batch, so ranking inside ``foreachBatch`` with the batch top-N sees
    complete windows; no window's keys are ever collected into one row.  Each
    batch is written to its own ``batch_id`` partition with overwrite, so a
    replayed batch after a restart replaces its output.
    """
    w = (counts.writeStream.outputMode("append")
               .option("checkpointLocation", checkpoint)
               .foreachBatch(write_ranked(window_end, order_by, n, sink_path)))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def write_ranked(window_end: str, order_by: list[Column], n: int, sink_path: str) -> Callable[[DataFrame, int], None]:
    """Writes the top ``n`` rows of each window of a micro-batch, as ``start_ranked_windows`` does."""
    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(batch, window_end, order_by, n).withColumn(
            "batch_id", F.lit(batch_id))
        (ranked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch_id").parquet(sink_path))
    return rank_batch


def rows_left_out(rows: DataFrame, counts: DataFrame, event_time: str, slide, on_time: str = "on_time") -> DataFrame:
    """One row, ``late_rows``: how many rows came after one of their windows had closed.

    ``rows`` are the rows that arrived and count in windows, ``counts`` the windows
    published so far.  A row that misses any window misses the first to close, so the
    late rows are those whose first window has closed without counting them.
    """
    _, slide_s, _ = window_spec(slide, slide)
    first_end = (floor_div(F.unix_seconds(event_time), slide_s) + 1) * slide_s
    closed = counts.agg(F.max(F.unix_seconds("window_end"))).scalar()
    counted = counts.agg(F.sum(on_time)).scalar()
    return rows.where(first_end <= closed).agg((F.count("*") - F.coalesce(counted, F.lit(0))).alias("late_rows"))
