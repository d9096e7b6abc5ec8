"""Sinks and merges are idempotent: rewriting or replaying adds nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventscope.plans import ingest, items, orders
from eventscope.sources import tables
from eventscope.sources.sinks import append_new_rows
from tests.reference import spark_rows


def _tmp():
    return tempfile.mkdtemp(prefix="sink-test-")


def test_result_sink_rewrite_replaces_dates(spark, sf001):
    events = tables.behavior_events(spark, sf001)
    path = os.path.join(_tmp(), "out")
    first = spark_rows(items.result_sink(spark, events, path))
    again = spark_rows(items.result_sink(spark, events, path))
    assert first == again
    expected = items.hot_items(events).withColumn(
        "window_date", F.to_date("window_end")).select(
        "window_date", "window_end", "item_id", "cnt", "rnk")
    assert spark_rows(expected) == first


def test_append_new_rows_is_idempotent(spark, sf001):
    events = tables.login_events(spark, sf001).distinct()
    path = os.path.join(_tmp(), "dedup")
    append_new_rows(events, path, events.columns)
    append_new_rows(events, path, events.columns)
    assert spark.read.parquet(path).count() == events.count()


def test_ingest_rerun_adds_nothing(spark, sf001):
    lines = tables.behavior_lines(spark, sf001)
    path = os.path.join(_tmp(), "ingest")
    ingest.run_behavior_ingest(lines, path)
    once = spark_rows(ingest.read_typed(spark, path, ["file", "line_no", "user_id"]))
    ingest.run_behavior_ingest(lines, path)
    twice = spark_rows(ingest.read_typed(spark, path, ["file", "line_no", "user_id"]))
    assert once == twice
    n_bad = ingest.read_quarantine(spark, path).count()
    assert len(once) + n_bad == lines.count()


def test_order_status_merge_in_batches(spark, sf001):
    events = tables.order_events(spark, sf001)
    root = _tmp()
    cuts = events.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    bounds = [None] + cuts + [None]
    for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") >= lo)
        if hi is not None:
            cond = cond & (F.col("seq") < hi)
        batch = events.where(cond)
        previous = orders.merge_order_batch(spark, batch, k, f"{root}/h", f"{root}/s")
        # a replay of the same batch, landed as a file, changes nothing
        batch.write.parquet(f"{root}/landed{k}")
        once = spark_rows(spark.read.parquet(previous))
        landed = spark.read.parquet(f"{root}/landed{k}")
        assert orders.merge_order_batch(spark, landed, k, f"{root}/h", f"{root}/s") == previous
        assert spark_rows(spark.read.parquet(previous)) == once
    merged = spark_rows(spark.read.parquet(previous))
    assert merged == spark_rows(orders.order_status(events))


def test_ingest_keeps_other_files_and_replaces_corrected_ones(spark):
    path, good, bad = os.path.join(_tmp(), "t"), "1,2,3,pv,1772712000", "broken"

    def ingested(rows):
        ingest.run_behavior_ingest(spark.createDataFrame(rows, tables.RAW_LINES), path)
        return (sorted(r[0] + str(r[1]) for r in ingest.read_typed(spark, path, ["file", "line_no"]).collect()),
                sorted(r["file"] for r in ingest.read_quarantine(spark, path).collect()))
    assert ingested([("d/a.csv", 1, good), ("d/a.csv", 2, bad)]) == (["d/a.csv1"], ["d/a.csv"])
    assert ingested([("d/b.csv", 1, good)]) == (["d/a.csv1", "d/b.csv1"], ["d/a.csv"])
    assert ingested([("d/a.csv", 1, good), ("d/a.csv", 2, good)]) == (["d/a.csv1", "d/a.csv2", "d/b.csv1"], [])
    assert ingested([]) == (["d/a.csv1", "d/a.csv2", "d/b.csv1"], [])


def test_result_sink_without_rows(spark, sf001):
    none = tables.behavior_events(spark, sf001).where("false")
    assert items.result_sink(spark, none, os.path.join(_tmp(), "out")).count() == 0
