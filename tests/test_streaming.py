"""Streaming forms agree with the batch forms, across splits and restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventscope.plans import items, logins, orders
from eventscope.sources import tables
from eventscope.streaming import bursts, ingest, reports, sequences, windows
from eventscope.sources.text import read_lines
from eventscope.sources import behavior_csv
from tests.reference import spark_rows

FAR = 4102444800  # 2100-01-01, a sentinel beyond every test event


def _write_batches(folder, schema, batches, start=0):
    """One Parquet file per micro-batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for k, rows in enumerate(batches, start):
        _write_file(os.path.join(folder, f"b-{k:04d}.parquet"), schema, rows, k)


def _write_file(path, schema, rows, k):
    arrow = pa.schema([(f.name, pa.int64() if f.dataType.typeName() == "long" else pa.string())
                       for f in schema.fields])
    cols = list(zip(*rows)) if rows else [[] for _ in arrow]
    pq.write_table(pa.table({f.name: list(c) for f, c in zip(arrow, cols)}, schema=arrow), path)
    os.utime(path, (1_000_000 + k, 1_000_000 + k))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None, q.exception()




def _window_run(spark, batches, n=2):
    d = tempfile.mkdtemp(prefix="stream-win-")

    schema = T.StructType([T.StructField("key", T.StringType()),
                           T.StructField("t", T.LongType())])
    _write_batches(os.path.join(d, "in"), schema, batches)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                   .parquet(os.path.join(d, "in"))
                   .withColumn("ts", F.timestamp_seconds("t")))
    counts = windows.stream_window_counts(stream, "key", "ts", "10 seconds", "5 seconds",
                                          "0 seconds")
    _run(windows.start_ranked_windows(counts, "window_end",
                                      [F.col("cnt").desc(), F.col("key")], n,
                                      os.path.join(d, "out"), os.path.join(d, "cp")))
    if not os.path.exists(os.path.join(d, "out")):
        return []
    rows = spark.read.parquet(os.path.join(d, "out")).collect()
    return sorted((int(r.window_end.timestamp()), r.key, r.cnt, r.rnk) for r in rows)


def test_windows_close_only_after_watermark(spark):
    ev = [("a", 1), ("a", 2), ("b", 3), ("c", 6)]
    assert [r[0] for r in _window_run(spark, [ev])] == [5, 5]
    got = _window_run(spark, [ev, [("z", 100)]])
    assert got == [(5, "a", 2, 1), (5, "b", 1, 2), (10, "a", 2, 1), (10, "b", 1, 2),
                   (15, "c", 1, 1)]


def test_late_row_left_out_of_closed_window_only(spark):
    got = _window_run(spark, [[("a", 12)], [("a", 12)], [("L", 7)], [("z", 100)]], n=5)
    assert (10, "L", 1, 2) not in got
    assert (15, "L", 1, 2) in got


def _login_history(seed, n=400):
    rnd = random.Random(seed)
    rows, seq, t = [], 0, 1000
    for _ in range(n):
        t += rnd.choice([0, 0, 1, 1, 2, 3, 5])
        seq += 1
        late = t - rnd.choice([0, 0, 0, 0, 4]) if rnd.random() < 0.2 else t
        row = (rnd.choice([1, 1, 1, 2, 3]), rnd.choice(["x", "y", None]),
               rnd.choice(["fail", "fail", "success", None, "FAIL"]), late, seq)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    return rows


def _split(rows, k):
    step = (len(rows) + k - 1) // k
    return [rows[i:i + step] for i in range(0, len(rows), step)]


@pytest.mark.parametrize("splits", [1, 5])
def test_stream_bursts_equal_batch(spark, splits):
    rows = _login_history(splits)
    d = tempfile.mkdtemp(prefix="stream-burst-")
    sentinel = [(-1, None, "sentinel", FAR, 10 ** 9)]
    _write_batches(os.path.join(d, "in"), tables.LOGIN_EVENTS, _split(rows, splits) + [sentinel])
    stream = (spark.readStream.schema(tables.LOGIN_EVENTS).option("maxFilesPerTrigger", "1")
                   .parquet(os.path.join(d, "in")))
    # a delay beyond the greatest lateness drops no row
    out = os.path.join(d, "out")
    _run(windows.start_append(bursts.stream_fail_bursts(stream, delay="10 seconds"), out,
                              os.path.join(d, "cp")))
    batch = logins.login_fail_bursts(spark.createDataFrame(rows, tables.LOGIN_EVENTS))
    assert spark_rows(spark.read.schema(bursts.ALERT_SCHEMA).parquet(out)) == spark_rows(batch)


def _order_history(seed, n=300):
    rnd = random.Random(seed)
    rows, seq, t = [], 0, 5000
    for _ in range(n):
        t += rnd.choice([0, 10, 60, 300])
        seq += 1
        rows.append((rnd.randint(1, 8), rnd.choice(["create", "pay", "pay", "modify", None]),
                     t, seq))
    return rows


def test_stream_orders_equal_batch_across_restart(spark):
    rows = _order_history(3)
    d = tempfile.mkdtemp(prefix="stream-order-")
    parts = _split(rows, 6) + [[(-1, "sentinel", FAR, 10 ** 9)]]
    inp, out, cp = (os.path.join(d, x) for x in ("in", "out", "cp"))
    # the first three batches arrive, the job stops, the rest arrive later
    _write_batches(inp, tables.ORDER_EVENTS, parts[:3])

    def start():
        stream = (spark.readStream.schema(tables.ORDER_EVENTS)
                       .option("maxFilesPerTrigger", "1").parquet(inp))
        return sequences.start_routed(sequences.stream_order_results(stream), out, cp)

    _run(start())
    for k, part in enumerate(parts[3:], start=3):
        _write_file(os.path.join(inp, f"b-{k:04d}.parquet"), tables.ORDER_EVENTS, part, k)
    _run(start())
    got = spark.read.parquet(out).select("order_id", "status", "create_seq", "pay_seq")
    batch = orders.order_results(orders.create_outcomes(
        spark.createDataFrame(rows, tables.ORDER_EVENTS)))
    assert spark_rows(got) == spark_rows(batch)
    assert {r.status for r in spark.read.parquet(out).select("status").distinct().collect()} \
        <= {"success", "timeout"}


def test_file_ingest_exactly_once_across_restart(spark):
    d = tempfile.mkdtemp(prefix="stream-ingest-")
    files = os.path.join(d, "files")
    out, cp = os.path.join(d, "out"), os.path.join(d, "cp")
    lines = {
        "behavior/dt=2026-03-02/a.csv": ["1,2,3,pv,1772409600", "bad line", "", "4,5,6,buy,1772409601"],
        "behavior/dt=2026-03-02/b.csv": ["user_id,item_id,category_id,behavior,timestamp",
                                         "7,8,9,cart,1772409602"],
        "behavior/dt=2026-03-03/c.csv": ["10,11,12,pv,1772496000,extra"],
    }

    def put(name):
        path = os.path.join(files, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(x + "\n" for x in lines[name]))

    put("behavior/dt=2026-03-02/a.csv")
    _run(ingest.start_behavior_ingest(spark, files, out, cp, max_files_per_trigger=1))
    put("behavior/dt=2026-03-02/b.csv")
    put("behavior/dt=2026-03-03/c.csv")
    _run(ingest.start_behavior_ingest(spark, files, out, cp, max_files_per_trigger=1))
    _run(ingest.start_behavior_ingest(spark, files, out, cp, max_files_per_trigger=1))
    table = spark.read.parquet(out)
    good = table.where("outcome = 'good'").select(*behavior_csv.TYPED_COLUMNS)
    bad = table.where("outcome = 'bad'").select("file", "line_no", "line", "reason")
    expected = behavior_csv.parse_behavior_lines(read_lines(spark, files))
    assert spark_rows(good) == spark_rows(behavior_csv.good_behavior_rows(expected))
    assert spark_rows(bad) == spark_rows(behavior_csv.bad_behavior_lines(expected))
    assert good.count() == 4 and bad.count() == 3


def test_late_row_in_the_next_batch_still_counts(spark):
    # Spark's late-row filter uses the previous batch's watermark, so a row
    # arriving right after the batch that moved the watermark still counts.
    got = _window_run(spark, [[("a", 12)], [("L", 7)], [("z", 100)]], n=5)
    # "L" sorts before "a" by code point, so it ranks first on equal counts
    assert (10, "L", 1, 1) in got
    assert (15, "L", 1, 1) in got and (15, "a", 1, 2) in got


def _restarted(spark, rows, schema, detect, quiet=()):
    """The alerts of a stream that stops halfway and goes on with other shuffle settings."""
    d = tempfile.mkdtemp(prefix="stream-restart-")
    inp, out, cp = (os.path.join(d, x) for x in ("in", "out", "cp"))
    parts = _split(rows, 6)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, batches, start in (("2", parts[:3], 0), ("4", parts[3:] + list(quiet), 3)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            _write_batches(inp, schema, batches, start)
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inp)
            _run(windows.start_append(detect(stream), out, cp))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return spark.read.parquet(out)


def test_stream_pairs_equal_batch_across_restart(spark):
    rows = _login_history(9)
    found = _restarted(spark, rows, tables.LOGIN_EVENTS,
                       lambda s: sequences.stream_fail_pairs(s, delay="10 seconds"),
                       [[(-1, None, "sentinel", FAR, 10 ** 9)]])
    batch = logins.login_fail_pairs(spark.createDataFrame(rows, tables.LOGIN_EVENTS))
    assert spark_rows(found.select(*batch.columns)) == spark_rows(batch)


def test_quiet_batches_raise_no_false_burst(spark):
    # made-up logins: the success at 100 anchors the flush at 102, between the two failures
    rows = [(1, "x", "success", 100, 1), (2, "x", "success", 101, 2), (1, "x", "fail", 102, 3),
            (2, "x", "success", 102, 4), (1, "x", "fail", 103, 5), (2, "x", "success", 104, 6)]
    found = _restarted(spark, rows, tables.LOGIN_EVENTS, bursts.stream_fail_bursts,
                       [[(-1, None, "sentinel", FAR, 10 ** 9)]])
    batch = logins.login_fail_bursts(spark.createDataFrame(rows, tables.LOGIN_EVENTS))
    assert spark_rows(found) == spark_rows(batch)


def test_rows_left_out_counts_rows_not_windows(spark):
    d = tempfile.mkdtemp(prefix="stream-late-")
    # the rows at 7 come after the window that ends at 10 has closed; the one at 2 has missed two windows
    batches = [[("a", 12)], [("a", 12)], [("L", 7), ("L", 7), ("M", 2)], [("z", 100)]]
    _write_batches(os.path.join(d, "in"), T.StructType([T.StructField("key", T.StringType()), T.StructField("t", T.LongType())]), batches)

    def rows(reader):
        return reader.schema("key string, t long").parquet(os.path.join(d, "in")).withColumn("ts", F.timestamp_seconds("t"))
    counts = windows.stream_window_counts(rows(spark.readStream.option("maxFilesPerTrigger", "1")), "key", "ts",
                                          "10 seconds", "5 seconds", "0 seconds", on_time="on_time")
    _run(windows.start_append(counts, os.path.join(d, "out"), os.path.join(d, "cp")))
    late = windows.rows_left_out(rows(spark.read), spark.read.parquet(os.path.join(d, "out")), "ts", "5 seconds")
    assert [tuple(r) for r in late.collect()] == [(3,)]


def test_live_reports_are_published_once_across_restarts(spark):
    d = tempfile.mkdtemp(prefix="stream-reports-")
    files, out, cp = (os.path.join(d, x) for x in ("files", "out", "cp"))
    start = 1772409600
    made_up = [[f"1,{item},3,{what},{start + t}" for item, what, t in part] + ["not a line"] for part in (
        [(10, "pv", 0), (10, "pv", 5), (20, "pv", 9), (30, "buy", 10)],
        [(20, "pv", 4000), (40, "cart", 4001)],
        [(20, "pv", 4100), (10, "pv", 9000)])]
    os.makedirs(files)
    published = []
    for k, lines in enumerate([*made_up, ["0,0,0,last,4102444800"]]):
        with open(os.path.join(files, f"{k}.csv"), "w") as f:
            f.write("".join(x + "\n" for x in lines))
        _run(reports.start_item_reports(spark, files, out, cp))
        published.append(reports.read_reports(spark, out).count())
    assert published[0] == 0 < published[1] < published[3]
    batch = items.hot_items_job(spark, read_lines(spark, files))
    assert spark_rows(reports.read_reports(spark, out)) == spark_rows(batch)


def test_window_counts_kept_as_panes(spark, tmp_path):
    """Each micro-batch closes windows; a late row counts only where its window is still open, and a replay changes nothing."""
    folder, sink, cp = (str(tmp_path / n) for n in ("in", "counts", "checkpoint"))
    schema = "key string, ts timestamp"

    def step(*rows):
        spark.createDataFrame(rows, "key string, s bigint").select("key", F.timestamp_seconds("s").alias("ts")).coalesce(1).write.mode("append").parquet(folder)
        _run(windows.start_window_counts(spark.readStream.schema(schema).parquet(folder), "key", "ts", "10 seconds", "5 seconds",
                                         "1 second", sink, cp, where=F.col("key") != "clock", on_time="on_time"))
        found = spark.read.parquet(sink).select(F.unix_seconds("window_end").alias("e"), "key", "cnt", "on_time").collect()
        return sorted(tuple(r) for r in found)

    assert step(("a", 1), ("a", 6), ("b", 7), ("clock", 11)) == [(5, "a", 1, 1), (10, "a", 2, 1), (10, "b", 1, 1)]
    # second 3 comes after both of its windows have closed, second 8 after the first of them
    closed = step(("a", 3), ("a", 8), ("clock", 100))
    assert closed == [(5, "a", 1, 1), (10, "a", 2, 1), (10, "b", 1, 1), (15, "a", 2, 0), (15, "b", 1, 0)]
    assert step(("clock", 101)) == closed


def test_panes_that_wait_count_the_late_rows_that_state_counts(spark, tmp_path):
    """The same windows as from counts in Spark's state, and no panes left of windows written long ago."""
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("t", T.LongType())])
    late = [[("a", 12), ("a", 3)], [("L", 7), ("M", 1)], [("L", 7), ("a", 31)], [("L", 8), ("b", 21)], [("c", 24), ("b", 90)]]
    folder, sink, cp = (str(tmp_path / n) for n in ("in", "counts", "checkpoint"))
    _write_batches(folder, schema, [*late, [("end", FAR)], [("end", FAR)]])
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
              .withColumn("ts", F.timestamp_seconds("t")))
    how = ("key", "ts", "10 seconds", "5 seconds", "1 second")
    _run(windows.start_append(windows.stream_window_counts(stream, *how, on_time="on_time"), f"{sink}-state", f"{cp}-state"))
    _run(windows.start_window_counts(stream, *how, sink, cp, on_time="on_time", wait=1))
    state, panes = [sorted(tuple(r) for r in spark.read.parquet(p).select("window_end", "key", "cnt", "on_time").collect())
                    for p in (f"{sink}-state", sink)]
    assert panes == state and len(panes) > 8
    left = spark.read.parquet(f"{cp}/panes")
    assert {r.key for r in left.select("key").distinct().collect()} == {"b", "c", "end"}


def test_published_counts_are_read_in_small_parts(spark, tmp_path):
    """However much a micro-batch closes, a task that ranks it gets a bounded part; the caller's settings stay."""
    folder, sink, cp = (str(tmp_path / n) for n in ("in", "counts", "checkpoint"))
    keys = spark.range(20_000).select(F.col("id").alias("key"), F.timestamp_seconds(F.lit(1)).alias("ts"))
    keys.union(spark.range(1).select("id", F.timestamp_seconds(F.lit(100)))).write.parquet(folder)
    setting, parts = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(setting)

    def publish(counts, _):
        parts.extend(r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect())
    _run(windows.start_window_counts(spark.readStream.schema("key bigint, ts timestamp").parquet(folder), "key", "ts",
                                     "10 seconds", "5 seconds", "1 second", sink, cp, publish=publish, split_bytes=2000))
    assert sum(parts) == 40_000 and max(parts) < 4000
    assert spark.conf.get(setting) == before
