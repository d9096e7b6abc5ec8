"""Live leaderboards: from text files as they arrive to one written report per window.

Two streams read the folder.  One ingests the files into a typed table and a
quarantine (``streaming.ingest``); this one counts keys per sliding window and
publishes a window's report in the micro-batch that closes the window.  Both keep
their place in a checkpoint, and a replayed micro-batch overwrites its own output,
so a stop loses and repeats nothing.

A window closes when a line more than ``delay`` past its end has arrived.  At the
end of all input, add a file with one line of a far later time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventscope.functions.report import ITEM_LABELS, URL_LABELS, leaderboard
from eventscope.operators.ranking import top_n
from eventscope.sources import access_log, behavior_csv
from eventscope.sources.text import scan_text
from eventscope.streaming.windows import start_window_counts


def start_reports(spark: SparkSession, root: str, parse: Callable[[DataFrame], DataFrame], key: str,
                  labels: tuple[str, str], n: int, size: str, slide: str, delay: str, out_path: str,
                  checkpoint: str, where: Column | None = None, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Publish the top ``n`` keys of each window of the files under ``root``.

    Writes the counts of closed windows to ``out_path/counts`` and their reports to
    ``out_path/reports``, a partition for each micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # the counts need no line numbers; the ingest gives them to the quarantine
    lines = scan_text(reader, root).select(F.col("_path").alias("file"), F.lit(None).cast("bigint").alias("line_no"), "line")
    good = parse(lines).where(F.col("reason").isNull())

    def publish(counts: DataFrame, batch_id: int) -> None:
        ranked = top_n(counts, "window_end", [F.col("cnt").desc(), F.col(key)], n)
        leaderboard(ranked, key, labels).write.mode("overwrite").parquet(f"{out_path}/reports/batch_id={batch_id}")

    return start_window_counts(good, key, "event_time", size, slide, delay, f"{out_path}/counts", checkpoint, where,
                               on_time="on_time", publish=publish, available_now=available_now)


def start_item_reports(spark: SparkSession, root: str, out_path: str, checkpoint: str,
                       delay: str = "1 millisecond", **kw) -> StreamingQuery:
    """The three most viewed items of each hour, every five minutes, from behaviour CSV files."""
    return start_reports(spark, root, behavior_csv.parse_behavior_lines, "item_id", ITEM_LABELS, 3, "1 hour",
                         "5 minutes", delay, out_path, checkpoint, where=F.col("behavior") == "pv", **kw)


def start_url_reports(spark: SparkSession, root: str, out_path: str, checkpoint: str,
                      delay: str = "1 second", **kw) -> StreamingQuery:
    """The five most requested URLs of each minute, every five seconds, from access-log files."""
    return start_reports(spark, root, access_log.parse_access_log_lines, "url", URL_LABELS, 5, "1 minute",
                         "5 seconds", delay, out_path, checkpoint, **kw)


def read_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """``window_end, on_time`` of every key and closed window, for ``windows.rows_left_out``."""
    return spark.read.schema("window_end timestamp, on_time bigint").parquet(f"{out_path}/counts").drop("batch_id")


def read_reports(spark: SparkSession, out_path: str) -> DataFrame:
    """All reports published so far: ``window_end, report``."""
    return spark.read.schema("window_end timestamp, report string").parquet(f"{out_path}/reports").drop("batch_id")
