"""Continuous ingest of arriving text files, exactly once across restarts.

The file stream source records in its checkpoint which files each
micro-batch read, so a restart neither skips nor repeats a file.  Inside
``foreachBatch`` the batch's lines are numbered per file, parsed, and written
to one table partitioned by ``outcome`` (typed rows or quarantined lines) and
``batch_id``; a replayed batch overwrites its own partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventscope.plans.ingest import route_parsed
from eventscope.sources import access_log, behavior_csv
from eventscope.sources.text import number_lines, scan_text


def start_file_ingest(spark: SparkSession, root: str, parse: Callable[[DataFrame], DataFrame],
                      typed: list[str], out_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = scan_text(reader, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = route_parsed(parse(number_lines(batch, root)), typed)
        (routed.withColumn("batch_id", F.lit(batch_id))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("outcome", "batch_id").parquet(out_path))

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def start_behavior_ingest(spark, root, out_path, checkpoint, **kw) -> StreamingQuery:
    return start_file_ingest(spark, root, behavior_csv.parse_behavior_lines,
                             behavior_csv.TYPED_COLUMNS, out_path, checkpoint, **kw)


def start_access_log_ingest(spark, root, out_path, checkpoint, **kw) -> StreamingQuery:
    return start_file_ingest(spark, root, access_log.parse_access_log_lines,
                             access_log.TYPED_COLUMNS, out_path, checkpoint, **kw)
