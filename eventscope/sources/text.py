"""Text files as rows, one per line, with the file and the line number.

Spark's text source yields lines but not their position.  Line numbers are
derived without collecting anything:

* every file split (``_metadata.file_block_start``) is read by one task, in
  order, so ``monotonically_increasing_id`` numbers its lines consecutively;
* a small per-split summary (first id, line count) gives each split its
  offset within the file, the running sum of the line counts of the splits
  before it (adaptive execution broadcasts the summary if it turns out small);
* ``line_no = id - first id of the split + offset + 1``.

Lines are split on ``\\n`` only, so carriage returns, tabs, quotes and
non-ASCII text are kept exactly, and empty lines are rows.  Paths are returned
relative to the folder that was read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _root_text(root: str) -> str:
    r = re.sub(r"^file:(//)?", "", root)
    return r.rstrip("/") + "/"


def scan_text(reader, root: str) -> DataFrame:
    """Lines of the files under ``root`` with their split and read position.

    ``reader`` is ``spark.read`` or ``spark.readStream``.
    """
    return (reader.option("lineSep", "\n").option("recursiveFileLookup", "true")
                  .text(root)
                  .select(F.col("value").alias("line"),
                          F.col("_metadata.file_path").alias("_path"),
                          F.col("_metadata.file_block_start").alias("_block")))


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Add ``line_no`` to lines read by ``scan_text`` (batch DataFrames)."""
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = (raw.groupBy("_path", "_block")
                 .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    prefix = _root_text(root)
    # The metadata path is URL-encoded; '+' is literal in it, so protect it
    # before decoding.
    decoded = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    rel = F.substring_index(decoded, prefix, -1)
    return (raw.join(splits, ["_path", "_block"])
               .select(rel.alias("file"),
                       (F.col("_id") - F.col("_first") + F.col("_offset") + 1)
                       .cast("bigint").alias("line_no"),
                       "line"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines of all files under ``root``: ``file, line_no, line``."""
    return number_lines(scan_text(spark.read, root), root)
