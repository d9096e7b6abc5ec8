"""Sinks: Parquet tables written idempotently.

* ``write_partitions`` replaces exactly the partitions present in the data
  (dynamic partition overwrite), so writing the same result again for the
  same dates replaces them instead of adding rows twice.
* ``replace_days`` does the same for days, those that have lost all their rows
  included.
* ``append_new_rows`` appends only rows whose key is not yet in the target,
  so a replayed batch adds nothing.
* ``save_table`` writes a DataFrame under the shared work folder and reads it
  back: the written table is the job's output and also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from eventscope.operators.quality import distinct_rows
from eventscope.session import new_path


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or nothing if there is no such folder; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions it contains."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def replace_days(df: DataFrame, days: DataFrame, path: str) -> DataFrame:
    """Write ``df`` partitioned by its ``day`` and return the whole table at ``path``.

    Every day of ``days`` is replaced, also one that ``df`` has no rows for any more:
    such a day gets a marker row, which the returned table leaves out.
    """
    marked = df.withColumn("_row", F.lit(True)).unionByName(
        days.select("day").distinct().withColumn("_row", F.lit(False)), allowMissingColumns=True)
    write_partitions(marked, path, ["day"])
    return df.sparkSession.read.schema(marked.schema).parquet(path).where("_row").select(*df.columns)


def append_new_rows(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose ``keys`` are not yet present in the table at ``path``.

    ``df`` must itself hold each key once (e.g. a deduplicated batch).
    """
    existing = read_if_exists(df.sparkSession, path)
    if existing is not None:
        # null-safe key equality: a null key matches a null key
        old = existing.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_old_{k}"))
            cond = c if cond is None else cond & c
        df = df.join(old, cond, "left_anti")
    df.write.mode("append").parquet(path)


def write_deduplicated(df: DataFrame, path: str) -> DataFrame:
    """Append the distinct rows of ``df`` that the table at ``path`` lacks and
    return the table.  Copies collapse map-side before the shuffle, and a rerun
    or a replayed batch adds no row twice."""
    append_new_rows(distinct_rows(df), path, df.columns)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_table(spark: SparkSession, df: DataFrame, name: str,
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it back."""
    path = new_path(spark, name)
    w = df.write.mode("error")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)

