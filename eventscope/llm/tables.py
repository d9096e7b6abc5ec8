"""Shared access to the corpus tables and to saved intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.session import new_path
from eventscope.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a rerun,
    and it fixes ids that depend on how rows were dealt to tasks.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable fold number of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def labelled_sample(labels: DataFrame, label: str, limit: int, per_label: bool = False) -> DataFrame:
    """At most ``limit`` rows (doc_id, label) to learn from, in the order of a hash of the id.

    Rows of fold 0 are held out and rows without a 0 or 1 are left out.  With
    ``per_label`` the limit holds for each of the two labels.
    """
    known = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .where((fold(F.col("doc_id")) != 0) & F.col("label").isin(0, 1)).distinct())
    if not per_label:
        return known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    zero, one = (known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for k in (0, 1))
    return zero.union(one)


def one_row_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], largest: bool) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: that with the largest or the smallest doc_id.

    ``grouped`` takes rows (doc_id, text) and returns rows (doc_id, group).  It sees the number of
    each row in place of the doc_id, so rows that repeat an id, or have none, are told
    apart.  Rows without an id stay only if no other row of their group has one; of rows
    with the same id one stays.  ``docs`` must be a stored table, whose rows get the same
    numbers each time it is read.
    """
    # no column has so long a name
    key = max(docs.columns, key=len) + "_row"
    rows = docs.withColumn(key, F.monotonically_increasing_id())
    groups = grouped(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "group")
    ids = rows.select(key, F.col("doc_id").cast("bigint").alias("id"))
    rank = F.struct(F.col("id").isNotNull() if largest else F.col("id").isNull(), "id", F.col(key).alias("row"))
    chosen = (groups.join(ids, key).groupBy("group").agg((F.max if largest else F.min)(rank).alias("chosen"))
              .select(F.col("chosen.row").alias(key)))
    return rows.join(chosen, key, "left_semi").drop(key)
