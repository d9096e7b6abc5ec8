"""Skew-safe scans over the ordered events of each key.

Sequence detectors need, for every event, something about its neighbours in
the same key: the very next event, or an aggregate of all earlier ones.  A
plain ``Window.partitionBy(key)`` sorts each key in one task, so one key with
a third of the input would stall a whole job.  These operators partition by
``(key, bucket)`` instead, where the bucket is a coarse range of the order
column (event time or arrival sequence), and stitch buckets together with a
small per-bucket summary:

* each ``(key, bucket)`` is summarised by an aggregate (map-side combined);
* a window over the summaries, one row per bucket, carries the summary of the
  neighbouring or all earlier buckets;
* that carry is appended as one sentinel row to each bucket before the main
  window, so the main window never needs a join with the large side.

The result equals the unbucketed window exactly; only the task sizes change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ten minutes of one key meet in one task.
BUCKET_SECONDS = 600
_B = "_bucket"
_S = "_sentinel"


def _names(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def floor_div(c: Column, width: int) -> Column:
    """``floor(c / width)`` in exact integer arithmetic, negatives included."""
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("bigint")


def finer(df: DataFrame, times: int, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to ``times`` as many tasks as a shuffle of the session has.

    For steps that hold several rows in memory for each row they get.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts * times, *keys)


def time_buckets(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    """Add a bucket column that does not decrease with time within a key.

    Any width gives the same results; it only sets how much of one key meets in
    one task.
    """
    return df.withColumn(_B, floor_div(F.col(time_col), bucket_seconds))


def with_next(df: DataFrame, keys, time_col: str, seq_col: str,
              payload: list[str], bucket_seconds: int = BUCKET_SECONDS,
              prefix: str = "next_") -> DataFrame:
    """Add the very next event of the same key, ordered by ``(time, seq)``.

    Adds ``prefix + c`` for ``time_col``, ``seq_col`` and each payload column,
    all null for the last event of a key.  Rows tied on ``(time, seq)`` are
    exact copies, so their relative order does not matter.  See
    ``time_buckets`` for ``bucket_seconds``.
    """
    keys = _names(keys)
    fields = [time_col, seq_col] + [c for c in payload if c not in (time_col, seq_col)]
    rows = time_buckets(df, time_col, bucket_seconds) \
        .withColumn(_S, F.lit(False))
    # First event of every (key, bucket), and the first of the next non-empty
    # bucket of the same key.
    firsts = (rows.groupBy(*keys, _B)
                  .agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")))
    carry = (firsts
             .withColumn("_carry", F.lead("_first").over(
                 Window.partitionBy(*keys).orderBy(_B)))
             .where(F.col("_carry").isNotNull())
             .select(*keys, _B, *[F.col("_carry")[c].alias(c) for c in fields],
                     F.lit(True).alias(_S)))
    unioned = rows.unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _B).orderBy(F.col(time_col), F.col(seq_col))
    nxt = F.lead(F.struct(*[F.col(c) for c in fields])).over(w)
    out = (unioned.withColumn("_next", nxt)
                  .where(~F.col(_S)))
    return (out.select(*[c for c in df.columns],
                       *[F.col("_next")[c].alias(prefix + c) for c in fields]))


def with_prior(df: DataFrame, keys, order_by: list[str], bucket: Column,
               value: Column, how: str = "max", out: str = "prior",
               inclusive: bool = False) -> DataFrame:
    """Add an aggregate of ``value`` over the earlier rows of the same key.

    ``how`` is ``'max'`` or ``'sum'``; rows are ordered by ``order_by``, and
    ``bucket`` must not decrease along that order (e.g. a coarse range of the
    first order column).  With ``inclusive`` the row itself counts too.  The
    aggregate is null when there is no earlier row (``max``) or 0 (``sum``).
    """
    keys = _names(keys)
    agg = {"max": F.max, "sum": F.sum}[how]
    rows = (df.withColumn(_B, bucket)
              .withColumn("_v", value)
              .withColumn(_S, F.lit(0)))
    totals = rows.groupBy(*keys, _B).agg(agg("_v").alias("_tot"))
    carry = (totals
             .withColumn("_v", agg("_tot").over(
                 Window.partitionBy(*keys).orderBy(_B)
                       .rowsBetween(Window.unboundedPreceding, -1)))
             .where(F.col("_v").isNotNull())
             .select(*keys, _B, "_v", F.lit(1).alias(_S)))
    unioned = rows.unionByName(carry, allowMissingColumns=True)
    upper = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys, _B)
               .orderBy(F.col(_S).desc(), *[F.col(c) for c in order_by])
               .rowsBetween(Window.unboundedPreceding, upper))
    res = agg("_v").over(w)
    if how == "sum":
        res = F.coalesce(res, F.lit(0))
    return (unioned.withColumn(out, res)
                   .where(F.col(_S) == 0)
                   .select(*df.columns, out))
