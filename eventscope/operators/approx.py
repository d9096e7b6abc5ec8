"""Approximate summaries for very large inputs.

* Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): fixed
  small state per group, merged map-side, independent of row order.  Small
  groups stay in the sketch's exact coupon mode, large ones have a relative
  standard error of about ``1.04 / sqrt(2**lg_k)``.
* Heavy hitters use a one-pass, mergeable frequency summary: every input
  partition reports only its locally frequent keys (count above ``eps`` times
  the partition size, plus its local top ``k``) and its size.  The summed
  summary gives every key an upper-bound estimate with
  ``c <= estimate <= c + eps * N``, and every key with ``c > eps * N`` is
  reported by at least one partition.  The shuffle carries at most
  ``1/eps + k`` rows per partition and group instead of every distinct key.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows of counts that a task holds before it merges them for the first time.
MERGED_ROWS = 200_000


def approx_distinct(c: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values of ``c`` in the group."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def _local_summary(groups: list[str], key: str, eps: float, k: int):
    def summarise(batches):
        keys, parts, held = groups + [key], [], 0

        def merged():
            return pd.concat(parts).groupby(keys, dropna=False, as_index=False)["c"].sum()
        for pdf in batches:
            parts.append(pdf.value_counts(subset=keys, dropna=False).rename("c").reset_index())
            # merging only what has doubled keeps the time linear in the rows
            if sum(map(len, parts)) > 2 * held + MERGED_ROWS:
                parts = [merged()]
                held = len(parts[0])
        if not any(map(len, parts)):
            return
        counts = merged()
        by_group = counts.groupby(groups, dropna=False)["c"]
        counts["n"] = by_group.transform("sum")
        rank = by_group.rank(method="first", ascending=False)
        yield counts[(counts["c"] > eps * counts["n"]) | (rank <= k)]
    return summarise


def heavy_hitters(df: DataFrame, groups: list[str], key: str, eps: float,
                  k: int, out: str = "cnt") -> DataFrame:
    """Upper-bound counts of the frequent ``key`` values of every group.

    Output: ``*groups, key, <out>`` for every reported key, with
    ``true <= <out> <= true + eps * N_group``.  At least ``min(k, keys)`` keys
    are reported for every group, so a top-``k`` over the result is complete.
    """
    src = df.select(*groups, key)
    group_cols = list(groups)
    if not group_cols:
        src = src.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    fields = {f.name: f for f in src.schema.fields}
    schema = T.StructType([fields[g] for g in group_cols] + [
        T.StructField(key, fields[key].dataType, True),
        T.StructField("c", T.LongType()),
        T.StructField("n", T.LongType()),
    ])
    reports = (src.mapInPandas(_local_summary(group_cols, key, eps, k), schema)
                  .groupBy(*group_cols, key)
                  .agg(F.sum("c").alias("_rep_c"), F.sum("n").alias("_rep_n")))
    # The totals are counted apart, so the pass through Python runs once.
    total = F.count(F.lit(1)).alias("_N")
    counted = (reports.join(src.groupBy(*groups).agg(total), groups) if groups
               else reports.withColumn("_N", src.agg(total).scalar()))
    est = F.floor(F.col("_rep_c") + F.lit(eps) * (F.col("_N") - F.col("_rep_n")))
    return counted.select(*groups, key, est.cast("bigint").alias(out))


def approx_quantiles(c: Column | str, qs: list[float], accuracy: int = 10000) -> Column:
    """Array of values of ``c`` at the given quantiles (rank error ~ 1/accuracy)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, qs, accuracy)
