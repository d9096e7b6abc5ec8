"""Top-N per group and overall.

Ranks are dense positions 1, 2, ... with no ties or gaps (``row_number``),
ordered by the given columns; ties in the leading measure are broken by the
remaining columns, normally the key ascending.  For small ``n`` Spark plans a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most ``n`` rows per group and a hot group never reaches one task in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_by, order_by: list[Column], n: int,
          rank: str = "rnk") -> DataFrame:
    """Rows ranked 1..n within each group."""
    groups = [group_by] if isinstance(group_by, str) else list(group_by)
    w = Window.partitionBy(*groups).orderBy(*order_by)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
              .where(F.col(rank) <= n))


def top_n_overall(df: DataFrame, order_by: list[Column], n: int,
                  rank: str = "rnk") -> DataFrame:
    """The first ``n`` rows of the whole input, ranked 1..n.

    The limit runs as a distributed take-ordered (per-partition top-n, then a
    merge of at most ``n`` rows per partition); only the final ``n`` rows are
    numbered.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank, F.row_number().over(w).cast("int"))
