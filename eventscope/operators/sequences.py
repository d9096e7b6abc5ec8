"""Two-step sequence matching with a bound: A directly followed by B.

For every event satisfying the first predicate, the very next event of the
same key (any type) decides the outcome:

====================================  ===============
next event of the same key            status
====================================  ===============
none, or ``gap >= within``            ``timeout``
``gap < within`` and second predicate ``success``
``gap < within`` otherwise            ``interrupted``
====================================  ===============

Events are ordered by ``(time, seq)``; matches may overlap, and the bound is
exclusive.  Predicates are evaluated on the event rows as boolean columns, so
callers pass any Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.operators.keyed import BUCKET_SECONDS, with_next

SUCCESS, TIMEOUT, INTERRUPTED = "success", "timeout", "interrupted"


def match_sequence(df: DataFrame, keys, first: Column, second: Column,
                   within: int, time_col: str = "epoch_seconds",
                   seq_col: str = "seq", payload: list[str] | None = None,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per event satisfying ``first``, with its outcome.

    Output: the input columns plus ``status``, ``next_<time>``, ``next_<seq>``,
    ``next_<payload>`` and ``gap``.  Payload columns of the next event are
    carried for projections such as the second event's type.
    """
    payload = list(payload or [])
    flagged = (df.withColumn("_is_first", F.coalesce(first, F.lit(False)))
                 .withColumn("_is_second", F.coalesce(second, F.lit(False))))
    nxt = with_next(flagged, keys, time_col, seq_col,
                    payload=payload + ["_is_second"], bucket_seconds=bucket_seconds)
    gap = F.col("next_" + time_col) - F.col(time_col)
    status = (F.when(F.col("next_" + time_col).isNull() | (gap >= within), TIMEOUT)
               .when(F.col("next__is_second"), SUCCESS)
               .otherwise(INTERRUPTED))
    return (nxt.where(F.col("_is_first"))
               .withColumn("gap", gap)
               .withColumn("status", status)
               .drop("_is_first", "_is_second", "next__is_second"))
