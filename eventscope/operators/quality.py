"""Validation and exactly-once helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import first_failing


def quarantine(df: DataFrame, checks: list[tuple[str, Column]],
               reason: str = "reason") -> DataFrame:
    """Rows failing at least one check, with the first failing check's name.

    ``checks`` are ``(reason, failed)`` pairs in the order they are applied;
    rows passing every check produce no output.  Repeats stay repeated.
    """
    return (df.withColumn(reason, first_failing(checks))
              .where(F.col(reason).isNotNull()))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal to nulls).

    Planned as a hash aggregate over all columns with a map-side partial
    step, so a group of copies collapses before the shuffle however large
    it is.
    """
    return df.distinct()


def not_in(c: Column, allowed: list[str]) -> Column:
    """``c`` is not exactly one of ``allowed`` (null-safe: null counts as not in)."""
    return ~F.coalesce(c.isin(*allowed), F.lit(False))
