"""Strict text-to-value checks used by the ingest parsers.

Spark's casts are lenient: they trim white space and accept forms the raw
layouts forbid.  These helpers first test the exact textual form with a
regular expression and only then cast, so a value is accepted exactly when
its text is well formed and in range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, to the very end of the text
# (``\z`` rather than ``$``, which would also accept a trailing line break).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def strict_integer(text: Column, type_name: str = "bigint") -> Column:
    """The integer written in ``text``, or null when not an in-range integer."""
    return F.when(text.rlike(INTEGER_TEXT), try_cast(text, type_name))


def first_failing(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is true, else null.

    ``checks`` is an ordered list of ``(reason, failed)`` pairs; a null
    condition counts as passed, so each condition must itself be null-safe.
    """
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def parse_once(df: DataFrame, keep: list[str], parsed: list[Column]) -> DataFrame:
    """Select ``keep`` and the ``parsed`` expressions, evaluated once per row.

    Filters on parsed fields (``reason IS NULL``, a window's null check) would
    otherwise be pushed below the projection with the whole parse copied into
    them, several times over, which is slow and can exceed the code
    generator's method size.  Wrapping the parsed fields in a one-element
    ``inline`` makes them generator output, which filters cannot be pushed
    beneath; filters on the ``keep`` columns still reach the scan.  The fields
    are computed by a projection below the generator, where shared
    sub-expressions (the split of the line) are evaluated once.
    """
    computed = df.select(*keep, *parsed)
    names = [c for c in computed.columns if c not in keep]
    return computed.select(*keep, F.inline(F.array(F.struct(*names))))
