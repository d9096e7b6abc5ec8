"""Ingest of raw behaviour CSV lines.

The layout is positional, with no quoting and no header:
``user_id,item_id,category_id,behavior,epoch_seconds``.  A line is split at
every comma with empty fields kept; further fields are ignored.  Nothing is
trimmed, so a space, an empty field, a header line or letters make a line
bad.  Each bad line gets the first failing check as its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import first_failing, parse_once, strict_integer
from eventscope.functions.time import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

TYPED_COLUMNS = ["file", "line_no", "user_id", "item_id", "category_id",
                 "behavior", "event_time"]
QUARANTINE_COLUMNS = ["file", "line_no", "line", "reason"]

# Reasons, in the order the checks are applied.
REASONS = ["too_few_fields", "bad_user_id", "bad_item_id", "bad_category_id",
           "bad_time"]


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; good lines have a null ``reason``.

    Output: ``file, line_no, line, user_id, item_id, category_id, behavior,
    event_time, reason``.
    """
    # At most 6 pieces: fields 1-5 and the untouched rest of the line.
    fields = F.split(F.coalesce(F.col("line"), F.lit("")), ",", 6)
    n = F.size(fields)

    def field(i: int):
        return F.get(fields, i)

    user_id = strict_integer(field(0))
    item_id = strict_integer(field(1))
    category_id = strict_integer(field(2), "int")
    seconds = strict_integer(field(4))
    in_years = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    reason = first_failing([
        ("too_few_fields", n < 5),
        ("bad_user_id", user_id.isNull()),
        ("bad_item_id", item_id.isNull()),
        ("bad_category_id", category_id.isNull()),
        ("bad_time", ~F.coalesce(in_years, F.lit(False))),
    ])
    return parse_once(lines, ["file", "line_no"], [
        F.col("line").alias("line"),
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        category_id.alias("category_id"),
        field(3).alias("behavior"),
        F.when(in_years, F.timestamp_seconds(seconds)).alias("event_time"),
        reason.alias("reason")])


def good_behavior_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def bad_behavior_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_behavior(lines: DataFrame) -> DataFrame:
    """Typed behaviour rows of the good lines; repeats stay repeated."""
    return good_behavior_rows(parse_behavior_lines(lines))


def behavior_quarantine(lines: DataFrame) -> DataFrame:
    """The lines that fail the layout, with the reason for each."""
    return bad_behavior_lines(parse_behavior_lines(lines))
