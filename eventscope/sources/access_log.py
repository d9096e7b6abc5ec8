"""Ingest of raw web access-log lines.

Tokens are separated by single spaces, with empty tokens kept:
``ip user - dd/MM/yyyy:HH:mm:ss +HHMM METHOD url [more tokens]``.
The time is local time at the given UTC offset, so the instant is the local
time minus the offset.  Token 2 and tokens after 6 are ignored, and text is
kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import first_failing, parse_once

TYPED_COLUMNS = ["file", "line_no", "ip", "user_id", "event_time", "method", "url"]
QUARANTINE_COLUMNS = ["file", "line_no", "line", "reason"]

# Reasons, in the order the checks are applied.
REASONS = ["too_few_tokens", "bad_time", "bad_offset"]

# dd/MM/yyyy:HH:mm:ss with two-digit fields and a four-digit year.
TIME_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# '+' or '-' then HHMM.
OFFSET_TEXT = r"^([+-])([0-9]{2})([0-9]{2})\z"


def _field(text, pos: int, length: int = 2):
    return F.substring(text, pos, length).cast("int")


def local_epoch_seconds(text):
    """Epoch seconds of ``dd/MM/yyyy:HH:mm:ss`` read as UTC wall time, or null
    when the text is not that layout or not a real date and time.

    One regular-expression check fixes the layout, so the fields are read by
    position.
    """
    day, month, year = _field(text, 1), _field(text, 4), _field(text, 7, 4)
    hour, minute, sec = _field(text, 12), _field(text, 15), _field(text, 18)
    # make_timestamp would roll second 60 into the next minute; reject it.
    ok = text.rlike(TIME_TEXT) & (year >= 1) & (hour <= 23) & (minute <= 59) & (sec <= 59)
    ts = F.try_make_timestamp(year, month, day, hour, minute, sec, F.lit("UTC"))
    return F.when(ok, F.unix_seconds(ts))


def offset_seconds(text):
    """Signed offset of ``+HHMM`` / ``-HHMM`` in seconds, HH 00-14 and MM 00-59."""
    hh, mm = _field(text, 2), _field(text, 4)
    sign = F.when(F.substring(text, 1, 1) == "-", -1).otherwise(1)
    ok = text.rlike(OFFSET_TEXT) & (hh <= 14) & (mm <= 59)
    return F.when(ok, sign * (hh * 3600 + mm * 60))


def parse_access_log_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; good lines have a null ``reason``.

    Output: ``file, line_no, line, ip, user_id, event_time, method, url,
    reason``.
    """
    # At most 8 pieces: tokens 0-6 and the untouched rest, so a long tail of
    # extra tokens is never split.
    toks = F.split(F.coalesce(F.col("line"), F.lit("")), " ", 8)
    n = F.size(toks)

    def tok(i: int):
        return F.get(toks, i)

    local = local_epoch_seconds(tok(3))
    offset = offset_seconds(tok(4))
    reason = first_failing([
        ("too_few_tokens", n < 7),
        ("bad_time", local.isNull()),
        ("bad_offset", offset.isNull()),
    ])
    return parse_once(lines, ["file", "line_no"], [
        F.col("line").alias("line"),
        tok(0).alias("ip"),
        tok(1).alias("user_id"),
        F.timestamp_seconds(local - offset).alias("event_time"),
        tok(5).alias("method"),
        tok(6).alias("url"),
        reason.alias("reason")])


def good_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def bad_log_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_access_log(lines: DataFrame) -> DataFrame:
    """Typed request rows of the good lines, offset honoured."""
    return good_requests(parse_access_log_lines(lines))


def access_log_quarantine(lines: DataFrame) -> DataFrame:
    return bad_log_lines(parse_access_log_lines(lines))
