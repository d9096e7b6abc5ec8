"""Sliding-window counts.

Windows are half-open ``[end - size, end)``, aligned to the epoch, and one
ends every ``slide``; an event falls into ``size / slide`` windows.  Empty
windows produce no rows.

Batch counting is pane based: rows are first counted per key and *pane*
(``gcd(size, slide)`` long), which Spark combines map-side before the
shuffle, and the much smaller pane counts are dealt by key and summed into
windows by a running sum over time.  The row-level fan-out of ``size / slide``
copies per event is thus never materialised, neither in a shuffle nor in memory.
Streaming counting uses Spark's own window assignment, because state has to
be kept per window anyway.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.time import whole_seconds
from eventscope.operators.keyed import finer


def _names(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def window_spec(size, slide) -> tuple[int, int, int]:
    """``(size, slide, pane)`` in seconds."""
    size_s, slide_s = whole_seconds(size), whole_seconds(slide)
    if size_s <= 0 or slide_s <= 0:
        raise ValueError("window size and slide must be positive")
    return size_s, slide_s, math.gcd(size_s, slide_s)


def pane_counts(df: DataFrame, keys, epoch_seconds: Column, pane: int,
                weight: Column | None = None, many_keys: bool = False) -> DataFrame:
    """Rows (or summed ``weight``) per key and pane; ``pane_start`` in seconds.

    With ``many_keys`` rows are dealt to small tasks before they are counted.  Where
    few rows share a key and pane, counting before the shuffle saves nothing and
    holds a whole file split in memory.
    """
    start = epoch_seconds - F.pmod(epoch_seconds, F.lit(pane))
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    keys = [*_names(keys), "pane_start"]
    df = df.withColumn("pane_start", start)
    return (finer(df, 8, *keys) if many_keys else df).groupBy(*keys).agg(agg.alias("pane_cnt"))


def panes_to_windows(panes: DataFrame, keys, size: int, slide: int,
                     value: str = "pane_cnt", out: str = "cnt", on_time: str | None = None) -> DataFrame:
    """Sum pane values, all above 0, into every sliding window holding the pane.

    The column ``on_time``, if named, sums only panes for which the window is the first to close.

    A pane raises the running sum of its key at the first window end after it and lowers it
    after the last, so a task sorts its panes and never holds their windows.  A key's panes
    meet in one task; there are at most as many as panes fit into the time covered.
    """
    keys = _names(keys)
    panes = finer(panes, -(-size // slide), *keys)
    start, last = F.col("pane_start"), F.col("pane_start") + size
    first, after = [c - F.pmod(c, F.lit(slide)) + slide for c in (start, last)]

    def change(end: Column, total: Column, early: Column) -> Column:
        return F.struct(end.alias("_end"), total.alias("_total"), *([early.alias("_early")] if on_time else []))
    more, none = F.col(value), F.lit(0).cast("bigint")
    changes = [change(first, more, more), change(after, -more, none)]
    if on_time:
        changes.append(change(first + slide, none, -more))
    ordered = Window.partitionBy(*keys).orderBy("_end")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (panes.where(first <= last).select(*keys, F.inline(F.array(*changes)))
                 .select(*keys, "_end", F.lead("_end").over(ordered).alias("_next"), F.sum("_total").over(so_far).alias(out),
                         *([F.sum("_early").over(so_far).alias(on_time)] if on_time else []))
                 .where((F.col(out) > 0) & (F.col("_next") > F.col("_end"))))
    # Not ``F.window``, after which Spark forgets how rows were dealt and shuffles them again.
    ends = F.sequence("_end", F.col("_next") - slide, F.lit(slide).cast("bigint"))
    return (sums.select(*keys, out, *([on_time] if on_time else []), F.explode(ends).alias("_end"))
                .withColumn("window_end", F.timestamp_seconds("_end")).drop("_end")
                .withColumn("window_start", F.timestamp_seconds(
                    F.unix_seconds("window_end") - size)))


def sliding_counts(df: DataFrame, keys, epoch_seconds: Column | str,
                   size="1 hour", slide="5 minutes", where: Column | None = None,
                   out: str = "cnt", many_keys: bool = False) -> DataFrame:
    """Rows per key in every sliding window; ``many_keys`` as in ``pane_counts``.

    ``epoch_seconds`` is the event time in whole seconds.  Output:
    ``*keys, window_start, window_end, <out>``, one row per window and key with
    at least one row.
    """
    t = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    size_s, slide_s, pane = window_spec(size, slide)
    if where is not None:
        df = df.where(where)
    panes = pane_counts(df, keys, t, pane, many_keys=many_keys)
    return panes_to_windows(panes, keys, size_s, slide_s, out=out)
