"""Text reports of a window's ranking.

A report is one block of text per window end:

    ====================================
    时间: 2017-11-26 01:05:00.0
    No1:  商品ID=100  浏览量=2
    ====================================
    <empty line>

Each line ends in a newline, and one more newline closes the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.time import utc_text

# The report's fixed texts: the rule line (36 '='), the time label, and the
# key / count labels of the item and URL leaderboards.
RULE = "=" * 36
TIME_LABEL = "时间: "
ITEM_LABELS = ("商品ID", "浏览量")
URL_LABELS = ("URL", "流量")


def leaderboard(ranked: DataFrame, key: str, labels: tuple[str, str],
                window_end: str = "window_end", rank: str = "rnk",
                count: str = "cnt") -> DataFrame:
    """Fold ranked rows into one ``report`` per ``window_end``.

    The fold collects only the (at most N) ranked rows of a window, so a
    group is bounded by the ranking size, not by the input.
    """
    key_label, count_label = labels
    line = F.concat(F.lit("No"), F.col(rank).cast("string"), F.lit(":  "),
                    F.lit(key_label), F.lit("="), F.col(key).cast("string"),
                    F.lit("  "), F.lit(count_label), F.lit("="),
                    F.col(count).cast("string"), F.lit("\n"))
    folded = (ranked.groupBy(window_end)
                    .agg(F.array_sort(F.collect_list(
                        F.struct(F.col(rank).alias("r"), line.alias("text"))))
                         .alias("lines")))
    body = F.array_join(F.transform("lines", lambda x: x["text"]), "")
    report = F.concat(F.lit(RULE + "\n"), F.lit(TIME_LABEL),
                      utc_text(F.unix_seconds(F.col(window_end))), F.lit("\n"),
                      body, F.lit(RULE + "\n\n"))
    return folded.select(window_end, report.alias("report"))
