"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Re-link the neighbours of every node to the smallest of them.

    With ``both_ways`` a node hands its larger neighbours to the smallest node
    it knows; otherwise it hands over its smaller neighbours and itself.
    """
    near = links.union(links.select("b", "a")) if both_ways else links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    handed = near.join(least, "a")
    if both_ways:
        moved = handed.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (handed.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component): the smallest node that each linked node reaches.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats, loops
    and nulls do not matter, and nodes without links are absent from the
    result.  Each pass moves links toward the smallest node of a component, so
    the number of links never grows and the passes needed grow with the
    logarithm of a component's size.  A node with very many neighbours is
    reduced by a partial aggregate, and its join rows can be split.
    """
    now = saved(links.where("a <> b")
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct(), "links")
    state = None
    while True:
        now = saved(_toward_smallest(_toward_smallest(now, True), False), "links")
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(now.select("b", "b").distinct()))
