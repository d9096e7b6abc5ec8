"""Groups of nodes that links join directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.sources.sinks import save_table


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, group): for each linked node the smallest node that it is joined with.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats, loops and nulls
    do not matter.  In each pass every node takes the smallest name among its neighbours,
    and then the name of that name, so that a long chain needs few passes.  Each pass is
    written to the work folder, and a node with very many neighbours is combined before
    the shuffle.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select("a", "b")
    links = save_table(spark, links.union(links.select("b", "a")).distinct(), "links")
    named = save_table(spark, links.groupBy("a").agg(F.min("b").alias("b"))
                       .select(F.col("a").alias("node"), F.least("a", "b").alias("group")), "groups")
    while True:
        near = links.join(named, links["b"] == named["node"]).groupBy("a").agg(F.min("group").alias("near"))
        nearer = named.join(near, named["node"] == near["a"]).select("node", F.least("group", "near").alias("group"), "near")
        names = named.select(F.col("node").alias("name"), F.col("group").alias("further"))
        new = save_table(spark, nearer.join(names, nearer["group"] == names["name"]).select(
            "node", F.least("group", "further").alias("group")), "groups")
        # names only ever fall, so an equal sum means that none has changed
        total = F.sum(F.col("group").cast("decimal(38,0)"))
        if new.agg(total).first() == named.agg(total).first():
            return new
        named = new
