"""Item recommendations for each device, learned from the order in which items are looked at.

Items touched shortly after one another by the same device are neighbours.  A device
is served the items whose neighbours it has touched, weighted by how often both go
together beyond their own popularity; where that gives too few, popular items follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.time import SECONDS_PER_DAY
from eventscope.operators.keyed import finer, floor_div
from eventscope.operators.ranking import top_n
from eventscope.session import new_path
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import session_events

#: Learn from what came before 2026-03-08 00:00 UTC.
LEARN_UNTIL = 1_772_928_000
ITEMS_PER_DEVICE = 10
#: Each touch is paired with this many later ones of the same device and stretch of time.
NEXT_TOUCHES = 5
STRETCH_SECONDS = SECONDS_PER_DAY
#: Neighbours kept for each item; they come as one row, so common items cost no more.
NEIGHBOURS = 50


def touches_before(events: DataFrame, until: int) -> DataFrame:
    """Each touch of an item before ``until`` once."""
    return (events.where(F.col("item_id").isNotNull() & (F.col("epoch_seconds") < until))
            .select("device_id", "item_id", "epoch_seconds", "seq").distinct())


def neighbours(touches: DataFrame, popular: DataFrame, following: int = NEXT_TOUCHES, keep: int = NEIGHBOURS,
               stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Rows (item_id, places, weights): the ``keep`` items that most often come close before or after it.

    Only the next few touches are paired, so pairs grow with the touches however busy a
    device is, and a device's touches are split by time.  ``places`` are positions in ``popular``.
    """
    ahead = (Window.partitionBy("device_id", floor_div(F.col("epoch_seconds"), stretch_seconds))
             .orderBy("epoch_seconds", "seq").rowsBetween(1, following))
    pairs = (touches.select("item_id", F.collect_list("item_id").over(ahead).alias("_next"))
             .select("item_id", F.explode("_next").alias("other")).where("item_id <> other")
             .groupBy(F.least("item_id", "other").alias("a"), F.greatest("item_id", "other").alias("b")).agg(F.count("*").alias("n")))
    for item in ("a", "b"):
        pairs = pairs.join(popular.select(F.col("item_id").alias(item), F.col("devices").alias(f"{item}_devices"),
                                          F.col("position").alias(f"{item}_place")), item)
    weight = (F.col("n") / F.sqrt(F.col("a_devices") * F.col("b_devices"))).alias("weight")
    both = [F.struct(F.col(item).alias("item_id"), F.col(other).alias("other"), F.col(f"{other}_place").alias("place"), weight)
            for item, other in (("a", "b"), ("b", "a"))]
    return (top_n(pairs.select(F.inline(F.array(*both))), "item_id", [F.col("weight").desc(), F.col("other")], keep)
            .groupBy("item_id").agg(F.collect_list(F.struct("place", "weight")).alias("near"))
            .select("item_id", F.col("near.place").alias("places"), F.col("near.weight").alias("weights")))


def by_popularity(owned: DataFrame) -> DataFrame:
    """Items by the number of devices that touched them, with their position from 0 on.

    Positions are counted within ranges of equal device counts and shifted by the sizes
    of the ranges before, so items are never sorted in one task.
    """
    items = owned.groupBy("item_id").agg(F.count("*").alias("devices")).withColumn(
        "_part", F.pmod(F.xxhash64("item_id"), F.lit(256)))
    ranges = items.groupBy("devices", "_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy(F.col("devices").desc(), "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("devices", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("devices", "_part").orderBy("item_id")) - 1
    return items.withColumn("_at", within).join(starts, ["devices", "_part"]).select(
        "item_id", "devices", (F.col("_start") + F.col("_at")).alias("position"))


def best_new(owned: DataFrame, near: DataFrame, popular: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` items for each device that it has not touched, by the weights of its own items, then by popularity.

    Items are lists of positions until all lists of a device are in one task, so neither
    neighbours nor popular items are shuffled one by one.
    """
    item = owned.join(popular.select("item_id", "position"), "item_id").join(near, "item_id", "left")
    # a device's own items are those without a weight
    lists = item.select(
        "device_id", F.concat(F.array("position"), F.coalesce("places", F.array().cast("array<bigint>"))).alias("place"),
        F.concat(F.array(F.lit(None).cast("double")), F.coalesce("weights", F.array().cast("array<double>"))).alias("weight"))
    # of the first n + k popular items, a device with k items of its own has not touched n
    first = (owned.groupBy("device_id").agg((F.count("*") + n).alias("_first"))
             .withColumn("_first", F.least("_first", popular.agg(F.count("*")).scalar())))
    dealt = finer(lists.unionByName(first, allowMissingColumns=True), 8, "device_id")
    ranks = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_first") - 1),
                        lambda at: F.struct(at.alias("place"), F.lit(0.0).alias("weight")))
    new = (dealt.select("device_id", F.inline(F.when(F.col("_first").isNull(), F.arrays_zip("place", "weight")).otherwise(ranks)))
           .groupBy("device_id", "place").agg(F.sum("weight").alias("score"), F.max(F.col("weight").isNull()).alias("own"))
           .where("not own"))
    return (top_n(new, "device_id", [F.col("score").desc(), F.col("place")], n, "rank")
            .join(popular.select("item_id", F.col("position").alias("place")), "place")
            .select("device_id", "rank", "item_id", "score"))


def plain_list(owned: DataFrame, popular: DataFrame, n: int = ITEMS_PER_DEVICE) -> DataFrame:
    """The ``n`` most popular items that each device has not touched."""
    none = owned.sparkSession.createDataFrame([], "item_id bigint, places array<bigint>, weights array<double>")
    return best_new(owned, none, popular, n)


def item_recommendations(events: DataFrame, until: int = LEARN_UNTIL, n: int = ITEMS_PER_DEVICE) -> DataFrame:
    """Up to ``n`` items for each device seen before ``until`` that it has not touched, best first.

    ``score`` sums the weights of a device's own items; it is 0 for items that only
    popularity speaks for.
    """
    spark = events.sparkSession
    touches = save_table(spark, touches_before(events, until), "touches")
    owned = save_table(spark, touches.select("device_id", "item_id").distinct(), "owned_items")
    popular = save_table(spark, by_popularity(owned), "popular_items")
    return best_new(owned, neighbours(touches, popular), popular, n)


def hits(events: DataFrame, recommended: DataFrame, until: int = LEARN_UNTIL) -> int:
    """How many recommended items their device first touches from ``until`` on."""
    later = events.where(F.col("epoch_seconds") >= until).select("device_id", "item_id").distinct()
    return recommended.join(later, ["device_id", "item_id"], "left_semi").count()


def recommendation_quality(events: DataFrame, recommended: DataFrame, until: int = LEARN_UNTIL,
                           n: int = ITEMS_PER_DEVICE) -> DataFrame:
    """One row: hits of the recommendations and of the plain list of popular items."""
    spark = events.sparkSession
    owned = save_table(spark, touches_before(events, until).select("device_id", "item_id").distinct(), "owned_items")
    plain = plain_list(owned, save_table(spark, by_popularity(owned), "popular_items"), n)
    return spark.createDataFrame(
        [(hits(events, recommended, until), hits(events, plain, until))], "hits bigint, plain_hits bigint")


def item_recommendations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write recommendations for the devices of the session table, and their quality beside them."""
    events, path = session_events(spark, base_dir), new_path(spark, "recommendations")
    item_recommendations(events).write.parquet(f"{path}/items")
    recommended = spark.read.parquet(f"{path}/items")
    recommendation_quality(events, recommended).write.parquet(f"{path}/quality")
    return recommended
