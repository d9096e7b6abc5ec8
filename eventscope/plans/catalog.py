"""What the shop's items have to do with each other and with time.

``bought_together`` counts pairs of items in the same baskets, ``trending_items``
compares each item's recent views with its own past, and ``item_category_history``
cleans the categories that events carry into periods of validity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.time import SECONDS_PER_DAY, utc_day
from eventscope.operators.keyed import floor_div
from eventscope.operators.quality import distinct_rows
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import behavior_events, session_events

#: Items of a basket that are paired within one row, about; larger baskets are split.
BASKET_BLOCK = 256
RECENT_HALF_LIFE, USUAL_HALF_LIFE = 21_600, 259_200
VOTE_DAYS = 1


# -- items in the same baskets -------------------------------------------------

def bought_together(events: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of items that one user buys on one UTC day, with how much more often than chance.

    A basket is the set of items of a user and day.  Large baskets are dealt into blocks
    of some ``block`` items, and every two blocks of a basket meet in a group of their
    own, so that no task holds a whole basket and no pair is lost or made twice.
    """
    spark, basket = events.sparkSession, ["user_id", "day"]
    rows = save_table(spark, distinct_rows(events.where(F.col("behavior") == "buy").select(
        "user_id", utc_day("epoch_seconds").alias("day"), "item_id")), "basket_items")
    sizes = save_table(spark, rows.groupBy(*basket).count(), "basket_sizes")
    baskets = sizes.count()
    large = sizes.where(F.col("count") > block).select(*basket, F.ceil(F.col("count") / block).alias("blocks"))
    dealt = (rows.join(large, basket, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    met = (dealt.groupBy(*basket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
           .agg(F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("item_id"))).alias("first"),
                F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("item_id"))).alias("second"))
           .where((F.col("low") < F.col("high")) | (F.size("first") > 1)))
    pairs = (met.select("low", "high", "second", F.explode("first").alias("x"))
             .select("low", "high", "x", F.explode("second").alias("y"))
             .where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
             .groupBy(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"))
             .agg(F.count("*").alias("baskets")))
    holding = save_table(spark, rows.groupBy("item_id").count(), "item_baskets")

    def baskets_of(item: str) -> DataFrame:
        return holding.select(F.col("item_id").alias(f"item_{item}"), F.col("count").alias(f"baskets_{item}"))
    return (pairs.join(baskets_of("a"), "item_a").join(baskets_of("b"), "item_b")
            .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * baskets
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


# -- recent views against the item's own past ------------------------------------

def _faded(column: str, half_life: int, block_days: int) -> tuple[Column, Column]:
    """Running sums of ``column`` over an item's days, earlier ones faded by the time since then.

    Within a block of days, values are scaled up to the block's first midnight instead of
    down to each later one, so one running sum serves all days; the block is so short
    that this stays in range.  Returns the sum within the block and the factor that
    fades a value from the block's first midnight to the row's.
    """
    fade = F.pow(F.lit(2.0), -F.pmod(F.col("_day"), F.lit(block_days)) * (SECONDS_PER_DAY / half_life))
    so_far = Window.partitionBy("item_id", "_block").orderBy("_day")
    return F.sum(F.col(column) / fade).over(so_far), fade


def trending_items(events: DataFrame, recent: int = RECENT_HALF_LIFE, usual: int = USUAL_HALF_LIFE) -> DataFrame:
    """Per UTC day and item viewed on it: views, and how far recent views exceed the usual.

    ``recent`` and ``usual`` are half-lives in seconds.  Each view counts 2^(-age / half-life)
    at the midnight that ends the day, earlier days included.  Views are first summed per item and day,
    before the shuffle, so a very popular item costs one row per task and day.
    """
    block_days = max(1, int(500 * min(recent, usual) / SECONDS_PER_DAY))
    age = SECONDS_PER_DAY - F.pmod(F.col("epoch_seconds"), F.lit(SECONDS_PER_DAY))
    days = (events.where(F.col("behavior") == "pv")
            .groupBy("item_id", floor_div(F.col("epoch_seconds"), SECONDS_PER_DAY).alias("_day"))
            .agg(F.count("*").alias("views"), *[F.sum(F.pow(F.lit(2.0), -age / half_life)).alias(name)
                                                for name, half_life in (("recent", recent), ("usual", usual))])
            .withColumn("_block", floor_div(F.col("_day"), block_days)))
    for name, half_life in (("recent", recent), ("usual", usual)):
        within, fade = _faded(name, half_life, block_days)
        days = days.withColumn(f"_{name}", within).withColumn(f"{name}_fade", fade)
    # what a block hands on: its sums at its own first midnight, one row per item and block
    ends = days.groupBy("item_id", "_block").agg(F.max("_recent").alias("recent"), F.max("_usual").alias("usual"))
    earlier = Window.partitionBy("item_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_past", F.collect_list(F.struct("_block", "recent", "usual")).over(earlier))

    def handed_on(name: str, half_life: int) -> Column:
        blocks = block_days * SECONDS_PER_DAY / half_life
        return F.aggregate("_past", F.lit(0.0), lambda total, x: total + x[name] * F.pow(
            F.lit(2.0), -(F.col("_block") - x["_block"]) * blocks))
    past = ends.select("item_id", "_block", handed_on("recent", recent).alias("recent_past"),
                       handed_on("usual", usual).alias("usual_past"))
    sums = [((F.col(f"_{name}") + F.col(f"{name}_past")) * F.col(f"{name}_fade")).alias(name) for name in ("recent", "usual")]
    return days.join(past, ["item_id", "_block"]).select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "item_id", "views", *sums).withColumn(
        "trend", usual / recent * F.col("recent") / F.col("usual"))


# -- categories and when they were valid -------------------------------------------

def category_by_day(events: DataFrame, vote_days: int = VOTE_DAYS) -> DataFrame:
    """Rows (item_id, day, valid_from, valid_category): what held on each day on which an item has events.

    An item's category on a day is that of most of its events from ``vote_days`` before to
    ``vote_days`` after, the smallest of equals; a day without votes takes over the one before.
    """
    counts = (events.where(F.col("item_id").isNotNull())
              .groupBy("item_id", utc_day("epoch_seconds").alias("day"), "category_id").agg(F.count("*").alias("n")))
    votes = (counts.withColumn("shift", F.explode(F.sequence(F.lit(-vote_days), F.lit(vote_days))))
             .groupBy("item_id", F.date_add("day", F.col("shift")).alias("day"), "category_id")
             .agg(F.sum("n").alias("n"), F.max(F.col("shift") == 0).alias("own")))
    chosen = F.max(F.when(F.col("category_id").isNotNull(), F.struct("n", (-F.col("category_id").cast("bigint")).alias("c"))))
    days = votes.groupBy("item_id", "day").agg(chosen.alias("_most"), F.max("own").alias("own")).where("own").select(
        "item_id", "day", (-F.col("_most.c")).cast("int").alias("category"))
    by_day = Window.partitionBy("item_id").orderBy("day")
    before = F.last("category", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("category").isNotNull() & ~F.col("category").eqNullSafe(before), F.col("day"))
    return (days.withColumn("_start", starts)
            .select("item_id", "day", F.last("_start", ignorenulls=True).over(by_day).alias("valid_from"),
                    F.last("category", ignorenulls=True).over(by_day).alias("valid_category")))


def with_valid_category(events: DataFrame, vote_days: int = VOTE_DAYS) -> DataFrame:
    """Each event once, with the category valid at its time and since when; null before the item's first one."""
    events = distinct_rows(events)
    valid = save_table(events.sparkSession, category_by_day(events, vote_days), "category_by_day").select(
        F.col("item_id").alias("_item"), F.col("day").alias("_on"), "valid_from", "valid_category")
    return events.join(valid, (F.col("item_id") == F.col("_item")) & (utc_day("epoch_seconds") == F.col("_on")),
                       "left").drop("_item", "_on")


def item_category_history(corrected: DataFrame) -> DataFrame:
    """One row per item and period of one category, from events as ``with_valid_category`` returns them."""
    periods = (corrected.where(F.col("valid_from").isNotNull())
               .groupBy("item_id", "valid_from", F.col("valid_category").alias("category_id"))
               .agg(F.count("*").alias("events"),
                    F.count_if(~F.col("category_id").eqNullSafe(F.col("valid_category"))).alias("corrected")))
    following = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
    return periods.select("item_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "category_id",
                          "events", "corrected")


# -- queries -------------------------------------------------------------------

def bought_together_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item pairs of the behaviour table."""
    return bought_together(behavior_events(spark, base_dir))


def trending_items_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trends of the behaviour table."""
    return trending_items(behavior_events(spark, base_dir))


def item_category_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the session events with their valid categories, and list the periods."""
    return item_category_history(save_table(spark, with_valid_category(session_events(spark, base_dir)),
                                            "events_with_category"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, epoch_seconds // 86400 - CASE WHEN epoch_seconds % 86400 < 0 THEN 1 ELSE 0 END AS day, item_id
           FROM behavior_events WHERE behavior = 'buy'),
     n AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, day FROM b)),
     i AS (SELECT item_id, count(*) AS c FROM b GROUP BY 1),
     p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS baskets
           FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, baskets, a.c AS baskets_a, z.c AS baskets_b,
       baskets::DOUBLE * n / (a.c::DOUBLE * z.c) AS lift
FROM p JOIN i a ON a.item_id = item_a JOIN i z ON z.item_id = item_b CROSS JOIN n
"""

TRENDING_ITEMS_SQL = """
WITH v AS (SELECT item_id, epoch_seconds AS t, CAST(floor(epoch_seconds / 86400.0) AS BIGINT) AS day
           FROM behavior_events WHERE behavior = 'pv'),
     s AS (SELECT item_id, day, count(*) AS views, sum(pow(2.0, -((day + 1) * 86400 - t) / 21600.0)) AS recent,
                  sum(pow(2.0, -((day + 1) * 86400 - t) / 259200.0)) AS usual FROM v GROUP BY ALL),
     r AS (SELECT d.day, d.item_id, d.views, sum(e.recent * pow(2.0, -(d.day - e.day) * 4.0)) AS recent,
                  sum(e.usual * pow(2.0, -(d.day - e.day) / 3.0)) AS usual
           FROM s d JOIN s e ON e.item_id = d.item_id AND e.day <= d.day GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, item_id, views, recent, usual, 12 * recent / usual AS trend FROM r
"""

ITEM_CATEGORY_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM session_events WHERE item_id IS NOT NULL),
     d AS (SELECT *, CAST(make_timestamp(epoch_seconds * 1000000) AS DATE) AS day FROM e),
     days AS (SELECT DISTINCT item_id, day FROM d),
     votes AS (SELECT x.item_id, x.day, d.category_id, count(*) AS n FROM days x JOIN d ON d.item_id = x.item_id
               AND d.day BETWEEN x.day - 1 AND x.day + 1 WHERE d.category_id IS NOT NULL GROUP BY ALL),
     best AS (SELECT item_id, day, category_id FROM votes
              QUALIFY row_number() OVER (PARTITION BY item_id, day ORDER BY n DESC, category_id) = 1),
     starts AS (SELECT * FROM (SELECT *, lag(category_id) OVER (PARTITION BY item_id ORDER BY day) AS old FROM best)
                WHERE old IS DISTINCT FROM category_id),
     periods AS (SELECT item_id, day AS valid_from, category_id,
                        lead(day) OVER (PARTITION BY item_id ORDER BY day) - 1 AS valid_to FROM starts)
SELECT p.item_id, valid_from, valid_to, p.category_id, count(*) AS events,
       count(*) FILTER (d.category_id IS DISTINCT FROM p.category_id) AS corrected
FROM periods p JOIN d ON d.item_id = p.item_id AND d.day >= valid_from AND (valid_to IS NULL OR d.day <= valid_to)
GROUP BY ALL
"""
