"""Item analytics over landed behaviour events.

Every ``*_query(spark, base_dir)`` function reads the ``behavior_events``
table under ``base_dir`` and returns the job's result as a DataFrame; the
functions without the suffix take DataFrames and hold the logic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.report import ITEM_LABELS, leaderboard
from eventscope.functions.time import SECONDS_PER_DAY, hour_start, to_instant, utc_day
from eventscope.operators.approx import approx_distinct, heavy_hitters
from eventscope.operators.keyed import finer, floor_div
from eventscope.operators.quality import not_in, quarantine
from eventscope.operators.ranking import top_n, top_n_overall
from eventscope.operators.windows import sliding_counts
from eventscope.plans.ingest import INGEST_BEHAVIOR_CSV_SQL, read_typed, run_behavior_ingest
from eventscope.session import new_path
from eventscope.sources.behavior_csv import TYPED_COLUMNS
from eventscope.sources.sinks import save_table, write_partitions
from eventscope.sources.tables import behavior_events, behavior_lines

PAGE_VIEW = "pv"
# The four behaviour values the shop front end emits.
BEHAVIORS = ["pv", "cart", "fav", "buy"]

ITEM_WINDOW_SIZE = "1 hour"
ITEM_WINDOW_SLIDE = "5 minutes"


def is_page_view():
    """Exactly ``'pv'``: case-sensitive, untrimmed; null is not a page view."""
    return F.col("behavior").eqNullSafe(PAGE_VIEW)


# -- projections and filters -------------------------------------------------

def with_event_time(events: DataFrame) -> DataFrame:
    """Behaviour rows with ``event_time`` in place of epoch seconds."""
    return events.select("user_id", "item_id", "category_id", "behavior",
                         to_instant("epoch_seconds").alias("event_time"))


def page_views(events: DataFrame) -> DataFrame:
    # plain equality: it reaches the Parquet scan, and null is no page view either
    return events.where(F.col("behavior") == PAGE_VIEW)


def event_time_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_event_time(behavior_events(spark, base_dir))


def filter_page_views_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_views(behavior_events(spark, base_dir))


# -- sliding windows and rankings --------------------------------------------

def item_window_counts(events: DataFrame, size=ITEM_WINDOW_SIZE,
                       slide=ITEM_WINDOW_SLIDE) -> DataFrame:
    """Page views per item in every sliding window."""
    counts = sliding_counts(page_views(events), "item_id", F.col("epoch_seconds"),
                            size, slide, many_keys=True)
    return counts.select("window_start", "window_end", "item_id", "cnt")


def hot_items(events: DataFrame, n: int = 3, size=ITEM_WINDOW_SIZE,
              slide=ITEM_WINDOW_SLIDE) -> DataFrame:
    """Top ``n`` items by page views for every window end."""
    counts = item_window_counts(events, size, slide)
    ranked = top_n(counts, "window_end", [F.col("cnt").desc(), F.col("item_id")], n)
    return ranked.select("window_end", "item_id", "cnt", "rnk")


def item_leaderboard(events: DataFrame, n: int = 3) -> DataFrame:
    return leaderboard(hot_items(events, n), "item_id", ITEM_LABELS)


def hot_categories(events: DataFrame, n: int = 3, size=ITEM_WINDOW_SIZE,
                   slide=ITEM_WINDOW_SLIDE) -> DataFrame:
    """Top ``n`` categories by page views per window; rows count for the
    category they carry."""
    views = page_views(events).where(F.col("category_id").isNotNull())
    counts = sliding_counts(views, "category_id", F.col("epoch_seconds"), size, slide)
    ranked = top_n(counts, "window_end", [F.col("cnt").desc(), F.col("category_id")], n)
    return ranked.select("window_end", "category_id", "cnt", "rnk")


def hot_items_by_behavior(events: DataFrame, n: int = 3, size=ITEM_WINDOW_SIZE,
                          slide=ITEM_WINDOW_SLIDE) -> DataFrame:
    """Top ``n`` items per window separately for each known behaviour."""
    known = events.where(F.coalesce(F.col("behavior").isin(*BEHAVIORS), F.lit(False)))
    counts = sliding_counts(known, ["behavior", "item_id"], F.col("epoch_seconds"),
                            size, slide, many_keys=True)
    ranked = top_n(counts, ["behavior", "window_end"],
                   [F.col("cnt").desc(), F.col("item_id")], n)
    return ranked.select("behavior", "window_end", "item_id", "cnt", "rnk")


def item_window_counts_query(spark, base_dir):
    return item_window_counts(behavior_events(spark, base_dir))


def hot_items_query(spark, base_dir):
    return hot_items(behavior_events(spark, base_dir))


def leaderboard_report_query(spark, base_dir):
    return item_leaderboard(behavior_events(spark, base_dir))


def hot_categories_query(spark, base_dir):
    return hot_categories(behavior_events(spark, base_dir))


def hot_items_by_behavior_query(spark, base_dir):
    return hot_items_by_behavior(behavior_events(spark, base_dir))


# -- calendar rollups --------------------------------------------------------

def hourly_behavior_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC hour and behaviour value as written."""
    return (events.groupBy(hour_start("epoch_seconds").alias("hour_start"), "behavior")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_distinct("user_id").alias("users")))


def hourly_unique_visitors(events: DataFrame) -> DataFrame:
    return (page_views(events)
            .groupBy(hour_start("epoch_seconds").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("page_views"),
                 F.count_distinct("user_id").alias("visitors")))


def approx_hourly_unique_visitors(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """As ``hourly_unique_visitors`` with a sketch for the distinct count."""
    return (page_views(events)
            .groupBy(hour_start("epoch_seconds").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("page_views"),
                 approx_distinct("user_id", lg_k).alias("visitors")))


def approx_item_daily_visitors(events: DataFrame, lg_k: int = 14) -> DataFrame:
    return (page_views(events)
            .groupBy(utc_day("epoch_seconds").alias("day"), "item_id")
            .agg(F.count(F.lit(1)).alias("page_views"),
                 approx_distinct("user_id", lg_k).alias("visitors")))


def top_items_daily(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items of each day; visitors are told apart only for these."""
    views = page_views(events).select(utc_day("epoch_seconds").alias("day"), "item_id", "user_id")
    counts = views.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_n(counts, "day", [F.col("cnt").desc(), F.col("item_id")], n)
    top = F.broadcast(ranked.withColumnsRenamed({"day": "_day", "item_id": "_item"}))
    return (views.join(top, F.col("day").eqNullSafe(F.col("_day")) & F.col("item_id").eqNullSafe(F.col("_item")))
                 .groupBy("day", "item_id", "cnt", "rnk").agg(F.count_distinct("user_id").alias("visitors"))
                 .select("day", "item_id", "cnt", "visitors", "rnk"))


def top_items_overall(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most viewed items with their share of all page views."""
    views = page_views(events)
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"))
    # all page views, as a scalar subquery (no join)
    total = views.agg(F.count(F.lit(1))).scalar()
    top = top_n_overall(counts, [F.col("cnt").desc(), F.col("item_id")], n)
    return top.select("rnk", "item_id", "cnt", (F.col("cnt") / total).alias("share"))


def approx_top_items_overall(events: DataFrame, n: int = 20,
                             eps: float = 0.0001) -> DataFrame:
    """The ``n`` most viewed items from a bounded-error frequency summary."""
    est = heavy_hitters(page_views(events), [], "item_id", eps, n)
    top = top_n_overall(est, [F.col("cnt").desc(), F.col("item_id")], n)
    return top.select("rnk", "item_id", "cnt")


def item_conversion_daily(events: DataFrame) -> DataFrame:
    pv = is_page_view()
    buy = F.coalesce(F.col("behavior") == "buy", F.lit(False))
    out = (events.groupBy(utc_day("epoch_seconds").alias("day"), "item_id")
                 .agg(F.count_if(pv).alias("page_views"),
                      F.count_if(buy).alias("buys"),
                      F.count_distinct(F.when(buy, F.col("user_id"))).alias("buyers")))
    return (out.where(F.col("page_views") > 0)
               .withColumn("conversion", F.col("buys") / F.col("page_views")))


def user_daily_activity(events: DataFrame) -> DataFrame:
    def exactly(v):
        return F.coalesce(F.col("behavior") == v, F.lit(False))
    known = F.coalesce(F.col("behavior").isin(*BEHAVIORS), F.lit(False))
    return (events.groupBy("user_id", utc_day("epoch_seconds").alias("day"))
                  .agg(F.count_if(exactly("pv")).alias("views"),
                       F.count_if(exactly("cart")).alias("carts"),
                       F.count_if(exactly("fav")).alias("favs"),
                       F.count_if(exactly("buy")).alias("buys"),
                       F.count_if(~known).alias("other"),
                       F.count_distinct("item_id").alias("items"),
                       F.min("epoch_seconds").alias("first_seconds"),
                       F.max("epoch_seconds").alias("last_seconds")))


# -- data quality ------------------------------------------------------------

def item_category_conflicts(events: DataFrame) -> DataFrame:
    """Items whose rows carry two or more categories.

    Counts per ``(item, category)`` are combined map-side; the per-item step
    then works on one row per category, never on the item's raw rows.
    """
    per_cat = (events.where(F.col("category_id").isNotNull())
                     .groupBy("item_id", "category_id")
                     .agg(F.count(F.lit(1)).alias("n")))
    per_item = (per_cat.groupBy("item_id")
                       .agg(F.count(F.lit(1)).alias("categories"),
                            F.sum("n").alias("rows"),
                            # most rows first, then the smallest category
                            F.min(F.struct((-F.col("n")).alias("neg_n"),
                                           F.col("category_id"))).alias("_main")))
    return (per_item.where(F.col("categories") >= 2)
                    .select("item_id", "categories", "rows",
                            F.col("_main.category_id").alias("main_category"),
                            (F.col("rows") + F.col("_main.neg_n")).alias("conflicting_rows")))


def behavior_events_invalid(events: DataFrame) -> DataFrame:
    return quarantine(events, [
        ("null_behavior", F.col("behavior").isNull()),
        ("unknown_behavior", not_in(F.col("behavior"), BEHAVIORS)),
        ("null_category", F.col("category_id").isNull()),
    ])


def hourly_behavior_counts_query(spark, base_dir):
    return hourly_behavior_counts(behavior_events(spark, base_dir))


def hourly_unique_visitors_query(spark, base_dir):
    return hourly_unique_visitors(behavior_events(spark, base_dir))


def approx_hourly_unique_visitors_query(spark, base_dir):
    return approx_hourly_unique_visitors(behavior_events(spark, base_dir))


def approx_item_daily_visitors_query(spark, base_dir):
    return approx_item_daily_visitors(behavior_events(spark, base_dir))


def top_items_daily_query(spark, base_dir):
    return top_items_daily(behavior_events(spark, base_dir))


def top_items_overall_query(spark, base_dir):
    return top_items_overall(behavior_events(spark, base_dir))


def approx_top_items_overall_query(spark, base_dir):
    return approx_top_items_overall(behavior_events(spark, base_dir))


def item_conversion_daily_query(spark, base_dir):
    return item_conversion_daily(behavior_events(spark, base_dir))


def user_daily_activity_query(spark, base_dir):
    return user_daily_activity(behavior_events(spark, base_dir))


def item_category_conflicts_query(spark, base_dir):
    return item_category_conflicts(behavior_events(spark, base_dir))


def behavior_events_invalid_query(spark, base_dir):
    """Failing rows with their reasons, written to a quarantine table."""
    return save_table(spark, behavior_events_invalid(behavior_events(spark, base_dir)),
                      "behavior_events_quarantine")


# -- carts that lead to no purchase --------------------------------------------

BUY_WITHIN_SECONDS = 86_400


def cart_abandonment(events: DataFrame, within: int = BUY_WITHIN_SECONDS) -> DataFrame:
    """Per UTC day and item: cart rows, and those whose user does not buy the
    item less than ``within`` seconds later.

    Events are first combined per user, item and second.  One scan from the latest
    second to the earliest then carries the next purchase along, in time buckets;
    purchases early in a bucket are copied into the one before, which can reach them.
    """
    t, width = F.col("epoch_seconds"), max(within, SECONDS_PER_DAY)
    seconds = (events.where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id", "epoch_seconds")
                     .agg(F.count_if(F.col("behavior") == "cart").alias("carts"),
                          F.max(F.when(F.col("behavior") == "buy", t)).alias("_buy"))
                     .withColumn("_bucket", floor_div(t, width)))
    copies = (seconds.where(F.col("_buy").isNotNull() & (F.pmod(t, F.lit(width)) < within))
                     .withColumn("_bucket", F.col("_bucket") - 1).withColumn("carts", F.lit(0).cast("bigint")))
    back = (Window.partitionBy("user_id", "item_id", "_bucket").orderBy(t.desc())
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carts = (seconds.unionByName(copies).withColumn("_next", F.last("_buy", ignorenulls=True).over(back))
                    .where(F.col("carts") > 0))
    lost = F.coalesce(F.col("_next") - t >= within, F.lit(True))
    return (carts.groupBy(utc_day(t).alias("day"), "item_id")
                 .agg(F.sum("carts").alias("carts"), F.sum(F.when(lost, F.col("carts")).otherwise(0)).alias("abandoned"),
                      F.count_distinct(F.when(lost, F.col("user_id"))).alias("abandoning_users"))
                 .withColumn("abandonment_rate", F.col("abandoned") / F.col("carts")))


def cart_abandonment_query(spark, base_dir):
    return cart_abandonment(behavior_events(spark, base_dir))


# -- whole job over raw lines ------------------------------------------------

def hot_items_job(spark, lines: DataFrame, n: int = 3) -> DataFrame:
    """Ingest raw behaviour lines, rank items per sliding hour and report.

    The lines are ingested once into a typed table and a quarantine; page
    views of the typed table are ranked, and the ranking and the reports folded
    from it are written as tables.
    """
    path = new_path(spark, "behavior_ingest")
    run_behavior_ingest(lines, path)
    typed = read_typed(spark, path, TYPED_COLUMNS).withColumn(
        "epoch_seconds", F.unix_seconds("event_time"))
    ranked = save_table(spark, hot_items(typed, n), "hot_items_ranked")
    return save_table(spark, leaderboard(ranked, "item_id", ITEM_LABELS), "hot_items_reports")


def hot_items_job_query(spark, base_dir):
    return hot_items_job(spark, behavior_lines(spark, base_dir))


def result_sink(spark, events: DataFrame, path: str) -> DataFrame:
    """Write ``hot_items`` partitioned by the UTC date of the window end and
    read the folder back.  Rewriting the same dates replaces them."""
    ranked = hot_items(events).withColumn(
        "window_date", utc_day(F.unix_seconds("window_end")))
    write_partitions(ranked, path, ["window_date"])
    return (spark.read.schema(ranked.schema).parquet(path)
                 .select("window_date", "window_end", "item_id", "cnt", "rnk"))


def result_sink_query(spark, base_dir):
    return result_sink(spark, behavior_events(spark, base_dir),
                       new_path(spark, "hot_items_by_date"))


# -- reference SQL (DuckDB, tables as views under their names) ---------------
# Each statement states what the query of the same name returns; the test
# suite compares the Spark result with it.

def _item_windows_sql(size: int, slide: int, where: str, keys: str,
                      source: str = "behavior_events") -> str:
    """Counts per key and window end: each row joins the size/slide windows
    holding it (ends are the multiples of slide in (t, t + size])."""
    return f"""
    SELECT {keys}, make_timestamp((we - {size}) * 1000000) AS window_start,
           make_timestamp(we * 1000000) AS window_end, count(*) AS cnt
    FROM (SELECT *, epoch_seconds - ((epoch_seconds % {slide}) + {slide}) % {slide}
                    + {slide} * (i + 1) AS we
          FROM {source}, range({size // slide}) r(i) WHERE {where})
    GROUP BY ALL"""


ITEM_WINDOW_COUNTS_SQL = f"""
SELECT window_start, window_end, item_id, cnt FROM ({_item_windows_sql(3600, 300, "behavior = 'pv'", "item_id")})
"""

HOT_ITEMS_SQL = f"""
SELECT window_end, item_id, cnt, rnk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INT) AS rnk
  FROM ({_item_windows_sql(3600, 300, "behavior = 'pv'", "item_id")}))
WHERE rnk <= 3
"""

LEADERBOARD_REPORT_SQL = f"""
SELECT window_end,
       repeat('=', 36) || chr(10) || '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rnk || ':  商品ID=' || item_id || '  浏览量=' || cnt || chr(10), '' ORDER BY rnk)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""

_INGESTED_SQL = f"""(SELECT *, epoch(event_time)::BIGINT AS epoch_seconds
                     FROM ({INGEST_BEHAVIOR_CSV_SQL}))"""

HOT_ITEMS_JOB_SQL = f"""
SELECT window_end,
       repeat('=', 36) || chr(10) || '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rnk || ':  商品ID=' || item_id || '  浏览量=' || cnt || chr(10), '' ORDER BY rnk)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM (SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INT) AS rnk
        FROM ({_item_windows_sql(3600, 300, "behavior = 'pv'", "item_id", _INGESTED_SQL)}))
      WHERE rnk <= 3)
GROUP BY window_end
"""

RESULT_SINK_SQL = f"""
SELECT CAST(window_end AS DATE) AS window_date, window_end, item_id, cnt, rnk FROM ({HOT_ITEMS_SQL})
"""

HOT_CATEGORIES_SQL = f"""
SELECT window_end, category_id, cnt, rnk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS INT) AS rnk
  FROM ({_item_windows_sql(3600, 300, "behavior = 'pv' AND category_id IS NOT NULL", "category_id")}))
WHERE rnk <= 3
"""

HOT_ITEMS_BY_BEHAVIOR_SQL = f"""
SELECT behavior, window_end, item_id, cnt, rnk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY behavior, window_end ORDER BY cnt DESC, item_id) AS INT) AS rnk
  FROM ({_item_windows_sql(3600, 300, "behavior IN ('pv', 'cart', 'fav', 'buy')", "behavior, item_id")}))
WHERE rnk <= 3
"""

EVENT_TIME_SQL = """
SELECT user_id, item_id, category_id, behavior, make_timestamp(epoch_seconds * 1000000) AS event_time
FROM behavior_events
"""

FILTER_PAGE_VIEWS_SQL = "SELECT * FROM behavior_events WHERE behavior = 'pv'"

_HOUR = "make_timestamp((epoch_seconds - ((epoch_seconds % 3600) + 3600) % 3600) * 1000000)"
_DAY = "CAST(make_timestamp(epoch_seconds * 1000000) AS DATE)"

HOURLY_BEHAVIOR_COUNTS_SQL = f"""
SELECT {_HOUR} AS hour_start, behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM behavior_events GROUP BY ALL
"""

HOURLY_UNIQUE_VISITORS_SQL = f"""
SELECT {_HOUR} AS hour_start, count(*) AS page_views, count(DISTINCT user_id) AS visitors
FROM behavior_events WHERE behavior = 'pv' GROUP BY ALL
"""

TOP_ITEMS_DAILY_SQL = f"""
SELECT day, item_id, cnt, visitors, rnk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS INT) AS rnk
  FROM (SELECT {_DAY} AS day, item_id, count(*) AS cnt, count(DISTINCT user_id) AS visitors
        FROM behavior_events WHERE behavior = 'pv' GROUP BY ALL))
WHERE rnk <= 10
"""

TOP_ITEMS_OVERALL_SQL = """
SELECT rnk, item_id, cnt, cnt / total AS share FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY cnt DESC, item_id) AS INT) AS rnk,
         sum(cnt) OVER () AS total
  FROM (SELECT item_id, count(*) AS cnt FROM behavior_events WHERE behavior = 'pv' GROUP BY ALL))
WHERE rnk <= 20
"""

ITEM_CONVERSION_DAILY_SQL = f"""
SELECT * , buys / page_views AS conversion FROM (
  SELECT {_DAY} AS day, item_id,
         count(*) FILTER (WHERE behavior = 'pv') AS page_views,
         count(*) FILTER (WHERE behavior = 'buy') AS buys,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
  FROM behavior_events GROUP BY ALL)
WHERE page_views > 0
"""

USER_DAILY_ACTIVITY_SQL = f"""
SELECT user_id, {_DAY} AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS other,
       count(DISTINCT item_id) AS items,
       min(epoch_seconds) AS first_seconds, max(epoch_seconds) AS last_seconds
FROM behavior_events GROUP BY ALL
"""

ITEM_CATEGORY_CONFLICTS_SQL = """
WITH c AS (SELECT item_id, category_id, count(*) AS n FROM behavior_events
           WHERE category_id IS NOT NULL GROUP BY ALL),
m AS (SELECT item_id, category_id AS main_category, n AS main_n,
             row_number() OVER (PARTITION BY item_id ORDER BY n DESC, category_id) AS r FROM c)
SELECT c.item_id, count(*) AS categories, sum(n) AS rows, any_value(main_category) AS main_category,
       sum(n) - any_value(main_n) AS conflicting_rows
FROM c JOIN m ON c.item_id = m.item_id AND m.r = 1
GROUP BY c.item_id HAVING count(*) >= 2
"""

BEHAVIOR_EVENTS_INVALID_SQL = """
SELECT *, CASE WHEN behavior IS NULL THEN 'null_behavior'
               WHEN behavior NOT IN ('pv', 'cart', 'fav', 'buy') THEN 'unknown_behavior'
               WHEN category_id IS NULL THEN 'null_category' END AS reason
FROM behavior_events
WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy') OR category_id IS NULL
"""


# -- sessions and funnels ----------------------------------------------------

SESSION_GAP_SECONDS = 1800
# Sessions are put together in this many times the tasks of a shuffle; each holds its rows sorted.
SESSION_TASKS = 8


def user_sessions(events: DataFrame, gap: int = SESSION_GAP_SECONDS,
                  bucket_seconds: int = 86400) -> DataFrame:
    """Sessions of each user: a new session starts after more than ``gap``
    seconds without an event.

    Events are first put together into the sessions of each (user, bucket), so a very
    active user is spread over tasks.  Only those parts, few per user and bucket, are
    put together per user.
    """
    def exactly(v):
        return F.count_if(F.coalesce(F.col("behavior") == v, F.lit(False)))

    def joined(rows: DataFrame, keys: list[str], number: str, totals: list[Column]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("start_seconds")
        starts = F.coalesce(F.col("start_seconds") - F.lag("end_seconds").over(w) > gap, F.lit(False))
        return (finer(rows, SESSION_TASKS, *keys)
                .withColumn("_starts", starts.cast("int"))
                .withColumn(number, F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy(*keys, number)
                .agg(F.min("start_seconds").alias("start_seconds"),
                     F.max("end_seconds").alias("end_seconds"), *totals))
    t = F.col("epoch_seconds")
    rows = events.select("user_id", floor_div(t, bucket_seconds).alias("_bucket"), "behavior",
                         t.alias("start_seconds"), t.alias("end_seconds"))
    parts = joined(rows, ["user_id", "_bucket"], "_part",
                   [F.count(F.lit(1)).alias("events"), exactly("pv").alias("views"), exactly("cart").alias("carts"),
                    exactly("fav").alias("favs"), exactly("buy").alias("buys")])
    sessions = joined(parts, ["user_id"], "_session",
                      [F.sum(c).alias(c) for c in ("events", "views", "carts", "favs", "buys")])
    return sessions.select("user_id", "start_seconds", "end_seconds",
                           (F.col("end_seconds") - F.col("start_seconds")).alias("duration_seconds"),
                           "events", "views", "carts", "favs", "buys")


def behavior_funnel_daily(events: DataFrame) -> DataFrame:
    """Per UTC day, distinct users who viewed, carted, favourited and bought,
    and the share of viewers who bought.

    Two-level aggregation: one row per (day, user) with stage flags, then
    sums per day, so the distinct counts need a single shuffle.
    """
    def did(v):
        return F.max(F.coalesce(F.col("behavior") == v, F.lit(False)).cast("int"))
    per_user = (events.groupBy(utc_day("epoch_seconds").alias("day"), "user_id")
                      .agg(did("pv").alias("v"), did("cart").alias("c"),
                           did("fav").alias("f"), did("buy").alias("b")))
    out = (per_user.groupBy("day")
                   .agg(F.sum("v").cast("bigint").alias("viewers"),
                        F.sum("c").cast("bigint").alias("carters"),
                        F.sum("f").cast("bigint").alias("favers"),
                        F.sum("b").cast("bigint").alias("buyers"),
                        F.sum(F.col("v") * F.col("b")).cast("bigint").alias("viewer_buyers")))
    # null on a day with buyers but no viewers
    return out.withColumn("view_to_buy", F.try_divide(F.col("viewer_buyers"), F.col("viewers"))) \
              .drop("viewer_buyers")


def user_sessions_query(spark, base_dir):
    return user_sessions(behavior_events(spark, base_dir))


def behavior_funnel_daily_query(spark, base_dir):
    return behavior_funnel_daily(behavior_events(spark, base_dir))


USER_SESSIONS_SQL = """
WITH s AS (
  SELECT user_id, epoch_seconds AS t, count(*) AS n,
         count(*) FILTER (WHERE behavior = 'pv') AS v, count(*) FILTER (WHERE behavior = 'cart') AS c,
         count(*) FILTER (WHERE behavior = 'fav') AS f, count(*) FILTER (WHERE behavior = 'buy') AS b
  FROM behavior_events GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800 THEN 1 ELSE 0 END AS st
      FROM s WINDOW w AS (PARTITION BY user_id ORDER BY t)),
i AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(t) AS start_seconds, max(t) AS end_seconds, max(t) - min(t) AS duration_seconds,
       sum(n) AS events, sum(v) AS views, sum(c) AS carts, sum(f) AS favs, sum(b) AS buys
FROM i GROUP BY user_id, sid
"""

BEHAVIOR_FUNNEL_DAILY_SQL = f"""
SELECT day, count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'fav') AS favers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       count(DISTINCT user_id) FILTER (WHERE pv_day AND behavior = 'buy')
         / count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS view_to_buy
FROM (SELECT *, {_DAY} AS day,
             bool_or(behavior = 'pv') OVER (PARTITION BY user_id, {_DAY}) AS pv_day
      FROM behavior_events)
GROUP BY day
"""


CART_ABANDONMENT_SQL = """
SELECT day, item_id, count(*) AS carts, count(*) FILTER (NOT bought) AS abandoned,
       count(DISTINCT user_id) FILTER (NOT bought) AS abandoning_users,
       count(*) FILTER (NOT bought) / count(*) AS abandonment_rate
FROM (SELECT c.user_id, c.item_id, CAST(make_timestamp(c.epoch_seconds * 1000000) AS DATE) AS day,
             EXISTS (SELECT 1 FROM behavior_events b
                     WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
                       AND b.epoch_seconds >= c.epoch_seconds
                       AND b.epoch_seconds < c.epoch_seconds + 86400) AS bought
      FROM behavior_events c WHERE c.behavior = 'cart')
GROUP BY day, item_id
"""


# -- retention ---------------------------------------------------------------

def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen on each UTC day, how many are active on each later day.

    Any event counts as activity; events without a user do not.  Events collapse to
    one row per user and day before anything else, so a busy user costs a row a day.
    """
    days = (events.where(F.col("user_id").isNotNull())
                  .select("user_id", utc_day("epoch_seconds").alias("day")).distinct())
    seen = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    users = (seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number"))
                 .agg(F.count("*").alias("users")))
    # a cohort's users are those of its day 0, the largest of its counts
    return (users.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_day")))
                 .withColumn("retention", F.col("users") / F.col("cohort_users")))


def user_retention_query(spark, base_dir):
    return user_retention(behavior_events(spark, base_dir))


USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_DAY} AS day FROM behavior_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_number, count(*) AS users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY ALL
"""
