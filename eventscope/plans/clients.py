"""Who calls the shop and for what: polling scripts among clients, and templates of the URLs asked for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.operators.keyed import with_next
from eventscope.operators.quality import distinct_rows
from eventscope.sources.access_log import ingest_access_log
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import access_log_lines, api_requests

MIN_GAP_SECONDS, MIN_TIMES, MIN_SHARE_ON_BEAT = 10, 10, 0.8
#: A piece of a path stays if it has this share of the requests at its place, and so many of them.
MIN_SHARE, MIN_REQUESTS = 0.01, 10


def periodic_clients(requests: DataFrame, min_gap: int = MIN_GAP_SECONDS, min_times: int = MIN_TIMES,
                     min_share: float = MIN_SHARE_ON_BEAT, bucket_seconds: int = 86400) -> DataFrame:
    """Clients by address, with the interval they keep to and how many of their times are on the beat.

    The interval is the most frequent gap of ``min_gap`` seconds or more between successive
    times of a client.  ``on_beat`` counts the times with the most frequent remainder by
    the interval, so missed beats and extra requests do not hide a beat.  Gaps and
    remainders are histograms that add up from any split of the requests; a busy
    client is cut into time buckets.
    """
    seconds = save_table(requests.sparkSession, distinct_rows(requests).groupBy("ip", "epoch_seconds")
                         .agg(F.count("*").alias("requests")), "client_seconds")
    following = with_next(seconds.select("ip", "epoch_seconds", F.lit(0).alias("seq")), "ip", "epoch_seconds", "seq", [],
                          bucket_seconds)
    gap = F.col("next_epoch_seconds") - F.col("epoch_seconds")
    intervals = (following.where(gap >= min_gap).groupBy("ip", gap.alias("interval_seconds")).agg(F.count("*").alias("n"))
                 .groupBy("ip").agg(F.min(F.struct(-F.col("n"), "interval_seconds")).alias("_usual"))
                 .select("ip", "_usual.interval_seconds"))
    clients = (seconds.groupBy("ip").agg(F.sum("requests").alias("requests"), F.count("*").alias("times"))
               .where(F.col("times") >= min_times).join(intervals, "ip"))
    clients = save_table(requests.sparkSession, clients, "client_intervals")
    beats = (seconds.select("ip", "epoch_seconds").join(clients.select("ip", "interval_seconds"), "ip")
             .groupBy("ip", F.pmod("epoch_seconds", "interval_seconds").alias("beat")).agg(F.count("*").alias("n"))
             .groupBy("ip").agg(F.max("n").alias("on_beat")))
    return clients.join(beats, "ip").select("ip", "requests", "times", "interval_seconds", "on_beat",
                                            (F.col("on_beat") >= min_share * F.col("times")).alias("periodic"))


def url_templates(requests: DataFrame, min_share: float = MIN_SHARE, min_requests: int = MIN_REQUESTS) -> DataFrame:
    """Templates of the requested paths, with the requests and the different paths of each.

    Paths form a tree of their pieces between slashes, where digits at the start of a
    piece are already one ``*``.  Level by level, a piece that too few of the requests at its
    place have becomes ``*``, and equal templates so far go on together.  A path is
    finished early where nothing more can change: with too few requests left at its place
    all other pieces are ``*``, and where all requests have the same path they stay.  So
    the passes grow with how deep the tree branches, not with the longest URL.
    """
    spark = requests.sparkSession
    piece = F.transform(F.split("path", "/"), lambda p: F.regexp_replace(p, "^[0-9]+", "*"))
    paths = (requests.groupBy(F.substring_index("url", "?", 1).alias("path")).agg(F.count("*").alias("n"))
             .withColumn("pieces", piece)
             .groupBy("pieces").agg(F.sum("n").alias("n"), F.count("*").alias("paths")))
    level, done = 0, []
    live = save_table(spark, paths.withColumn("final", F.array().cast("array<string>")), "url_paths")
    while not live.isEmpty():
        here = F.get("pieces", F.lit(level))
        places = live.groupBy("final").agg(F.sum("n").alias("at_place"), F.count("*").alias("branches"))
        common = (live.groupBy("final", here.alias("piece")).agg(F.sum("n").alias("having"))
                  .where(F.col("having") >= min_requests))
        rest = F.slice("pieces", level + 1, F.size("pieces"))
        kept = common.select("final", "piece", "having")
        now = (live.withColumn("piece", here).join(places, "final").join(kept, ["final", "piece"], "left")
               .withColumn("stays", F.coalesce(F.col("having") >= min_share * F.col("at_place"), F.lit(False)))
               .withColumn("ended", (F.col("at_place") < min_requests) | (F.col("branches") == 1)
                           | (F.size("pieces") == level + 1))
               .withColumn("final", F.concat("final", F.when(F.col("at_place") < min_requests, F.transform(rest, lambda _: F.lit("*")))
                                             .when(F.col("branches") == 1, rest)
                                             .otherwise(F.array(F.when(F.col("stays"), F.col("piece")).otherwise("*"))))))
        now = save_table(spark, now.select("pieces", "n", "paths", "final", "ended"), "url_paths")
        done.append(now.where("ended").select("final", "n", "paths"))
        live, level = now.where("not ended").drop("ended"), level + 1
    if not done:
        done = [live.select("final", "n", "paths")]
    return (reduce(DataFrame.union, done).groupBy(F.array_join("final", "/").alias("template"))
            .agg(F.sum("n").alias("requests"), F.sum("paths").alias("paths")))


def periodic_clients_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intervals of the clients in the table of API requests."""
    return periodic_clients(api_requests(spark, base_dir))


def url_templates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Templates of the URLs in the access log; lines delivered more than once count once."""
    return url_templates(ingest_access_log(access_log_lines(spark, base_dir).dropDuplicates(["file", "line_no"])))


PERIODIC_CLIENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_requests),
     t AS (SELECT DISTINCT ip, epoch_seconds AS t FROM r),
     g AS (SELECT ip, gap, count(*) AS n FROM (
               SELECT ip, lead(t) OVER (PARTITION BY ip ORDER BY t) - t AS gap FROM t) WHERE gap >= 10 GROUP BY ALL),
     i AS (SELECT ip, gap AS interval_seconds FROM g QUALIFY row_number() OVER (PARTITION BY ip ORDER BY n DESC, gap) = 1),
     b AS (SELECT ip, max(n) AS on_beat FROM (
               SELECT ip, t % interval_seconds AS beat, count(*) AS n FROM t JOIN i USING (ip) GROUP BY ALL) GROUP BY 1),
     c AS (SELECT ip, count(*) AS requests, count(DISTINCT epoch_seconds) AS times FROM r GROUP BY 1)
SELECT ip, requests, times, interval_seconds, on_beat, on_beat >= 0.8 * times AS periodic
FROM c JOIN i USING (ip) JOIN b USING (ip) WHERE times >= 10
"""
