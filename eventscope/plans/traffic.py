"""Web traffic analytics over raw access-log lines.

Lines are parsed by ``sources.access_log`` (offset honoured, bad lines left
out); the jobs then count requests per URL or client address in sliding
windows, rank them, and summarise traffic per hour or minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.report import URL_LABELS, leaderboard
from eventscope.functions.time import hour_start, minute_start
from eventscope.operators.approx import approx_distinct, heavy_hitters
from eventscope.operators.keyed import floor_div, with_prior
from eventscope.operators.ranking import top_n
from eventscope.operators.windows import pane_counts, sliding_counts, window_spec
from eventscope.plans.ingest import INGEST_ACCESS_LOG_SQL, read_typed, run_access_log_ingest
from eventscope.session import new_path
from eventscope.sources.access_log import TYPED_COLUMNS, ingest_access_log
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import access_log_lines

URL_WINDOW_SIZE = "1 minute"
URL_WINDOW_SLIDE = "5 seconds"


def _t():
    return F.unix_seconds(F.col("event_time"))


def url_window_counts(requests: DataFrame, size=URL_WINDOW_SIZE,
                      slide=URL_WINDOW_SLIDE) -> DataFrame:
    """Requests per URL (exact string) in every sliding window."""
    counts = sliding_counts(requests, "url", _t(), size, slide)
    return counts.select("window_start", "window_end", "url", "cnt")


def hot_urls(requests: DataFrame, n: int = 5, size=URL_WINDOW_SIZE,
             slide=URL_WINDOW_SLIDE) -> DataFrame:
    """Top ``n`` URLs per window end; ties broken by URL code points."""
    counts = url_window_counts(requests, size, slide)
    ranked = top_n(counts, "window_end", [F.col("cnt").desc(), F.col("url")], n)
    return ranked.select("window_end", "url", "cnt", "rnk")


def hot_client_ips(requests: DataFrame, n: int = 5, size=URL_WINDOW_SIZE,
                   slide=URL_WINDOW_SLIDE) -> DataFrame:
    """Busiest client addresses per window, with their distinct URLs.

    Addresses are ranked by their counts alone; URLs are looked up only for the
    ``n`` addresses that each window keeps.
    """
    size_s, _, pane = window_spec(size, slide)
    ranked = top_n(sliding_counts(requests, "ip", _t(), size, slide), "window_end",
                   [F.col("cnt").desc(), F.col("ip")], n)
    end = F.unix_seconds("window_end")
    panes = ranked.withColumn("pane_start", F.explode(F.sequence(end - size_s, end - pane, F.lit(pane).cast("bigint"))))
    urls = pane_counts(requests, ["ip", "url"], _t(), pane)
    return (panes.join(urls, ["ip", "pane_start"])
                 .groupBy("window_end", "ip", "cnt", "rnk")
                 .agg(F.count_distinct("url").alias("urls"))
                 .select("window_end", "ip", "cnt", "urls", "rnk"))


def hourly_requests(requests: DataFrame) -> DataFrame:
    return (requests.groupBy(hour_start(_t()).alias("hour_start"), "method")
                    .agg(F.count(F.lit(1)).alias("requests"),
                         F.count_distinct("ip").alias("clients"),
                         F.count_distinct("url").alias("urls")))


def approx_minute_clients(requests: DataFrame, lg_k: int = 14) -> DataFrame:
    return (requests.groupBy(minute_start(_t()).alias("minute_start"))
                    .agg(F.count(F.lit(1)).alias("requests"),
                         approx_distinct("ip", lg_k).alias("clients")))


def approx_hot_urls_hourly(requests: DataFrame, n: int = 5,
                           eps: float = 0.001) -> DataFrame:
    """Top ``n`` URLs per hour from a bounded-error frequency summary."""
    hourly = requests.select(hour_start(_t()).alias("hour_start"), "url")
    est = heavy_hitters(hourly, ["hour_start"], "url", eps, n)
    ranked = top_n(est, "hour_start", [F.col("cnt").desc(), F.col("url")], n)
    return ranked.select("hour_start", "url", "cnt", "rnk")


def late_log_lines(requests: DataFrame, tolerance: int = 1,
                   bucket_lines: int = 1_000_000) -> DataFrame:
    """Lines more than ``tolerance`` seconds behind an earlier line of their file.

    Arrival order within a file is ``line_no``; the running maximum of earlier
    event times is computed per (file, range of line numbers) and stitched
    across ranges, so one very long file never lands in a single task.
    """
    t = _t()
    scanned = with_prior(requests.withColumn("_t", t), "file", ["line_no"],
                         floor_div(F.col("line_no"), bucket_lines), F.col("_t"),
                         how="max", out="_m")
    behind = F.col("_m") - F.col("_t")
    return (scanned.where(F.col("_m").isNotNull() & (behind > tolerance))
                   .select("file", "line_no", "url", "event_time",
                           behind.cast("bigint").alias("behind_seconds")))


# -- whole job --------------------------------------------------------------

def hot_urls_job(spark, lines: DataFrame, n: int = 5) -> DataFrame:
    """Ingest, rank and report; returns one report per window.

    The lines are ingested once into a typed table and a quarantine; the
    ranking is computed from the typed table and written as a table of its
    own, and the reports folded from the written ranking are written too.
    """
    path = new_path(spark, "access_log_ingest")
    run_access_log_ingest(lines, path)
    requests = read_typed(spark, path, TYPED_COLUMNS)
    ranked = save_table(spark, hot_urls(requests, n), "hot_urls_ranked")
    return save_table(spark, leaderboard(ranked, "url", URL_LABELS), "hot_urls_reports")


def _requests(spark, base_dir):
    return ingest_access_log(access_log_lines(spark, base_dir))


def url_window_counts_query(spark, base_dir):
    return url_window_counts(_requests(spark, base_dir))


def hot_urls_query(spark, base_dir):
    return hot_urls(_requests(spark, base_dir))


def hot_urls_job_query(spark, base_dir):
    return hot_urls_job(spark, access_log_lines(spark, base_dir))


def hot_client_ips_query(spark, base_dir):
    return hot_client_ips(_requests(spark, base_dir))


def hourly_requests_query(spark, base_dir):
    return hourly_requests(_requests(spark, base_dir))


def approx_minute_clients_query(spark, base_dir):
    return approx_minute_clients(_requests(spark, base_dir))


def approx_hot_urls_hourly_query(spark, base_dir):
    return approx_hot_urls_hourly(_requests(spark, base_dir))


def late_log_lines_query(spark, base_dir):
    return late_log_lines(_requests(spark, base_dir))


# -- reference SQL (DuckDB, tables as views under their names) ---------------

_REQ = f"(SELECT *, epoch(event_time)::BIGINT AS t FROM ({INGEST_ACCESS_LOG_SQL}))"


def _url_windows_sql(keys: str, extra: str = "") -> str:
    return f"""
    SELECT {keys}, make_timestamp((we - 60) * 1000000) AS window_start,
           make_timestamp(we * 1000000) AS window_end, count(*) AS cnt {extra}
    FROM (SELECT *, t - ((t % 5) + 5) % 5 + 5 * (i + 1) AS we FROM {_REQ}, range(12) r(i))
    GROUP BY ALL"""


URL_WINDOW_COUNTS_SQL = f"SELECT window_start, window_end, url, cnt FROM ({_url_windows_sql('url')})"

HOT_URLS_SQL = f"""
SELECT window_end, url, cnt, rnk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS INT) AS rnk
  FROM ({_url_windows_sql('url')}))
WHERE rnk <= 5
"""

HOT_URLS_JOB_SQL = f"""
SELECT window_end,
       repeat('=', 36) || chr(10) || '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rnk || ':  URL=' || url || '  流量=' || cnt || chr(10), '' ORDER BY rnk)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ({HOT_URLS_SQL}) GROUP BY window_end
"""

HOT_CLIENT_IPS_SQL = f"""
SELECT window_end, ip, cnt, urls, rnk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, ip) AS INT) AS rnk
  FROM ({_url_windows_sql('ip', ', count(DISTINCT url) AS urls')}))
WHERE rnk <= 5
"""

HOURLY_REQUESTS_SQL = f"""
SELECT make_timestamp((t - ((t % 3600) + 3600) % 3600) * 1000000) AS hour_start, method,
       count(*) AS requests, count(DISTINCT ip) AS clients, count(DISTINCT url) AS urls
FROM {_REQ} GROUP BY ALL
"""

LATE_LOG_LINES_SQL = f"""
SELECT file, line_no, url, event_time, (m - t) AS behind_seconds FROM (
  SELECT *, max(t) OVER (PARTITION BY file ORDER BY line_no
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM {_REQ})
WHERE m - t > 1
"""
