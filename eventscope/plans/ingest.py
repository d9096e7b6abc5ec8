"""Ingest jobs: raw lines to a typed table plus a quarantine, in one pass.

Each job parses the lines once and writes every row, good or bad, to a run of its
own under ``rows``; then it lists the run's files under ``files``.  Readers take
each file's rows from the newest run that lists it.  Ingesting a file again
therefore replaces its typed and its quarantined rows alike, other files stay as
they are, and a run that failed halfway is never seen.  One ingest at a time may
write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.session import new_path
from eventscope.sources import access_log, behavior_csv
from eventscope.sources.sinks import read_if_exists
from eventscope.sources.tables import access_log_lines, behavior_lines

GOOD, BAD = "good", "bad"


def route_parsed(parsed: DataFrame, typed: list[str]) -> DataFrame:
    bad = F.col("reason").isNotNull()
    extra = [c for c in typed if c not in ("file", "line_no")]
    return parsed.select(
        "file", "line_no",
        F.when(bad, F.col("line")).alias("line"),
        *[F.when(~bad, F.col(c)).alias(c) for c in extra],
        "reason",
        F.when(bad, BAD).otherwise(GOOD).alias("outcome"))


def run_ingest(parsed: DataFrame, typed: list[str], path: str) -> None:
    spark = parsed.sparkSession
    runs = read_if_exists(spark, f"{path}/files")
    last = runs.agg(F.max("run")).first()[0] if runs is not None else None
    run = f"{int(last.split('-')[0]) + 1 if last else 0:012d}-{uuid.uuid4().hex}"
    rows = f"{path}/rows/run={run}"
    route_parsed(parsed, typed).write.parquet(rows)
    (spark.read.parquet(rows).select("file").distinct()
          .withColumn("run", F.lit(run)).write.mode("append").parquet(f"{path}/files"))


def _current_rows(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """Rows of one outcome, each file's from the newest run that read it."""
    newest = spark.read.parquet(f"{path}/files").groupBy("file").agg(F.max("run").alias("run"))
    rows = spark.read.parquet(f"{path}/rows").where(F.col("outcome") == outcome)
    return rows.join(newest, ["file", "run"], "left_semi")


def read_typed(spark: SparkSession, path: str, typed: list[str]) -> DataFrame:
    return _current_rows(spark, path, GOOD).select(*typed)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _current_rows(spark, path, BAD).select("file", "line_no", "line", "reason")


def run_behavior_ingest(lines: DataFrame, path: str) -> None:
    """Typed behaviour rows and quarantined lines into ``path``."""
    run_ingest(behavior_csv.parse_behavior_lines(lines),
               behavior_csv.TYPED_COLUMNS, path)


def run_access_log_ingest(lines: DataFrame, path: str) -> None:
    """Typed request rows and quarantined lines into ``path``."""
    run_ingest(access_log.parse_access_log_lines(lines),
               access_log.TYPED_COLUMNS, path)


def ingest_behavior_csv_query(spark, base_dir):
    """Ingest the behaviour lines and return the typed table written."""
    path = new_path(spark, "behavior_ingest")
    run_behavior_ingest(behavior_lines(spark, base_dir), path)
    return read_typed(spark, path, behavior_csv.TYPED_COLUMNS)


def behavior_bad_lines_query(spark, base_dir):
    return behavior_csv.behavior_quarantine(behavior_lines(spark, base_dir))


def ingest_access_log_query(spark, base_dir):
    """Ingest the access-log lines and return the typed table written."""
    path = new_path(spark, "access_log_ingest")
    run_access_log_ingest(access_log_lines(spark, base_dir), path)
    return read_typed(spark, path, access_log.TYPED_COLUMNS)


def access_log_bad_lines_query(spark, base_dir):
    return access_log.access_log_quarantine(access_log_lines(spark, base_dir))


# -- reference SQL (DuckDB, tables as views under their names) ---------------

_INT = "'[+-]?[0-9]+'"

BEHAVIOR_LINES_PARSED_SQL = f"""
SELECT file, line_no, line, f[4] AS behavior, len(f) AS nf,
       CASE WHEN regexp_full_match(f[1], {_INT}) THEN try_cast(f[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(f[2], {_INT}) THEN try_cast(f[2] AS BIGINT) END AS item_id,
       CASE WHEN regexp_full_match(f[3], {_INT}) THEN try_cast(f[3] AS INTEGER) END AS category_id,
       CASE WHEN regexp_full_match(f[5], {_INT}) THEN try_cast(f[5] AS BIGINT) END AS secs
FROM (SELECT *, string_split(coalesce(line, ''), ',') AS f FROM behavior_lines)
"""

BEHAVIOR_LINES_REASON_SQL = f"""
SELECT *, CASE WHEN nf < 5 THEN 'too_few_fields'
               WHEN user_id IS NULL THEN 'bad_user_id'
               WHEN item_id IS NULL THEN 'bad_item_id'
               WHEN category_id IS NULL THEN 'bad_category_id'
               WHEN secs IS NULL OR secs NOT BETWEEN -62135596800 AND 253402300799 THEN 'bad_time'
          END AS reason
FROM ({BEHAVIOR_LINES_PARSED_SQL})
"""

INGEST_BEHAVIOR_CSV_SQL = f"""
SELECT file, line_no, user_id, item_id, category_id, behavior,
       make_timestamp(secs * 1000000) AS event_time
FROM ({BEHAVIOR_LINES_REASON_SQL}) WHERE reason IS NULL
"""

BEHAVIOR_BAD_LINES_SQL = f"""
SELECT file, line_no, line, reason FROM ({BEHAVIOR_LINES_REASON_SQL}) WHERE reason IS NOT NULL
"""

ACCESS_LOG_PARSED_SQL = """
SELECT file, line_no, line, tok[1] AS ip, tok[2] AS user_id, tok[6] AS method, tok[7] AS url,
       len(tok) AS nt,
       CASE WHEN regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND substr(tok[4], 7, 4) <> '0000'
            THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS local_ts,
       CASE WHEN regexp_full_match(tok[5], '[+-][0-9]{4}')
                 AND CAST(substr(tok[5], 2, 2) AS INT) <= 14 AND CAST(substr(tok[5], 4, 2) AS INT) <= 59
            THEN (CASE WHEN substr(tok[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(tok[5], 2, 2) AS INT) * 3600 + CAST(substr(tok[5], 4, 2) AS INT) * 60)
       END AS offset_s
FROM (SELECT *, string_split(coalesce(line, ''), ' ') AS tok FROM access_log_lines)
"""

ACCESS_LOG_REASON_SQL = f"""
SELECT *, CASE WHEN nt < 7 THEN 'too_few_tokens'
               WHEN local_ts IS NULL THEN 'bad_time'
               WHEN offset_s IS NULL THEN 'bad_offset' END AS reason,
       local_ts - to_seconds(offset_s) AS event_time
FROM ({ACCESS_LOG_PARSED_SQL})
"""

INGEST_ACCESS_LOG_SQL = f"""
SELECT file, line_no, ip, user_id, event_time, method, url
FROM ({ACCESS_LOG_REASON_SQL}) WHERE reason IS NULL
"""

ACCESS_LOG_BAD_LINES_SQL = f"""
SELECT file, line_no, line, reason FROM ({ACCESS_LOG_REASON_SQL}) WHERE reason IS NOT NULL
"""

TEXT_SCAN_SQL = """
SELECT DISTINCT file, line_no, line FROM behavior_lines
UNION
SELECT DISTINCT file, line_no, line FROM access_log_lines
"""
