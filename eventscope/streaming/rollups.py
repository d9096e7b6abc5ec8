"""Live tumbling-hour rollups, each hour emitted once after it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_hourly_login_outcomes(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Failed, successful and other logins per UTC hour (append mode).

    Every row advances the watermark; a row whose hour closed before its
    micro-batch is dropped by Spark's late-row filter.
    """
    fail = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    ok = F.coalesce(F.col("event_type") == "success", F.lit(False))
    return (stream.withColumn("event_time", F.timestamp_seconds("epoch_seconds"))
                  .withWatermark("event_time", delay)
                  .groupBy(F.window("event_time", "1 hour"))
                  .agg(F.count_if(fail).alias("fails"),
                       F.count_if(ok).alias("successes"),
                       F.count_if(~fail & ~ok).alias("others"))
                  .select(F.col("window.start").alias("hour_start"),
                          "fails", "successes", "others"))
