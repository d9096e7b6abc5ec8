"""Session helpers: recommended settings and the shared work folder.

Jobs that write intermediate tables, sinks or streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be
shared storage that every executor and the driver can reach.  Only when the
setting is absent *and* Spark runs in local mode does the library create a
private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Times are whole seconds since the epoch and are reported in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution coalesces small shuffle partitions, turns joins into
    # broadcasts only when the measured side is small, and splits skewed
    # join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "eventscope",
            shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are written for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local session a
    fresh private folder is created and registered as the checkpoint folder;
    on a cluster an unset value is an error, because a machine-local folder is
    not visible to the other nodes.
    """
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that write intermediate tables or checkpoints")
    d = tempfile.mkdtemp(prefix="eventscope-")
    spark.sparkContext.setCheckpointDir(d)
    # setCheckpointDir creates a unique sub-folder; use the registered one.
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
