"""eventscope: event-time analytics for a web shop on Apache Spark.

The library turns raw behaviour CSV lines, web access-log lines, login
events and order events into typed tables, ranks the most popular items and
URLs over sliding windows, detects bursts and runs of failed logins, and
decides which orders were paid in time.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.  The ``streaming`` package runs the same logic on Structured
Streaming sources with watermarks and checkpoints.

Sub-packages:

``sources``    typed table readers, text scans, CSV / access-log ingest, sinks
``functions``  column-level helpers: event time, UTC calendar fields, reports
``operators``  reusable operators: sliding counts, top-N, bursts, sequences,
               keyed running scans, validation, approximate summaries
``plans``      the analytics jobs, one function per query ``(spark, base_dir)``
``streaming``  streaming forms of the jobs
"""

__version__ = "0.1.0"
