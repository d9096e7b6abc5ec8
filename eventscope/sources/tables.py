"""Typed readers for the shop's landed tables.

Each table is one Parquet dataset under a base folder.  Readers bind the data
to a fixed schema by name and type, so a later change of the file layout fails
loudly instead of silently re-typing a column, and so Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEHAVIOR_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("epoch_seconds", T.LongType()),
])

RAW_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("epoch_seconds", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("epoch_seconds", T.LongType()),
    T.StructField("seq", T.LongType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("placed_seconds", T.LongType()),
])

SESSION_EVENTS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("epoch_seconds", T.LongType()),
    T.StructField("seq", T.LongType()),
])

API_REQUESTS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("epoch_seconds", T.LongType()),
    T.StructField("seq", T.LongType()),
])

SCHEMAS = {
    "behavior_events": BEHAVIOR_EVENTS,
    "behavior_lines": RAW_LINES,
    "access_log_lines": RAW_LINES,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "session_events": SESSION_EVENTS,
    "api_requests": API_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table, bound to its schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    return bind(df, SCHEMAS[name])


def behavior_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_events")


def behavior_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_lines")


def access_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_log_lines")


def login_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_events")


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def shop_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders")


def session_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_events")


def api_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_requests")
