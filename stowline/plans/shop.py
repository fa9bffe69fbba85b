"""The shop's change-data tables: deliveries, feeds, stored tables and their rules.

Every job in ``stowline.plans`` takes ``(spark, folder)`` where ``folder`` holds
one Parquet dataset per table (``<folder>/<table>.parquet``). This module knows
the tables' columns, how feed rows are typed and which delivery they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.functions.columns import (
    DAY_PATTERN,
    commit_instant,
    day_bucket,
    is_valid_timestamp,
    parse_timestamp,
)
from stowline.operators.keyed import COMMIT, KeySpec

CUSTOMER_ATTRS = ["name", "email", "gender"]
CUSTOMER_FEED = ["batch_id", "id", *CUSTOMER_ATTRS, "created_date", "updated_date"]
ORDER_FEED = ["batch_id", "id", "customer_id", "status", "total", "created_date", "updated_date"]

# Precombine order: greatest update time first, then the tie columns.
CUSTOMER_ORDER = ("updated_date", "name", "email", "gender", "created_date")
ORDER_ORDER = ("updated_date", "customer_id", "status", "total", "created_date")

# Columns compared by type 2 loads.
CUSTOMER_TRACKED = ("name", "email", "gender", "created_date", "updated_date")
ORDER_TRACKED = ("customer_id", "status", "total", "created_date", "updated_date")

STAMP = "w_create_ts"
LOAD_TS = "_load_ts"

CUSTOMER_TABLE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("date", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
    T.StructField(STAMP, T.TimestampType()),
])
ORDER_TABLE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("date", T.StringType()),
    T.StructField("customer_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("total", T.StringType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
    T.StructField(STAMP, T.TimestampType()),
])
CUSTOMER_DIM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("effective_start_date", T.TimestampType()),
    T.StructField("effective_end_date", T.TimestampType()),
    T.StructField("date", T.StringType()), T.StructField(STAMP, T.TimestampType()),
])
ORDER_DIM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("total", T.StringType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("effective_start_date", T.TimestampType()),
    T.StructField("effective_end_date", T.TimestampType()),
    T.StructField("date", T.StringType()), T.StructField(STAMP, T.TimestampType()),
])

# Identity of the stored customer table: record key id, partition date.
STORE_SPEC = KeySpec("id", "date", CUSTOMER_ORDER)
STORE_COLUMNS = [COMMIT, *CUSTOMER_TABLE.fieldNames()]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def deliveries(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The entity's deliveries with their load time and commit instant."""
    return with_instants(read(spark, folder, "deliveries").where(F.col("entity") == entity)
                         .select("batch_id", "kind", "file_path", "delivered_at"))


def with_instants(d: DataFrame) -> DataFrame:
    """Deliveries with the instant of their commit: the arrival time in milliseconds, or
    the next free one if another delivery came first in the same millisecond.

    The window spans all deliveries, which are one row a file.
    """
    order = Window.orderBy("delivered_at", "batch_id")
    place = F.row_number().over(order)
    ahead = d.withColumn("_ahead", F.unix_millis("delivered_at") - place)
    free = F.max("_ahead").over(order.rowsBetween(Window.unboundedPreceding, 0)) + place
    return ahead.withColumn(COMMIT, commit_instant(F.timestamp_millis(free))).drop("_ahead")


def delivery_order(d: DataFrame) -> list[tuple[str, int]]:
    """(commit instant, batch id) of each delivery in arrival order.

    One entry per delivered file: this is the load schedule, not data.
    """
    rows = d.select(COMMIT, "batch_id").orderBy("delivered_at", "batch_id").collect()
    return [(r[COMMIT], r["batch_id"]) for r in rows]


def typed(feed: DataFrame) -> DataFrame:
    """Parse the feed's text timestamps; malformed text becomes NULL."""
    return feed.withColumns({c: parse_timestamp(c) for c in ("created_date", "updated_date")})


def stamped(feed: DataFrame, d: DataFrame) -> DataFrame:
    """Feed rows with their delivery's load time (``w_create_ts``) and commit."""
    return feed.join(d.select("batch_id", "kind", F.col("delivered_at").alias(STAMP), COMMIT),
                     "batch_id")


def reject_reason(id_col: str = "id", updated: str = "updated_date") -> F.Column:
    """Why a raw feed row cannot be loaded by a keyed write, or NULL when it can."""
    return (F.when(F.col(id_col).isNull(), F.lit("null_id"))
             .when(~is_valid_timestamp(updated), F.lit("bad_updated_date")))


def bucket(df: DataFrame, source: str, pattern: str = DAY_PATTERN) -> DataFrame:
    """Add the partition value ``date`` from a timestamp column."""
    return df.withColumn("date", day_bucket(source, pattern))


def latest_full_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Customer deliveries of kind ``full`` on the latest day with any, and their
    common load time (the greatest arrival among them)."""
    full = (deliveries(spark, folder, "customers").where(F.col("kind") == "full")
            .withColumn("_day", F.to_date("delivered_at")))
    last = full.agg(F.max("_day").alias("_day"))
    chosen = full.join(last, "_day")
    load = chosen.groupBy("_day").agg(F.max("delivered_at").alias("_load"))
    return (chosen.join(load, "_day")
            .select("batch_id", F.col("_load").alias(STAMP), commit_instant("_load").alias(COMMIT)))


def extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the latest full customer extract, typed, with its load time."""
    feed = read(spark, folder, "customer_feed")
    return typed(feed).join(latest_full_extract(spark, folder), "batch_id")
