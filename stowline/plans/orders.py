"""Reports over the loaded order tables: orders per customer, status counts,
status transitions, a refined table with numeric amounts, and orders joined to the customer version valid at creation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.functions.columns import YEAR_PATTERN, day_bucket, normalized_text
from stowline.operators.dedup import latest_per_key
from stowline.operators.intervals import join_valid
from stowline.operators.keyed import COMMIT, KeySpec
from stowline.plans import shop
from stowline.plans.ingestion import IngestionJob
from stowline.plans.keyed_table import KeyedSink, KeyedSource, KeyedTable
from stowline.plans.loads import load_backlog, load_orders_daily_history, load_orders_upsert
from stowline.session import work_folder

#: Money that reads exactly: sign, currency, 1 to 16 digits (grouped in threes or not), a point and two digits.
AMOUNT_SHAPE = r"^-?(\$|USD )(\d{1,16}|\d{1,3}(,\d{3}){1,4}|\d(,\d{3}){5})\.\d{2}\z"
REFINED_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
])


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct current orders and table rows per customer, NULL customer as one group.

    Rows are first counted per (customer, order), shuffled on both columns, then
    per customer with counts combined in each task before the shuffle, so the
    house account holding a large share of the orders never lands whole in one
    task.
    """
    orders = load_orders_upsert(spark, folder)
    per_order = orders.groupBy("customer_id", "id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_order.groupBy("customer_id").agg(F.count("id").alias("orders"),
                                                F.sum("_rows").alias("rows"))


def current_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current order rows per status, compared trimmed and lower-cased."""
    orders = load_orders_upsert(spark, folder)
    return (orders.groupBy(normalized_text("status").alias("status"))
                  .agg(F.count(F.lit(1)).alias("rows")))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How orders moved between statuses across their daily history."""
    hist = load_orders_daily_history(spark, folder).withColumn("_s", normalized_text("status"))
    # An order has one row per update day, so each window holds a handful of rows.
    w = Window.partitionBy("id").orderBy("updated_date", "date")
    pairs = hist.select(F.lag("_s").over(w).alias("from_status"), F.col("_s").alias("to_status"),
                        F.row_number().over(w).alias("_n"))
    return (pairs.where(F.col("_n") > 1).groupBy("from_status", "to_status")
                 .agg(F.count(F.lit(1)).alias("transitions")))


def orders_with_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order with the customer version valid when it was created.

    The house account holds a tenth of all orders; they are joined month by month.
    """
    orders = load_orders_upsert(spark, folder).select("id", "date", "customer_id", "status",
                                                       "created_date")
    dim = shop.read(spark, folder, "customer_dim").select(
        F.col("id").alias("_cid"), "name", "email", "effective_start_date", "effective_end_date")
    joined = join_valid(orders, dim, ("customer_id", "_cid"), "created_date", "effective_start_date", "effective_end_date")
    return joined.select(
        "id", "date", "customer_id", "status", "created_date", "name", "email", "effective_start_date")


def order_backlog_by_day(spark: SparkSession, folder: str, first_day: str = "2023-01-01",
                         last_day: str = "2023-12-31") -> DataFrame:
    """How many orders stood in each status at the end of every day of a period.

    Each order's last status of a day is compared with the one before, which gives what
    enters and leaves each status that day; the running sums are the backlog. Only these
    daily numbers, not the orders, meet in one window.
    """
    feed = shop.typed(shop.read(spark, folder, "order_feed")).where("id is not null and updated_date is not null")
    changes = feed.select("id", F.to_date("updated_date").alias("day"), "updated_date", normalized_text("status").alias("status"))
    daily = latest_per_key(changes, ["id", "day"], ["updated_date", "status"]).where(F.col("day") <= F.lit(last_day).cast("date"))
    by_order = Window.partitionBy("id").orderBy("day")  # at most a row a day
    moves = daily.select("day", "status", F.lag(F.struct("status")).over(by_order).alias("before"))
    entered = moves.select("day", "status", F.lit(1).alias("n"))
    left = moves.where("before is not null").select("day", "before.status", F.lit(-1).alias("n"))
    start = F.lit(first_day).cast("date")
    net = entered.union(left).groupBy(F.greatest("day", start).alias("day"), "status").agg(F.sum("n").alias("n"))
    days = F.explode(F.sequence(start, F.lit(last_day).cast("date"))).alias("day")
    grid = net.select("status").distinct().select(days, "status", F.lit(0).alias("n"))
    total = F.sum("n").over(Window.partitionBy("status").orderBy("day"))
    sums = net.union(grid).groupBy("day", "status").agg(F.sum("n").alias("n")).withColumn("orders", total)
    return sums.where("orders > 0").select(day_bucket("day").alias("day"), "status", "orders")


def refined_orders(orders: DataFrame) -> DataFrame:
    """One row per order id, its latest, with clean status and ``amount`` as a number (NULL if ``total`` is none)."""
    digits = F.regexp_replace("total", "[^0-9.-]", "")
    amount = F.when(F.col("total").rlike(AMOUNT_SHAPE), digits.try_cast("decimal(18,2)"))
    return latest_per_key(orders, ["id"], ["updated_date", COMMIT, "date"]).select(
        "id", "customer_id", normalized_text("status").alias("status"), amount.alias("amount"), "created_date", "updated_date")


def refine_order_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the refined orders of the current order table into a second keyed table, and reads that."""
    orders = load_backlog(spark, folder, work_folder(spark, "orders_to_refine"), "orders", "created_date", YEAR_PATTERN)
    refined = KeyedTable(spark, work_folder(spark, "orders_refined"), KeySpec("id", None, "updated_date"), REFINED_ORDERS, folders=False)
    if commits := orders.timeline():
        IngestionJob(KeyedSource(orders), refined_orders, KeyedSink(refined, commits[-1])).run(spark)
    return refined.snapshot().drop(COMMIT)
