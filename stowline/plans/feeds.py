"""Jobs over the delivered feeds before any keyed write: typing, validation,
precombine, filters, profiles, repeated lines, late rows and skew estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions.columns import cast_timestamps, day_bucket, is_valid_timestamp
from stowline.operators.dedup import distinct_count, latest_per_key
from stowline.operators.keyed import KeySpec, precombine
from stowline.plans import shop
from stowline.session import work_folder

FEED_TIMESTAMPS = ("created_date", "updated_date")


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows unchanged, quarantine with a ``reason``) of a raw feed.

    A row is rejected when its id is NULL (``null_id``) or its update time does
    not parse (``bad_updated_date``); together they are the input as a multiset.
    """
    tagged = feed.withColumn("reason", shop.reject_reason())
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def _validate(spark: SparkSession, folder: str, feed_name: str, job: str) -> DataFrame:
    loadable, quarantine = split_feed(shop.read(spark, folder, feed_name))
    path = work_folder(spark, job)
    quarantine.write.parquet(f"{path}/quarantine")
    loadable.write.parquet(f"{path}/loadable")
    return spark.read.parquet(f"{path}/quarantine")


def validate_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of customer rows a keyed load must reject; the loadable rows
    are written beside it unchanged."""
    return _validate(spark, folder, "customer_feed", "validate_customer_feed")


def validate_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of order rows a keyed load must reject."""
    return _validate(spark, folder, "order_feed", "validate_order_feed")


def prepare_customer_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row typed, with its creation day and its delivery's load stamp."""
    feed = shop.read(spark, folder, "customer_feed")
    d = shop.read(spark, folder, "deliveries").select("batch_id", F.col("delivered_at").alias(shop.STAMP))
    typed = cast_timestamps(feed, FEED_TIMESTAMPS).withColumn("date", day_bucket("created_date"))
    return typed.join(d, "batch_id", "left").select(
        "batch_id", "id", *shop.CUSTOMER_ATTRS, *FEED_TIMESTAMPS, "date", shop.STAMP)


def cast_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The order feed with its text timestamps parsed in place; bad text is NULL."""
    return cast_timestamps(shop.read(spark, folder, "order_feed"), FEED_TIMESTAMPS)


def precombine_customer_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (delivery, id, creation day): the delivery's latest version."""
    loadable, _ = split_feed(shop.read(spark, folder, "customer_feed"))
    batch = shop.bucket(shop.typed(loadable), "created_date")
    spec = KeySpec("id", "date", shop.CUSTOMER_ORDER)
    return precombine(batch, spec, within=["batch_id"]).select(
        "batch_id", "id", "date", *shop.CUSTOMER_ATTRS, *FEED_TIMESTAMPS)


def filter_by_predicate(spark: SparkSession, folder: str,
                        predicate: str = "id > 700 AND gender = 'F'") -> DataFrame:
    """Customer rows for which a SQL predicate is true (unknown counts as false)."""
    return shop.read(spark, folder, "customer_feed").where(F.expr(predicate))


def latest_customer_by_update_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's newest version by update time over all deliveries."""
    loadable, _ = split_feed(shop.read(spark, folder, "customer_feed"))
    rows = shop.typed(loadable)
    out = latest_per_key(rows, ["id"], (*shop.CUSTOMER_ORDER, "batch_id"))
    return out.select("id", "batch_id", *shop.CUSTOMER_ATTRS, *FEED_TIMESTAMPS)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated verbatim inside one delivered customer file."""
    feed = shop.read(spark, folder, "customer_feed")
    return (feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))


def _profile(feed: DataFrame) -> DataFrame:
    whole = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    distinct_rows = whole.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct"))
    stats = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(~is_valid_timestamp("updated_date"), 1)).alias("bad_updated"),
        F.count(F.when(~is_valid_timestamp("created_date"), 1)).alias("bad_created"))
    ids = distinct_count(feed, ["batch_id"], "id", "distinct_ids")
    return (stats.join(distinct_rows, "batch_id").join(ids, "batch_id", "left")
            .withColumn("repeated", F.col("rows") - F.col("_distinct")).drop("_distinct"))


def feed_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per delivered file: rows, rejects, bad timestamps, ids and repeats."""
    d = shop.read(spark, folder, "deliveries").select("batch_id", "entity", "kind")
    prof = _profile(shop.read(spark, folder, "customer_feed")).withColumn("entity", F.lit("customers"))
    prof = prof.unionByName(
        _profile(shop.read(spark, folder, "order_feed")).withColumn("entity", F.lit("orders")))
    counts = ["rows", "null_ids", "bad_updated", "bad_created", "distinct_ids", "repeated"]
    out = d.join(prof, ["batch_id", "entity"], "left")
    return out.select("batch_id", "entity", "kind",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer delivery: rows written after precombine, and how many replaced
    a stored row of their identity that had a strictly later update time."""
    d = shop.deliveries(spark, folder, "customers")
    loadable, _ = split_feed(shop.read(spark, folder, "customer_feed"))
    batch = shop.bucket(shop.typed(loadable), "created_date")
    rows = precombine(batch, KeySpec("id", "date", shop.CUSTOMER_ORDER), within=["batch_id"])
    rows = rows.join(d.select("batch_id", "delivered_at"), "batch_id")
    # Per identity at most one row per delivery, so each window is bounded by the
    # number of deliveries, however hot the key.
    w = Window.partitionBy("id", "date").orderBy("delivered_at", "batch_id")
    rows = rows.withColumn("_late", F.coalesce(F.lag("updated_date").over(w) > F.col("updated_date"),
                                               F.lit(False)))
    per = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("written"),
                                       F.count(F.when(F.col("_late"), 1)).alias("regressions"))
    return (d.join(per, "batch_id", "left")
             .select("batch_id", "kind", F.coalesce("written", F.lit(0)).cast("long").alias("written"),
                     F.coalesce("regressions", F.lit(0)).cast("long").alias("regressions")))


# ---------------------------------------------------------------- estimates
def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers changed per update day, estimated with a sketch of fixed size.

    Each task sends one sketch a day, so neither a busy day nor a busy customer
    costs more; the estimate is exact for few customers and within 2% beyond.
    """
    loadable, _ = split_feed(shop.read(spark, folder, "customer_feed"))
    changed = shop.typed(loadable).select(day_bucket("updated_date").alias("day"), "id")
    return changed.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(14))).cast("double").alias("customers"))


def approx_update_lag_quantiles(spark: SparkSession, folder: str,
                                accuracy: int = 100000) -> DataFrame:
    """Quantiles of arrival delay (seconds) of changes, per entity."""
    d = shop.read(spark, folder, "deliveries").select("batch_id", "delivered_at")
    parts = []
    for entity, name in (("customers", "customer_feed"), ("orders", "order_feed")):
        f = shop.typed(shop.read(spark, folder, name).select("batch_id", "created_date", "updated_date"))
        parts.append(f.where(F.col("updated_date").isNotNull()).withColumn("entity", F.lit(entity)))
    rows = parts[0].unionByName(parts[1]).join(d, "batch_id")
    lag = (F.unix_micros("delivered_at") - F.unix_micros("updated_date")) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("entity").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("entity", "rows", *[F.col("_q")[i].alias(n) for i, n in
                                          enumerate(("p50", "p90", "p99"))])


def approx_hot_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of the order feed, with their share.

    Counts per customer are combined in each task before the shuffle, so the hot
    keys being measured cost nothing extra; the total is one number.
    """
    orders = shop.read(spark, folder, "order_feed").where(F.col("customer_id").isNotNull())
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    total = orders.agg(F.count(F.lit(1))).first()[0]
    if not total:
        return counts.select("customer_id", F.lit(0.0).alias("share")).limit(0)
    return (counts.withColumn("share", F.col("_c") / F.lit(float(total)))
                  .where(F.col("share") >= share).select("customer_id", "share"))



def stale_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose rows after the arrival-order upsert are older than their
    newest version by update time: what late or resent deliveries left behind.

    One row per such id with the newest update time the table holds, the newest
    the feed holds and the delivery that carried it.
    """
    from stowline.plans.loads import load_customers_upsert
    held = load_customers_upsert(spark, folder).groupBy("id").agg(
        F.max("updated_date").alias("table_updated_date"))
    newest = latest_customer_by_update_time(spark, folder).select(
        "id", F.col("updated_date").alias("newest_updated_date"), F.col("batch_id").alias("newest_batch_id"))
    return (held.join(newest, "id").where(F.col("table_updated_date") < F.col("newest_updated_date"))
                .select("id", "table_updated_date", "newest_updated_date", "newest_batch_id"))
