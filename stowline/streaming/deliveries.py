"""Structured Streaming loads: each delivery is applied whole, in arrival order.

A delivery may consist of any number of files. The stream therefore reads the list
of deliveries, which names each one when it is complete, and takes the delivery's
rows from the feed. Every delivery becomes one commit of a ``KeyedTable``. The
stream's checkpoint records which entries of the list were read; the table's commit
records say which deliveries were applied. A micro-batch replayed after a restart
finds its deliveries committed and skips them, and a delivery whose write stopped
half-way has no record, so it is applied again from the start: no delivery is lost
or applied twice, and none is visible half written.

A feed stored with one folder per ``batch_id`` is read one delivery at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.functions.columns import (
    DAY_PATTERN,
    commit_instant,
    day_bucket,
    instant_of,
    instant_time,
    timestamp_of,
)
from stowline.operators import keyed
from stowline.operators.dedup import latest_per_key
from stowline.operators.keyed import COMMIT, INSERT, OP, UPSERT, KeySpec
from stowline.operators.scd2 import ACTIVE, LOAD_TS, apply_loads
from stowline.plans import shop
from stowline.plans.keyed_table import KeyedTable, in_parts

#: Applies deliveries: their rows with ``batch_id``, ``_commit_time`` and arrival time, and the
#: (commit instant, batch id) of each in order.
Step = Callable[[DataFrame, Sequence[tuple[str, int]]], None]


def arrivals(spark: SparkSession, source: str, schema: T.StructType, max_files: int = 1) -> DataFrame:
    """The list of deliveries as it grows, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false").parquet(source))


def run_stream(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
               state_parts: int | None = None) -> None:
    """Run ``handle`` on every micro-batch until the files present are drained.

    A failure inside ``handle`` stops the query; running it again with the same
    checkpoint resumes with the micro-batch that failed. The stream's state, if it keeps
    any, has ``state_parts`` parts, or as many as a shuffle; a checkpoint keeps its first number.
    """
    settings, name = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = settings.get(name)
    settings.set(name, str(state_parts or usual))
    try:  # a stream copies the session's settings when it starts
        query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        settings.set(name, usual)
    query.awaitTermination()


class DeliveryApplier:
    """Applies the listed deliveries in arrival order, once each.

    Called with rows of the list (``batch_id``, ``delivered_at``); ``feed`` holds the
    rows of all deliveries with their ``batch_id``. The list is applied in at most ``writes``
    writes, each of which still makes one commit a delivery.
    """

    def __init__(self, table: KeyedTable, feed: DataFrame, apply: Step, writes: int = 1):
        self.table = table
        self.feed = feed
        self.apply = apply
        self.writes = writes

    def __call__(self, listed: DataFrame, epoch_id: int = 0) -> None:
        # Sorted in one part: a sort over several would first sample the micro-batch, and so run the stream's steps twice.
        due = (listed.repartition(1).sortWithinPartitions("delivered_at", "batch_id")
               .select(commit_instant("delivered_at").alias(COMMIT), "batch_id").collect())
        known = self.table.records() if due else []
        done = self.table.committed_batches(known)
        waiting = {batch_id: instant for instant, batch_id in due if batch_id not in done}
        if not waiting:
            return
        for part in in_parts(self.table.free_instants([(instant, batch_id) for batch_id, instant in waiting.items()], known), self.writes):
            ids = [batch_id for _, batch_id in part]
            times = pa.table({"batch_id": ids, COMMIT: [instant for instant, _ in part], "_arrived": [waiting[b] for b in ids]})
            # The plain list reaches the scan, which then opens the files of these deliveries only.
            rows = self.feed.where(F.col("batch_id").isin(ids)).join(F.broadcast(self.table.spark.createDataFrame(times)), "batch_id")
            self.apply(rows.withColumn(shop.STAMP, instant_time("_arrived")).drop("_arrived"), part)


def accepted(rows: DataFrame, quarantine: str) -> DataFrame:
    """The loadable rows, typed; the others go to quarantine with their reason."""
    tagged = rows.withColumn("reason", shop.reject_reason())
    tagged.where(F.col("reason").isNotNull()).write.parquet(f"{quarantine}/run={uuid.uuid4().hex}")
    return shop.typed(tagged.where(F.col("reason").isNull()).drop("reason"))


def keyed_upsert_step(table: KeyedTable, bucket_from: str, pattern: str, quarantine: str) -> Step:
    """Deliveries as upsert commits: parse, quarantine, bucket, precombine."""

    def apply(rows: DataFrame, commits: Sequence[tuple[str, int]]) -> None:
        out = accepted(rows, quarantine).withColumn("date", day_bucket(bucket_from, pattern))
        table.upsert(out.select(COMMIT, *table.schema.fieldNames()), commits)

    return apply


def scd2_step(table: KeyedTable, order: Sequence[str], tracked: Sequence[str], quarantine: str) -> Step:
    """Deliveries as type 2 commits against the dimension's current state."""

    def apply(rows: DataFrame, commits: Sequence[tuple[str, int]]) -> None:
        good = accepted(rows, quarantine).withColumn(LOAD_TS, instant_time(COMMIT)).drop("batch_id", COMMIT, shop.STAMP)
        cand = latest_per_key(good.repartition("id"), ["id", LOAD_TS], order)  # all steps on a key share this shuffle
        # Only the deliveries' keys can change: restrict the log to them (whole
        # identities, so the snapshot rule is unaffected) before reading state.
        log = table.log().join(cand.select("id").distinct(), "id", "left_semi")
        dim = keyed.snapshot_in_one_shuffle(log, table.spec).drop(COMMIT)
        out = apply_loads(dim.where(F.col(ACTIVE)), cand, "id", tracked)
        table.commit_many(out.withColumn(COMMIT, commit_instant(LOAD_TS)), commits, "upsert")

    return apply


def dimension_log(dim: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``dim`` as the first commit of a dimension table, made before any of ``deliveries``."""
    newest = dim.agg(commit_instant(F.max(shop.STAMP))).first()[0]
    first = deliveries.agg(F.min(commit_instant("delivered_at"))).first()[0]
    if newest is None or first is not None and newest >= first:
        newest = instant_of(timestamp_of(first) - _dt.timedelta(milliseconds=1)) if first else "0" * 17
    return keyed.tag(dim, INSERT, newest)


DIMENSION_SPEC = KeySpec(("id", "effective_start_date"), "date", ())


COUNT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                             T.StructField("rows", T.LongType()),
                             T.StructField("invalid_rows", T.LongType())])
ARRIVAL_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                               T.StructField("entity", T.StringType()),
                               T.StructField("delivered_at", T.TimestampType())])


def arrival_step(table: KeyedTable) -> Step:
    """Each delivery's arrival record as an upsert commit keyed by batch id."""

    def apply(rows: DataFrame, commits: Sequence[tuple[str, int]]) -> None:
        out = rows.select(COMMIT, "batch_id", "entity", "delivered_at")
        table.commit_many(out.withColumn(OP, F.lit(UPSERT)), commits, "upsert")

    return apply


def count_step(table: KeyedTable) -> Step:
    """Each delivery's arrival counts as an upsert commit keyed by batch id."""

    def apply(rows: DataFrame, commits: Sequence[tuple[str, int]]) -> None:
        bad = shop.reject_reason().isNotNull()
        counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("invalid_rows"))
        listed = table.spark.createDataFrame(pa.table({COMMIT: [c for c, _ in commits], "batch_id": [b for _, b in commits]}))  # some have no rows
        out = listed.join(counts, "batch_id", "left").fillna(0, ["rows", "invalid_rows"])
        table.commit_many(out.withColumn(OP, F.lit(UPSERT)), commits, "upsert")

    return apply


def audit_totals(arrived: DataFrame, counts: DataFrame) -> DataFrame:
    """Files, rows and invalid rows per entity and delivery day of the arrived files;
    a file that carried no rows counts as a file with zero rows."""
    joined = arrived.join(counts.select("batch_id", "rows", "invalid_rows"), "batch_id", "left")
    return (joined.groupBy("entity", day_bucket("delivered_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                 F.coalesce(F.sum("invalid_rows"), F.lit(0)).cast("long").alias("invalid_rows")))


def upsert_stream(spark: SparkSession, listed: DataFrame, feed: DataFrame, root: str, entity: str,
                  bucket_from: str, pattern: str = DAY_PATTERN) -> tuple[KeyedTable, Callable[[], None]]:
    """A keyed table of ``entity`` under ``root`` and the job that upserts listed deliveries into it.

    The job runs until the list is drained; run it again to go on where it stopped.
    """
    schema, order = ((shop.CUSTOMER_TABLE, shop.CUSTOMER_ORDER) if entity == "customers"
                     else (shop.ORDER_TABLE, shop.ORDER_ORDER))
    table = KeyedTable(spark, f"{root}/table", KeySpec("id", "date", order), schema, folders=False)
    handle = DeliveryApplier(table, feed, keyed_upsert_step(table, bucket_from, pattern, f"{root}/quarantine"))
    return table, lambda: run_stream(listed, f"{root}/checkpoint", handle)


def dimension_stream(spark: SparkSession, listed: DataFrame, feed: DataFrame, dim: DataFrame, known: DataFrame,
                     root: str) -> tuple[KeyedTable, Callable[[], None]]:
    """A type 2 customer dimension under ``root``, starting from ``dim``, and the job that
    applies listed deliveries to it. ``known`` lists the deliveries known so far."""
    table = KeyedTable(spark, f"{root}/table", DIMENSION_SPEC, shop.CUSTOMER_DIM, base=dimension_log(dim, known),
                       folders=False)
    handle = DeliveryApplier(table, feed, scd2_step(table, shop.CUSTOMER_ORDER, shop.CUSTOMER_TRACKED, f"{root}/quarantine"))
    return table, lambda: run_stream(listed, f"{root}/checkpoint", handle)


def audit_stream(spark: SparkSession, listed: DataFrame, feed: DataFrame,
                 root: str) -> tuple[Callable[[], DataFrame], Callable[[], None]]:
    """The totals of arrived files, and the job that records listed deliveries and their rows."""
    counts = KeyedTable(spark, f"{root}/counts", KeySpec("batch_id"), COUNT_SCHEMA)
    arrived = KeyedTable(spark, f"{root}/arrivals", KeySpec("batch_id"), ARRIVAL_SCHEMA)
    count = DeliveryApplier(counts, feed, count_step(counts))

    def handle(batch: DataFrame, epoch: int) -> None:
        count(batch, epoch)
        DeliveryApplier(arrived, batch, arrival_step(arrived))(batch, epoch)

    return (lambda: audit_totals(arrived.snapshot(), counts.snapshot())), lambda: run_stream(listed, f"{root}/checkpoint", handle)
