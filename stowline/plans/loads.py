"""Keyed loads of the shop's deliveries: upsert, daily history, full refresh,
patch, type 2 dimensions and a resumable upsert.

A backlog of deliveries is loaded in one Spark job that still makes one commit
per delivery, instant = arrival time: each delivery is precombined on its own,
its rows carry its own commit instant, and its commit is recorded in arrival
order. Because a later
commit supersedes earlier rows of an identity, the table then reads exactly as
after loading the deliveries one at a time, and every intermediate state stays
readable as of its instant. The type 2 loads work out the changes of all deliveries in
one pass and write them the same way. ``resume_customer_upsert`` writes a few deliveries
at a time, so that a stopped run has little to repeat.
"""

from __future__ import annotations

import datetime as _dt
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions.columns import (
    DAY_PATTERN,
    YEAR_PATTERN,
    commit_instant,
    day_bucket,
    instant_of,
    instant_time,
    normalized_text,
    patch_value,
    ts_literal,
)
from stowline.operators import keyed
from stowline.operators.dedup import latest_per_key
from stowline.operators.keyed import COMMIT, OP, UPSERT, KeySpec
from stowline.operators.scd2 import LOAD_TS, replay
from stowline.plans import shop
from stowline.plans.ingestion import IngestionJob, MeasuredJob, Outcome
from stowline.plans.keyed_table import KeyedSink, KeyedSource, KeyedTable, in_parts
from stowline.session import work_folder
from stowline.sources.files import FileSource
from stowline.streaming.deliveries import DIMENSION_SPEC, dimension_log

CUSTOMER_UPSERT = KeySpec("id", "date", shop.CUSTOMER_ORDER)
ORDER_UPSERT = KeySpec("id", "date", shop.ORDER_ORDER)


def _quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected rows beside the table, in a folder of their own for this run."""
    rejected.write.parquet(f"{path}/_quarantine/run={uuid.uuid4().hex}")


def _split_raw(feed: DataFrame, reason: F.Column) -> tuple[DataFrame, DataFrame]:
    tagged = feed.withColumn("reason", reason)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def load_backlog(spark: SparkSession, folder: str, path: str, entity: str,
                 bucket_from: str, pattern: str = DAY_PATTERN, before: str | None = None) -> KeyedTable:
    """Upsert every delivery of ``entity`` in arrival order into the table at ``path``, or
    only those that arrived before the instant ``before``."""
    if entity == "customers":
        feed_name, schema, spec = "customer_feed", shop.CUSTOMER_TABLE, CUSTOMER_UPSERT
    else:
        feed_name, schema, spec = "order_feed", shop.ORDER_TABLE, ORDER_UPSERT
    d = shop.deliveries(spark, folder, entity)
    feed = shop.read(spark, folder, feed_name)
    if before is not None:
        d = d.where(F.col(COMMIT) < before)
        feed = feed.join(d.select("batch_id"), "batch_id", "left_semi")
    good, bad = _split_raw(feed, shop.reject_reason())
    _quarantine(bad, path)
    batch = shop.bucket(shop.stamped(shop.typed(good), d), bucket_from, pattern)
    rows = keyed.precombine(batch.select(COMMIT, *schema.fieldNames()), spec, within=[COMMIT])
    table = KeyedTable(spark, path, spec, schema, gather=pattern != YEAR_PATTERN)
    table.commit_many(rows.withColumn(OP, F.lit(UPSERT)), shop.delivery_order(d), "upsert")
    return table


def load_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per customer identity (id, creation day) after every delivery."""
    path = work_folder(spark, "customers_upsert")
    return load_backlog(spark, folder, path, "customers", "created_date", DAY_PATTERN).snapshot()


def load_customers_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer and update day after every delivery."""
    path = work_folder(spark, "customers_daily_history")
    return load_backlog(spark, folder, path, "customers", "updated_date", DAY_PATTERN).snapshot()


def load_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current status row per order identity (id, order year) after every delivery."""
    path = work_folder(spark, "orders_upsert")
    return load_backlog(spark, folder, path, "orders", "created_date", YEAR_PATTERN).snapshot()


def load_orders_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order and update day after every delivery."""
    path = work_folder(spark, "orders_daily_history")
    return load_backlog(spark, folder, path, "orders", "updated_date", DAY_PATTERN).snapshot()


def load_customers_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the customer table with the latest full extract, duplicates kept."""
    path = work_folder(spark, "customers_full_refresh")
    full = shop.latest_full_extract(spark, folder)
    raw = shop.read(spark, folder, "customer_feed").join(full.select("batch_id"), "batch_id", "left_semi")
    good, bad = _split_raw(raw, F.when(F.col("id").isNull(), F.lit("null_id")))
    _quarantine(bad, path)
    batch = shop.bucket(shop.typed(good).join(full, "batch_id"), "created_date")
    instant = full.select(COMMIT).first()
    table = KeyedTable(spark, path, CUSTOMER_UPSERT, shop.CUSTOMER_TABLE)
    if instant is not None:
        table.replace(batch.select(*shop.CUSTOMER_TABLE.fieldNames()), instant[COMMIT])
    return table.snapshot()


def load_customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customers into a table partitioned by gender, versions ordered by
    load time: within a delivery all rows tie, so the other columns decide."""
    path = work_folder(spark, "customers_by_gender")
    d = shop.deliveries(spark, folder, "customers")
    good, bad = _split_raw(shop.read(spark, folder, "customer_feed"),
                           F.when(F.col("id").isNull(), F.lit("null_id")))
    _quarantine(bad, path)
    rows = (shop.stamped(shop.typed(good), d).withColumnRenamed(shop.STAMP, "last_modified"))
    spec = KeySpec("id", "gender", ("last_modified", "name", "email", "created_date", "updated_date"))
    cols = ["id", "gender", "name", "email", "created_date", "updated_date", "last_modified"]
    schema = rows.select(*cols).schema
    log = keyed.precombine(rows.select(COMMIT, *cols), spec, within=[COMMIT])
    table = KeyedTable(spark, path, spec, schema)
    table.commit_many(log.withColumn(OP, F.lit(UPSERT)), shop.delivery_order(d), "upsert")
    return table.snapshot()


# --------------------------------------------------------------------- resume
def resume_upsert(spark: SparkSession, folder: str, path: str,
                  stop_after: int | None = None) -> KeyedTable:
    """Load customer deliveries one commit each, skipping those already committed.

    Waiting deliveries are written in a few jobs, one after another. A delivery is
    committed when its record exists; a run that stopped during a write left no record,
    so that write's rows stay invisible and its deliveries are written again from the start. ``stop_after`` ends the run after that many new commits.
    """
    table = KeyedTable(spark, path, CUSTOMER_UPSERT, shop.CUSTOMER_TABLE, folders=False)
    done = table.committed_batches()
    # One row a delivery, worked out once for all writes.
    known = shop.deliveries(spark, folder, "customers").orderBy("delivered_at", "batch_id").toArrow()
    d = spark.createDataFrame(known)
    feed = shop.read(spark, folder, "customer_feed")
    waiting = [(r[COMMIT], r["batch_id"]) for r in known.select([COMMIT, "batch_id"]).to_pylist() if r["batch_id"] not in done]
    for part in in_parts(waiting[:stop_after]):
        ids = F.col("batch_id").isin([batch_id for _, batch_id in part])
        good, bad = _split_raw(feed.where(ids), shop.reject_reason())
        _quarantine(bad, path)
        batch = shop.bucket(shop.stamped(shop.typed(good), d.where(ids)), "created_date")
        table.upsert(batch.select(COMMIT, *shop.CUSTOMER_TABLE.fieldNames()), part)
    return table


def resume_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The customer upsert as a resumable loop; a second run changes nothing."""
    path = work_folder(spark, "customers_upsert_resumable")
    resume_upsert(spark, folder, path, stop_after=1)
    return resume_upsert(spark, folder, path).snapshot()


# ---------------------------------------------------------------------- patch
def newest_versions(snap: DataFrame) -> DataFrame:
    """Each customer id's newest stored version."""
    order = ("updated_date", "date", COMMIT, "name", "email", "gender", "created_date")
    return latest_per_key(snap, ["id"], order)


def patch_rows(newest: DataFrame, patches: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Patched copies of the newest versions, one per patch row of a known id.

    A patch value replaces the stored one only when both are set; ids unknown to
    the store are dropped; a version without patch rows is copied unchanged.
    """
    cols = ["name", "email", "gender", "created_date", "updated_date"]
    p = patches.select("id", *[F.col(c).alias(f"_p_{c}") for c in cols])
    joined = newest.join(p, "id", "left")
    out = joined.select("id", *[patch_value(c, f"_p_{c}").alias(c) for c in cols])
    return out.withColumns({"date": day_bucket("updated_date"),
                            shop.STAMP: ts_literal(load_ts)})


def load_patch(table: KeyedTable, patches: DataFrame, load_ts: _dt.datetime) -> None:
    """Apply a sparse correction batch to the newest version of each stored id and
    upsert the copies as one commit at ``load_ts``."""
    instant = instant_of(load_ts)
    copies = patch_rows(newest_versions(table.snapshot()), patches, load_ts)
    rows = keyed.upsert_rows(copies.select(*shop.CUSTOMER_TABLE.fieldNames()), table.spec, instant)
    table.commit(rows, instant, "upsert")


def store_table(spark: SparkSession, folder: str, job: str) -> KeyedTable:
    """The stored customer table with all its commits, read where it lies; new commits
    go to a folder of their own."""
    return KeyedTable(spark, work_folder(spark, job), shop.STORE_SPEC, shop.CUSTOMER_TABLE,
                      base=shop.read(spark, folder, "customer_store"))


PATCH_TIME = _dt.datetime(2023, 1, 1)


def load_customers_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Patch the stored customer table and return its snapshot afterwards."""
    table = store_table(spark, folder, "customers_patch")
    load_patch(table, shop.read(spark, folder, "customer_patches"), PATCH_TIME)
    return table.snapshot()


# ----------------------------------------------------------------------- scd2
def load_dimension(spark: SparkSession, folder: str, path: str, entity: str,
                   restamp: bool = False) -> KeyedTable:
    """Apply every delivery of ``entity`` to its type 2 dimension, one commit each in
    arrival order. Customers start from the stored dimension, which is read where it
    lies; rejected rows go to quarantine beside the table.

    The changes of all deliveries are worked out together and written by one job. With
    ``restamp`` every delivery starts its keys' versions anew."""
    d = shop.deliveries(spark, folder, entity)
    if entity == "customers":
        name, schema, order, tracked = "customer_feed", shop.CUSTOMER_DIM, shop.CUSTOMER_ORDER, shop.CUSTOMER_TRACKED
        dim = shop.read(spark, folder, "customer_dim").select(*schema.fieldNames())
        table = KeyedTable(spark, path, DIMENSION_SPEC, schema, dimension_log(dim, d), folders=False)
    else:
        name, schema, order, tracked = "order_feed", shop.ORDER_DIM, shop.ORDER_ORDER, shop.ORDER_TRACKED
        dim, table = spark.createDataFrame([], schema), KeyedTable(spark, path, DIMENSION_SPEC, schema, folders=False)
    feed = shop.read(spark, folder, name)
    good, bad = _split_raw(feed, shop.reject_reason())
    _quarantine(bad.join(d.select("batch_id"), "batch_id", "left_semi"), path)
    loads = shop.stamped(shop.typed(good), d).withColumn(LOAD_TS, instant_time(COMMIT))
    loads = loads.select("id", *tracked, LOAD_TS).repartition("id")  # the one shuffle that all steps on a key share
    _, writes = replay(dim, latest_per_key(loads, ["id", LOAD_TS], order), "id", tracked, restamp=restamp)
    table.commit_many(writes.withColumn(COMMIT, commit_instant(LOAD_TS)), shop.delivery_order(d), "upsert")
    return table


def load_customers_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after every customer delivery, in arrival order."""
    return load_dimension(spark, folder, work_folder(spark, "customers_scd2"), "customers").snapshot().drop(COMMIT)


def load_customers_scd2_restamped(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension in which each active version starts at its latest delivery,
    changed or not, so that its start tells when the customer was last delivered."""
    path = work_folder(spark, "customers_scd2_restamped")
    return load_dimension(spark, folder, path, "customers", restamp=True).snapshot().drop(COMMIT)


def load_orders_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """A type 2 order dimension built from every order delivery, in arrival order."""
    return load_dimension(spark, folder, work_folder(spark, "orders_scd2"), "orders").snapshot().drop(COMMIT)


def order_dimension_current_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders by status in the type 2 dimension beside those of the upserted
    table, to see where the two ways of keeping orders differ."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(normalized_text("status").alias("status")).agg(F.count("*").alias(name))

    held = counted(load_orders_scd2(spark, folder).where("is_active"), "dimension_rows")
    table = counted(load_orders_upsert(spark, folder), "table_rows").withColumnRenamed("status", "_status")
    both = held.join(table, F.col("status").eqNullSafe(F.col("_status")), "full")
    return both.select(F.coalesce("status", "_status").alias("status"), F.coalesce("dimension_rows", F.lit(0)).alias("dimension_rows"),
                       F.coalesce("table_rows", F.lit(0)).alias("table_rows"))


def ingest_customer_file_to_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored customer table by the latest full extract, as an ingestion job
    whose sink is the keyed table, and read it back as a job's source."""
    full = shop.latest_full_extract(spark, folder)
    instant = full.select(COMMIT).first()
    table = store_table(spark, folder, "customers_ingested")

    def prepare(feed: DataFrame) -> DataFrame:
        good, bad = _split_raw(feed.join(full, "batch_id"), shop.reject_reason())
        _quarantine(bad, table.path)
        batch = shop.bucket(shop.typed(good), "created_date").select(*shop.CUSTOMER_TABLE.fieldNames())
        return keyed.precombine(batch, table.spec)

    if instant is not None:
        feed = FileSource("parquet", f"{folder}/customer_feed.parquet")
        IngestionJob(feed, prepare, KeyedSink(table, instant[COMMIT], "replace")).run(spark)
    return IngestionJob(KeyedSource(table)).run(spark)


MIDYEAR_EXTRACT = "20230701003000000"


def customer_dimension_as_of_delivery(spark: SparkSession, folder: str,
                                      instant: str = MIDYEAR_EXTRACT) -> DataFrame:
    """The customer dimension as it stood right after the delivery committed at
    ``instant`` (by default the mid-year full extract), read as of that commit
    from the dimension's commit log."""
    table = load_dimension(spark, folder, work_folder(spark, "customers_scd2_as_of"), "customers")
    return table.snapshot(as_of=instant).drop(COMMIT)


def withdraw_faulty_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after its latest full extract, found faulty, was withdrawn.

    Later deliveries keep what they wrote, and rows that the extract had replaced are back.
    """
    table = load_backlog(spark, folder, work_folder(spark, "customers_withdrawn"), "customers", "created_date")
    faulty = shop.latest_full_extract(spark, folder)
    table.withdraw([r["batch_id"] for r in faulty.select("batch_id").collect()])
    return table.snapshot()


def load_within_limit(spark: SparkSession, folder: str, table: KeyedTable, limit: float) -> list[tuple[int, Outcome]]:
    """Upsert every customer delivery but those with more than ``limit`` invalid rows (a share).

    Returns what happened to each delivery. Rejected rows of loaded deliveries go to
    quarantine; nothing of a withheld one is ever visible.
    """
    d = shop.deliveries(spark, folder, "customers")
    order = shop.delivery_order(d)

    def prepare(rows: DataFrame) -> DataFrame:
        return shop.bucket(shop.stamped(shop.typed(rows), d), "created_date").select(COMMIT, *table.schema.fieldNames())

    source = FileSource("parquet", f"{folder}/customer_feed.parquet")
    found = MeasuredJob(source, KeyedSink(table, order), shop.reject_reason().isNotNull(), prepare, limit).run_each(spark, "batch_id")
    outcomes = [(batch_id, found.get(batch_id, Outcome(0, 0, True))) for _, batch_id in order]
    loaded = spark.createDataFrame(pa.table({"batch_id": pa.array([b for b, o in outcomes if o.loaded], pa.int64())}))
    rejected = shop.read(spark, folder, "customer_feed").withColumn("reason", shop.reject_reason()).where("reason is not null")
    _quarantine(rejected.join(F.broadcast(loaded), "batch_id", "left_semi"), table.path)
    return outcomes


def load_customers_with_reject_limit(spark: SparkSession, folder: str, limit: float = 0.005) -> DataFrame:
    """What became of each customer delivery under a limit of invalid rows, and the table's size after its turn."""
    table = KeyedTable(spark, work_folder(spark, "customers_within_limit"), CUSTOMER_UPSERT, shop.CUSTOMER_TABLE, folders=False)
    outcomes = [{"batch_id": b, "rows": o.rows, "rejected": o.rejected, "loaded": o.loaded} for b, o in load_within_limit(spark, folder, table, limit)]
    kinds = pa.schema([("batch_id", pa.int64()), ("rows", pa.int64()), ("rejected", pa.int64()), ("loaded", pa.bool_())])
    # Upserts only ever add identities, so each counts from the commit that first wrote it.
    born = table.log().groupBy("id", "date").agg(F.min(COMMIT).alias(COMMIT)).groupBy(COMMIT).agg(F.count(F.lit(1)).alias("new"))
    report = (shop.deliveries(spark, folder, "customers").join(spark.createDataFrame(pa.Table.from_pylist(outcomes, kinds)), "batch_id")
              .join(born, COMMIT, "left"))
    so_far = F.coalesce(F.sum("new").over(Window.orderBy(COMMIT)), F.lit(0))  # one row a delivery
    return report.select("batch_id", "rows", "rejected", "loaded", so_far.alias("table_rows"))
