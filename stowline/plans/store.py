"""Jobs over the stored keyed customer table: snapshots, as-of reads, commit
listings, keyed writes, compaction, restores and audits.

The stored table is a commit log (``customer_store``): rows with their commit
instant and operation. Reads apply the snapshot rule of
``stowline.operators.keyed``; writes leave the stored files as they are and add one
commit beside them (``loads.store_table``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions.columns import day_bucket, ts_literal
from stowline.operators import keyed
from stowline.operators.dedup import distinct_count
from stowline.operators.keyed import COMMIT, DELETE, INSERT, OP, UPSERT
from stowline.plans import shop
from stowline.plans.keyed_table import KeyedTable, refuse_self_write
from stowline.plans.loads import store_table
from stowline.session import work_folder

SPEC = shop.STORE_SPEC
PAST_INSTANT = "20220901000000000"
WRITE_INSTANT = "20230101000000000"
WRITE_TIME = _dt.datetime(2023, 1, 1)


def store_log(spark: SparkSession, folder: str) -> DataFrame:
    return shop.read(spark, folder, "customer_store")


def read_customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of the stored customer table."""
    return keyed.snapshot(store_log(spark, folder), SPEC)


def read_customer_as_of(spark: SparkSession, folder: str, instant: str = PAST_INSTANT) -> DataFrame:
    """The stored table right after the last commit at or before ``instant``."""
    return keyed.as_of(store_log(spark, folder), SPEC, instant)


def read_customer_partitions(spark: SparkSession, folder: str, first: str = "20221101",
                             last: str = "20221130") -> DataFrame:
    """The current rows of a range of day partitions. The range is applied to the
    log before the snapshot rule: identities include the day, so rows of other
    partitions never supersede these, and the filter reaches the scan."""
    log = store_log(spark, folder).where(F.col("date").between(first, last))
    return keyed.snapshot(log, SPEC)


def changes_since_instant(spark: SparkSession, folder: str, instant: str = PAST_INSTANT) -> DataFrame:
    """Current rows written after ``instant``, for incremental consumers.

    Only later commits are read: rows of earlier ones neither count nor supersede these.
    """
    return keyed.snapshot(store_log(spark, folder).where(F.col(COMMIT) > F.lit(instant)), SPEC)


def list_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that still contribute rows to the current snapshot, numbered in time order."""
    commits = keyed.visible_commits(read_customer_snapshot(spark, folder))
    return keyed.number_in_order(commits, COMMIT).select(F.col("seq").cast("int"), COMMIT)


def list_all_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Every commit with its row count and whether it still contributes rows."""
    log = store_log(spark, folder)
    written = log.groupBy(COMMIT).agg(F.count(F.lit(1)).alias("rows"))
    seen = keyed.visible_commits(keyed.snapshot(log, SPEC)).withColumn("visible", F.lit(True))
    out = written.join(seen, COMMIT, "left").withColumn("visible", F.coalesce("visible", F.lit(False)))
    return keyed.number_in_order(out, COMMIT).select(F.col("seq").cast("int"), COMMIT, "visible", "rows")


def commit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each commit wrote, by operation, and how many are still visible."""
    log = store_log(spark, folder)
    def n(op: str) -> F.Column:
        return F.count(F.when(F.col(OP) == op, 1))
    written = log.groupBy(COMMIT).agg(n(INSERT).alias("inserted"), n(UPSERT).alias("upserted"),
                                      n(DELETE).alias("deleted"))
    ids = distinct_count(log, [COMMIT], "id", "ids")
    visible = keyed.snapshot(log, SPEC).groupBy(COMMIT).agg(F.count(F.lit(1)).alias("visible"))
    return (written.join(visible, COMMIT, "left").join(ids, COMMIT, "left")
            .select(COMMIT, "inserted", "upserted", "deleted",
                    F.coalesce("visible", F.lit(0)).cast("long").alias("visible"),
                    F.coalesce("ids", F.lit(0)).cast("long").alias("ids")))


def rows_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows per load stamp."""
    return (read_customer_snapshot(spark, folder).groupBy(shop.STAMP)
            .agg(F.count(F.lit(1)).alias("rows")))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of current rows; one row, 0 for an empty table."""
    return read_customer_snapshot(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


def distinct_load_stamps(spark: SparkSession, folder: str, instant: str = PAST_INSTANT) -> DataFrame:
    """Load stamps present in the table as of ``instant``."""
    return read_customer_as_of(spark, folder, instant).select(shop.STAMP).distinct()


def rows_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows and distinct ids per day partition, to size partitions and spot skew."""
    snap = read_customer_snapshot(spark, folder)
    rows = snap.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    ids = distinct_count(snap, ["date"], "id", "ids")
    # NULL date is a partition of its own: join on it NULL-safely.
    joined = rows.join(ids, rows["date"].eqNullSafe(ids["date"]), "left")
    return joined.select(rows["date"], "rows", F.coalesce("ids", F.lit(0)).cast("long").alias("ids"))


def duplicate_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Identities holding more than one current row, as bulk inserts leave them."""
    snap = read_customer_snapshot(spark, folder)
    copies = snap.groupBy(*snap.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = copies.groupBy("id", "date").agg(F.sum("_n").alias("rows"),
                                           F.count(F.lit(1)).alias("distinct_rows"))
    return per.where(F.col("rows") > 1)


PREVIEW_ORDER = ["id", "date", COMMIT, "name", "email", "gender", "created_date",
                 "updated_date", shop.STAMP]


def preview_snapshot(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` current rows in key order, with their position."""
    snap = read_customer_snapshot(spark, folder)
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = snap.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *shop.STORE_COLUMNS)


def snapshot_diff(spark: SparkSession, folder: str, instant: str = PAST_INSTANT) -> DataFrame:
    """Rows gained and lost between ``instant`` and now, as multisets."""
    log = store_log(spark, folder)
    before = keyed.as_of(log, SPEC, instant).withColumn("_side", F.lit(-1))
    now = keyed.snapshot(log, SPEC).withColumn("_side", F.lit(1))
    cols = shop.STORE_COLUMNS
    counts = (before.unionByName(now).groupBy(*cols)
              .agg(F.sum(F.when(F.col("_side") > 0, 1).otherwise(0)).alias("_b"),
                   F.sum(F.when(F.col("_side") < 0, 1).otherwise(0)).alias("_a")))
    diff = counts.where(F.col("_a") != F.col("_b")).withColumns({
        "change": F.when(F.col("_b") > F.col("_a"), F.lit("added")).otherwise(F.lit("removed")),
        "_copies": F.abs(F.col("_b") - F.col("_a"))})
    return (diff.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
                .select("change", *cols))


def snapshot_count_per_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids of the table as of each of its commits.

    A row becomes visible at its commit and stops at its identity's next upsert or
    delete commit. The changes are summed per identity and commit (combined in each
    task), the identities' visibility is followed commit by commit, and a running
    sum over the commits gives the counts: one pass, not one snapshot per commit.
    """
    log = SPEC.with_identity(store_log(spark, folder))
    ident = list(SPEC.identity)
    events = log.groupBy(*ident, COMMIT).agg(
        F.count(F.when(F.col(OP) != DELETE, 1)).alias("_n"),
        F.max(F.col(OP).isin(UPSERT, DELETE)).alias("_cut"))
    later = Window.partitionBy(*ident).orderBy(F.desc(COMMIT)).rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("_ends", F.min(F.when(F.col("_cut"), F.col(COMMIT))).over(later))
    starts = events.select("id", F.col(COMMIT), F.col("_n").alias("_d"))
    ends = events.where(F.col("_ends").isNotNull()).select(
        "id", F.col("_ends").alias(COMMIT), (-F.col("_n")).alias("_d"))
    per_id = starts.unionByName(ends).groupBy("id", COMMIT).agg(F.sum("_d").alias("_d"))
    running = Window.partitionBy("id").orderBy(COMMIT).rowsBetween(Window.unboundedPreceding, 0)
    per_id = per_id.withColumn("_live", F.sum("_d").over(running))
    prev = F.lag("_live", 1, 0).over(Window.partitionBy("id").orderBy(COMMIT))
    per_id = per_id.withColumn("_idd", (F.col("_live") > 0).cast("int") - (prev > 0).cast("int"))
    deltas = per_id.groupBy(COMMIT).agg(F.sum("_d").alias("_rows"), F.sum("_idd").alias("_ids"))
    commits = log.select(COMMIT).distinct()
    timeline = commits.join(deltas, COMMIT, "left").fillna(0, ["_rows", "_ids"])
    total = Window.orderBy(COMMIT).rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(COMMIT, F.sum("_rows").over(total).cast("long").alias("rows"),
                           F.sum("_ids").over(total).cast("long").alias("distinct_ids"))


# ------------------------------------------------------------------ writes
def _patch_batch(spark: SparkSession, folder: str) -> DataFrame:
    """customer_patches as a batch of the stored table, stamped at the write time."""
    p = shop.read(spark, folder, "customer_patches")
    return p.withColumns({"date": day_bucket("updated_date"), shop.STAMP: ts_literal(WRITE_TIME)})


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a batch into the stored table; rows without an ordering value are
    rejected and kept aside. Returns the snapshot afterwards."""
    table = store_table(spark, folder, "store_upsert")
    ok, rejected = keyed.split_on_null(_patch_batch(spark, folder), ["id", "updated_date"])
    rejected.write.parquet(f"{table.path}/_rejected")
    table.upsert(ok.select(*shop.CUSTOMER_TABLE.fieldNames()), WRITE_INSTANT)
    return table.snapshot()


def keyed_bulk_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Append a batch to the stored table without deduplication or key lookup."""
    table = store_table(spark, folder, "store_bulk_insert")
    table.bulk_insert(_patch_batch(spark, folder).select(*shop.CUSTOMER_TABLE.fieldNames()),
                      WRITE_INSTANT)
    return table.snapshot()


def keyed_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every identity named by the batch."""
    table = store_table(spark, folder, "store_delete")
    table.delete(_patch_batch(spark, folder), WRITE_INSTANT)
    return table.snapshot()


def overwrite_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Replace only the day partitions that the batch touches."""
    table = store_table(spark, folder, "store_overwrite_partitions")
    table.overwrite_partitions(_patch_batch(spark, folder).select(*shop.CUSTOMER_TABLE.fieldNames()),
                               WRITE_INSTANT)
    return table.snapshot()


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace all current rows with the batch; earlier commits stay readable."""
    table = store_table(spark, folder, "store_overwrite_table")
    table.overwrite_table(_patch_batch(spark, folder).select(*shop.CUSTOMER_TABLE.fieldNames()),
                          WRITE_INSTANT)
    return table.snapshot()


def delete_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the day partitions named by the batch's update days."""
    table = store_table(spark, folder, "store_delete_partitions")
    table.delete_partitions(_patch_batch(spark, folder).select("date"), WRITE_INSTANT)
    return table.snapshot()


def restore_to_instant(spark: SparkSession, folder: str, instant: str = PAST_INSTANT) -> DataFrame:
    """Roll the table back to ``instant``; later commits are undone."""
    table = store_table(spark, folder, "store_restore")
    table.restore(instant)
    return table.snapshot()


def compact_customer_store(spark: SparkSession, folder: str,
                           instant: str = WRITE_INSTANT) -> DataFrame:
    """Write the current snapshot as a new table with one bulk-insert commit.

    The source is only read; a target that the snapshot reads is refused.
    """
    snap = read_customer_snapshot(spark, folder)
    target = KeyedTable(spark, work_folder(spark, "store_compacted"), SPEC, shop.CUSTOMER_TABLE)
    refuse_self_write(f"{folder}/customer_store.parquet", target.path)
    target.commit(keyed.bulk_insert_rows(snap, instant), instant, "bulk_insert")
    return target.snapshot()
