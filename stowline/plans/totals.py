"""Totals of a keyed table, kept up to date by what each of its commits adds and takes away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.operators.keyed import COMMIT, DELETE, OP, UPSERT, KeySpec
from stowline.plans import shop
from stowline.plans.keyed_table import KeyedTable
from stowline.session import work_folder


def row_changes(log: DataFrame, spec: KeySpec, after: str = "") -> DataFrame:
    """The rows that each commit later than ``after`` added to the table or took away.

    ``log`` holds inserts, upserts and deletes. Returns the table's columns with ``change``
    (1 or -1) and the commit that made it. Only identities that those commits touch are read.
    """
    rows = spec.with_identity(log).withColumn("_at", F.col(COMMIT).cast("long"))
    if after:
        touched = rows.where(F.col(COMMIT) > after).select(*(F.col(c).alias(f"_t{c}") for c in spec.identity)).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_t{c}")) for c in spec.identity]
        rows = rows.join(touched, same, "left_semi")
    # A row stays until the next upsert or delete of its identity in a later commit.
    later = Window.partitionBy(*spec.identity).orderBy("_at").rangeBetween(1, Window.unboundedFollowing)
    ended = rows.withColumn("_end", F.min(F.when(F.col(OP).isin(UPSERT, DELETE), F.col(COMMIT))).over(later)).where(F.col(OP) != DELETE)
    columns = [c for c in log.columns if c not in (COMMIT, OP)]
    came = ended.select(COMMIT, *columns, F.lit(1).alias("change"))
    went = ended.where("_end is not null").select(F.col("_end").alias(COMMIT), *columns, F.lit(-1).alias("change"))
    return came.union(went).where(F.col(COMMIT) > after)


def totals_table(spark: SparkSession, path: str, by: str) -> KeyedTable:
    """The table of totals at ``path``: rows for each value of ``by``, and what its last change added and removed."""
    counts = [T.StructField(c, T.LongType()) for c in ("added", "removed", "rows")]
    return KeyedTable(spark, path, KeySpec(by), T.StructType([T.StructField(by, T.StringType()), *counts]), folders=False)


def update_totals(log: DataFrame, spec: KeySpec, totals: KeyedTable, by: str) -> None:
    """Bring ``totals`` up to the last commit of ``log``, with one commit for each that it lacks."""
    done = max(totals.timeline(), default="")
    changes = row_changes(log, spec, done).groupBy(COMMIT, by).agg(
        F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("removed"))
    held = totals.snapshot().select(F.col(by).alias("_by"), F.col("rows").alias("_held"))
    so_far = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy(by).orderBy(COMMIT))  # a row a commit
    rows = changes.join(held, F.col(by).eqNullSafe(F.col("_by")), "left").withColumn("rows", F.coalesce("_held", F.lit(0)) + so_far)
    commits = [r[0] for r in log.where(F.col(COMMIT) > done).select(COMMIT).distinct().orderBy(COMMIT).collect()]
    if commits:
        totals.commit_many(rows.withColumn(OP, F.lit(UPSERT)), [(c, None) for c in commits], "upsert")


def maintain_gender_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How each commit of the stored customer table changed the number of customers by gender."""
    totals = totals_table(spark, work_folder(spark, "gender_totals"), "gender")
    update_totals(shop.read(spark, folder, "customer_store"), shop.STORE_SPEC, totals, "gender")
    return totals.log().drop(OP)
