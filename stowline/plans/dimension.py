"""Reads and checks of a type 2 dimension: current view, as-of view, integrity
report and the active versions a full extract no longer matches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions.columns import OPEN_END, ts_literal
from stowline.operators.scd2 import changed_rows as _changed_rows
from stowline.plans import shop

AS_OF_TIME = _dt.datetime(2022, 12, 1)


def current_versions(dim: DataFrame) -> DataFrame:
    """Active versions; the validity interval plays no part."""
    return dim.where(F.col("is_active")).drop("is_active")


def versions_as_of(dim: DataFrame, at: _dt.datetime) -> DataFrame:
    """Versions valid at ``at``: start at or before it and end after it."""
    t = ts_literal(at)
    return dim.where((F.col("effective_start_date") <= t) & (F.col("effective_end_date") > t))


def integrity_problems(dim: DataFrame, key: str = "id") -> DataFrame:
    """(key, problem, versions) for every key whose history breaks the type 2 rules.

    Problems: no_active, many_active, bad_interval (end not after start),
    open_mismatch (active but not open-ended, or inactive but open-ended),
    overlap and gap between consecutive versions by start. Each key's window
    holds only its own versions.
    """
    open_end = ts_literal(OPEN_END)
    w = Window.partitionBy(key).orderBy("effective_start_date")
    v = dim.select(key, "is_active", "effective_start_date", "effective_end_date",
                   F.lead("effective_start_date").over(w).alias("_next"))
    per = v.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_active"), 1)).alias("_active"),
        F.max(F.col("effective_end_date") <= F.col("effective_start_date")).alias("bad_interval"),
        F.max(F.col("is_active") != (F.col("effective_end_date") == open_end)).alias("open_mismatch"),
        F.max(F.col("effective_end_date") > F.col("_next")).alias("overlap"),
        F.max(F.col("effective_end_date") < F.col("_next")).alias("gap"))
    checks = {
        "no_active": F.col("_active") == 0, "many_active": F.col("_active") > 1,
        "bad_interval": F.col("bad_interval"), "open_mismatch": F.col("open_mismatch"),
        "overlap": F.col("overlap"), "gap": F.col("gap"),
    }
    flagged = per.select(key, "versions", F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]).alias("_p"))
    return (flagged.select(key, F.explode("_p").alias("problem"), "versions")
                   .where(F.col("problem").isNotNull()))


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current view of the customer dimension."""
    return current_versions(shop.read(spark, folder, "customer_dim"))


def scd2_as_of(spark: SparkSession, folder: str, at: _dt.datetime = AS_OF_TIME) -> DataFrame:
    """Customer dimension versions valid at ``at``."""
    return versions_as_of(shop.read(spark, folder, "customer_dim"), at)


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the customer dimension whose version history breaks the rules."""
    return integrity_problems(shop.read(spark, folder, "customer_dim"))


BUSINESS = ["id", "name", "email", "gender", "created_date", "updated_date"]


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Active dimension versions that the latest full customer extract no longer matches."""
    stored = shop.read(spark, folder, "customer_dim").where(F.col("is_active"))
    extract = shop.extract_rows(spark, folder).select(*BUSINESS)
    return _changed_rows(stored, extract, BUSINESS, carry=["effective_start_date"])
