"""Decides, before a load, whether a table can take the columns of a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.plans import shop

#: Types in the order in which each can hold all values of those before it.
WIDER = (("tinyint", "smallint", "int", "bigint"), ("char", "varchar", "text", "longtext"))
REFUSED = "refused"


class BatchRefusedError(ValueError):
    """A batch has columns that its target table cannot take."""


def compare_columns(batch: DataFrame, target: DataFrame) -> DataFrame:
    """What becomes of each column of a batch or its target: ``column``, both types and ``verdict``.

    Both frames have ``column`` and ``type``. A column is ``same``, ``widened`` (the batch
    holds a wider type, so the target must follow), ``added`` (new to the target), ``absent``
    (only the target has it) or ``refused``: another or a narrower type, or a name that
    differs from one of the target's in case alone. Names compare exactly, types without case.
    """
    new = batch.select(F.col("column").alias("_new"), F.col("type").alias("batch_type"))
    old = target.select(F.col("column").alias("_old"), F.col("type").alias("target_type"))
    twins = old.select(F.lower("_old").alias("_twin")).distinct()
    both = new.join(old, F.col("_new") == F.col("_old"), "full").join(twins, F.lower("_new") == F.col("_twin"), "left")

    def rank(types: Sequence[str], column: str) -> F.Column:
        return F.array_position(F.array(*map(F.lit, types)), F.lower(column))

    wider = F.lit(False)
    for types in WIDER:
        wider = wider | ((rank(types, "target_type") > 0) & (rank(types, "batch_type") > rank(types, "target_type")))
    verdict = (F.when(F.col("_new").isNull(), "absent")
               .when(F.col("_old").isNull(), F.when(F.col("_twin").isNull(), "added").otherwise(REFUSED))
               .when(F.lower("batch_type") == F.lower("target_type"), "same").when(wider, "widened").otherwise(REFUSED))
    return both.select(F.coalesce("_new", "_old").alias("column"), "batch_type", "target_type", verdict.alias("verdict"))


def refuse_unfit(changes: DataFrame) -> None:
    """Stop a load if ``compare_columns`` refused any of the batch's columns."""
    refused = sorted(r["column"] for r in changes.where(F.col("verdict") == REFUSED).select("column").collect())
    if refused:
        raise BatchRefusedError(f"the target cannot take the columns {', '.join(refused)}")


def columns_of(df: DataFrame) -> DataFrame:
    """The columns of a frame, as ``compare_columns`` takes them."""
    return df.sparkSession.createDataFrame(df.dtypes, "column string, type string")


def check_batch_schema(spark: SparkSession, folder: str, target: tuple[str, str] = ("shop", "customers"),
                       batches: Sequence[tuple[str, str]] = (("staging", "customers"), ("shop", "customer_dim"))) -> DataFrame:
    """Compare batch tables with their target by the database's column catalog."""
    catalog = shop.read(spark, folder, "catalog_columns")

    def listed(schema: str, table: str) -> DataFrame:
        own = catalog.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
        return own.select(F.col("column_name").alias("column"), F.col("data_type").alias("type")).distinct()

    found = [compare_columns(listed(*b), listed(*target)).select(F.lit(".".join(b)).alias("batch"), "*") for b in batches]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
