"""Exports and format hand-offs: save modes, line-delimited JSON, CSV with a
header and partitioned columnar exports, each written and read back."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.plans import shop
from stowline.plans.ingestion import IngestionJob
from stowline.plans.store import read_customer_snapshot
from stowline.session import work_folder
from stowline.sources.files import SAVE_MODES, FileSink, FileSource

log = logging.getLogger(__name__)

# CSV options that keep text exact: RFC quoting with doubled quotes, no trimming,
# quoted line breaks, and microsecond timestamps.
CSV_EXACT = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def save_mode_outcomes(spark: SparkSession, first: DataFrame, second: DataFrame, root: str,
                       file_format: str = "parquet") -> tuple[DataFrame, dict[str, str]]:
    """Write ``first`` and then ``second`` into a fresh folder per save mode.

    Returns the folders' final rows tagged with their mode, and the failures of
    second writes by mode (``errorifexists`` fails on an existing folder).
    """
    failures: dict[str, str] = {}
    frames = []
    for mode in SAVE_MODES:
        path = f"{root}/{mode}"
        FileSink(file_format, path, "errorifexists").write(first)
        try:
            FileSink(file_format, path, mode).write(second)
        except AnalysisException as exc:
            if mode != "errorifexists":
                raise
            failures[mode] = str(exc).splitlines()[0]
            log.warning("second write with mode %s failed: %s", mode, failures[mode])
        back = FileSource(file_format, path, schema=first.schema).read(spark)
        frames.append(back.select(F.lit(mode).alias("mode"), *first.columns))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, failures


def save_modes(spark: SparkSession, folder: str) -> DataFrame:
    """What append, overwrite, ignore and errorifexists leave in a folder with data."""
    d = shop.read(spark, folder, "deliveries")
    out, _ = save_mode_outcomes(spark, d.where(F.col("entity") == "customers"),
                                d.where(F.col("entity") == "orders"), work_folder(spark, "save_modes"))
    return out


def convert_feed_format(spark: SparkSession, folder: str) -> DataFrame:
    """The order feed written as JSON lines and read back with its own schema."""
    feed = shop.read(spark, folder, "order_feed")
    path = f"{work_folder(spark, 'order_feed_json')}/json"
    FileSink("json", path, "overwrite").write(feed)
    return FileSource("json", path, schema=feed.schema).read(spark)


def export_snapshot_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The current customer snapshot as CSV with a header, read back losslessly."""
    snap = read_customer_snapshot(spark, folder)
    path = f"{work_folder(spark, 'snapshot_csv')}/csv"
    FileSink("csv", path, "errorifexists", CSV_EXACT).write(snap)
    return FileSource("csv", path, CSV_EXACT, schema=snap.schema).read(spark)


def export_snapshot_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The current customer snapshot as Parquet, one folder per day.

    The folders are named after a copy of the day. The files keep the day itself, so
    empty text and values like '20220111' come back as they were."""
    snap = read_customer_snapshot(spark, folder)
    path = f"{work_folder(spark, 'snapshot_by_day')}/parquet"
    FileSink("parquet", path, "overwrite", partition_by=["day"]).write(snap.withColumn("day", F.col("date")))
    back = FileSource("parquet", path, schema=snap.schema).read(spark)
    return back.select(*snap.columns)


class FeedSource:
    """A user source: the customer feed of a folder of tables."""

    def __init__(self, folder: str):
        self.folder = folder

    def read(self, spark: SparkSession) -> DataFrame:
        return shop.read(spark, self.folder, "customer_feed")


def tidy_contacts(df: DataFrame) -> DataFrame:
    """A user transformation: trimmed, lower-case emails and trimmed names."""
    return df.withColumns({"email": F.lower(F.trim("email")), "name": F.trim("name")})


def custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """A job whose source, transformation and sink are user code in the frame."""
    path = f"{work_folder(spark, 'custom_transform')}/out"
    IngestionJob(FeedSource(folder), tidy_contacts, FileSink("parquet", path, "overwrite")).run(spark)
    return spark.read.parquet(path)
