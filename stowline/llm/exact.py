"""Exact duplicates, found by a stream that remembers every text it has met.

Each row leaves a digest of its text, its doc_id and its place: the file and row that
hold the text. A streaming query keeps, for every digest, the first such row and the
number of rows. That state lies on disk (RocksDB, with its changes in the checkpoint
folder), is keyed by digest and never expires, so a corpus can be delivered in parts
over any time: give the same ``memory`` folder and later texts are compared with all
earlier ones. A row that was kept stays kept. A delivery given again, whether the first
attempt failed or not, adds nothing, because its rows are known by their places.

Texts are equal when they are identical once every run of ASCII white space is one
space; NULL counts as empty. Where digests agree, the full texts are compared too,
those of earlier deliveries included.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.stored import keep_rows, stored
from stowline.session import work_folder

STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # many small stores would each reserve megabytes
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class DigestCollisionError(RuntimeError):
    """Two different texts share a SHA-256 digest."""


def normalised() -> Column:
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _remember(spark: SparkSession, memory: str, rows: str) -> DataFrame:
    """Feeds ``rows`` not yet seen to the stream; returns ``digest``, ``first`` and ``group_size`` of all digests so far."""
    own = spark.newSession()  # its settings concern this stream alone
    partitions = "spark.sql.shuffle.partitions"
    for name, value in (STATE | {partitions: spark.conf.get(partitions)}).items():
        own.conf.set(name, value)
    place = F.struct("delivery", F.col("doc_id").isNull().alias("last"), "doc_id", "file", "position")
    seen = (own.readStream.schema(own.read.parquet(rows).schema).parquet(rows)
            .groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("group_size")))

    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{memory}/groups")

    query = (seen.writeStream.outputMode("update").option("checkpointLocation", f"{memory}/state")
             .trigger(availableNow=True).foreachBatch(publish).start())
    query.awaitTermination()
    # A digest is published whenever its group changes: rows only join, so the last has the least row and the most
    # rows. A batch published twice, after a failure, changes nothing.
    return spark.read.parquet(f"{memory}/groups").groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))


def _compare(docs: DataFrame, groups: DataFrame) -> None:
    """Compares the full texts of rows that share a digest; each task first reduces its own to two."""
    hits = groups.where("group_size > 1").select(F.xxhash64("digest").alias("_hit"))
    texts = docs.select(normalised().alias("_text")).withColumn("_digest", F.sha2("_text", 256))
    met = texts.join(hits, F.xxhash64("_digest") == F.col("_hit"), "left_semi")
    differ = met.groupBy("_digest").agg(F.min("_text").alias("a"), F.max("_text").alias("b")).where("a != b")
    if found := differ.select("_digest").first():
        raise DigestCollisionError(f"different texts share the digest {found[0]}")


def _earlier_texts(rows: DataFrame, groups: DataFrame) -> DataFrame | None:
    """The texts kept in other files than those of ``rows`` that ``rows`` repeat, read again from their places."""
    met = groups.join(rows.select("digest").distinct(), "digest", "left_semi").select("first.file", "first.position")
    places = stored(met.join(rows.select("file").distinct(), "file", "left_anti"), "exact-places")
    files = [r["file"] for r in places.select("file").distinct().collect()]  # names of files, not rows
    if not files:
        return None
    texts = rows.sparkSession.read.parquet(*files).select("text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"))
    return texts.join(places, ["file", "position"], "left_semi").select("text")


def exact_duplicates(docs: DataFrame, memory: str | None = None) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row of ``docs``.

    Of equal texts the row with the smallest doc_id is kept, rows without one last;
    among rows that repeat it, exactly one. ``memory`` is a folder on shared storage
    that earlier calls have filled; a text kept by one of them stays the one that is kept,
    whatever its doc_id. ``docs`` must then be read straight from Parquet files that stay
    where they are. Without ``memory`` the rows are compared with each other.
    """
    spark = docs.sparkSession
    place = {"file": F.lit(""), "position": F.monotonically_increasing_id()}
    if memory:
        place = {"file": F.col("_metadata.file_path"), "position": F.col("_metadata.row_index")}
    own = work_folder(spark, "exact-duplicates")
    marked = docs.select("doc_id", F.sha2(normalised(), 256).alias("digest"), *(c.alias(n) for n, c in place.items()), F.lit(0).alias("delivery"))
    marked.write.parquet(f"{own}/rows")
    rows = spark.read.schema(marked.schema).parquet(f"{own}/rows")
    if memory:
        try:
            known = spark.read.schema(marked.schema).parquet(f"{memory}/rows")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            known = rows.limit(0)
        number = known.agg(F.coalesce(F.max("delivery") + 1, F.lit(0))).first()[0]
        new = rows.join(known.select("file", "position"), ["file", "position"], "left_anti")
        new.select(*rows.drop("delivery").columns, F.lit(number).alias("delivery")).write.mode("append").parquet(f"{memory}/rows")
    groups = _remember(spark, memory or own, f"{memory or own}/rows")
    groups.write.parquet(f"{own}/known")
    groups = spark.read.parquet(f"{own}/known")
    earlier = _earlier_texts(rows, groups) if memory else None
    _compare(docs if earlier is None else docs.select("text").union(earlier), groups)
    first = F.col("first")
    kept = (first["file"] == F.col("file")) & (first["position"] == F.col("position"))
    return rows.join(groups, "digest").select("doc_id", "digest", first["doc_id"].alias("keep_id"), "group_size", kept.alias("kept"))


def drop_exact_duplicates(docs: DataFrame, memory: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with their columns as they are."""
    kept = exact_duplicates(docs, memory).where("kept").select("doc_id", F.col("digest").alias("content"))
    return keep_rows(docs, kept, F.sha2(normalised(), 256))
