"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stowline.session import work_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    What follows then rests on files that every executor can read, so a lost
    executor costs no recomputation and row positions stay as they were written.
    """
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_key() -> Column:
    """A row's text as a short key; NULL and empty texts share one."""
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def keep_rows(docs: DataFrame, chosen: DataFrame, content: Column) -> DataFrame:
    """One row of ``docs`` for each pair of ``doc_id`` and ``content`` in ``chosen``.

    ``content`` says how that key is made from a row. Rows that agree in both come
    out once. The columns are those of ``docs``.
    """
    keys = chosen.select(F.col("doc_id").alias("id"), F.col("content").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), content.alias("own_key"))
    found = rows.join(keys, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")), "left_semi")
    return found.dropDuplicates(["own_key", "own_id"]).select("row.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, longest: int) -> list[Row]:
    """``text`` and ``label`` of at most ``most`` labelled documents of at most ``longest`` characters.

    The labels' ids are chosen first, by a hash, so that no text but the chosen ones
    leaves the task that reads it. Rows without a label or text are left out; of rows
    that share an id, the one with the least text counts.
    """
    known = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    short = docs.select("doc_id", "text").where(F.length("text") <= longest)
    found = short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("row"))
    return found.orderBy(F.xxhash64("doc_id"), "doc_id").select("row.*").collect()


def slices(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """``texts`` a few at a time, each slice of about ``most`` bytes or of one longer text."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]) if a < b)
