"""Shards that let a reader skip files by any of several columns.

Each column is quantised, a Hilbert curve through the grid of their cells puts rows
that are close in all columns next to each other, and the sorted rows are cut into
shards of equal count. A file then spans few values of every column, so the least
and greatest values that Parquet keeps rule it out for most filters.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.stored import stored

#: Cells along each column: 2 to this power.
CELL_BITS = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column a dimension, ``bits`` bits each).

    Skilling's method: undo the turns of the curve from the coarsest level down,
    then read the Gray-coded result bit by bit across the dimensions.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            turned = (axis >> level) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flip
    index = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> level) & 1
    return index


def _cell(docs: DataFrame, name: str) -> Column:
    """The column's cell number: Spark deals its distinct values into ranges, whose ends are the cuts."""
    cells = 1 << CELL_BITS
    values = docs.select(F.col(name).alias("v")).where("v is not null").distinct()
    ends = values.repartitionByRange(cells, "v").groupBy(F.spark_partition_id()).agg(F.max("v").alias("v")).select("v").collect()
    ends = sorted(r.v for r in ends)
    cuts = [ends[len(ends) * i // cells] for i in range(1, cells)] if len(ends) > cells else ends[:-1]
    return reduce(add, [F.coalesce((F.col(name) > F.lit(c)).cast("int"), F.lit(0)) for c in cuts], F.lit(0))


def _curve(cells: pa.Array) -> pa.Array:
    width = len(cells[0]) if len(cells) else 1
    return pa.array(hilbert_index(cells.flatten().to_numpy().reshape(-1, width), CELL_BITS))


def assign_shards(docs: DataFrame, shards: int, by: tuple[str, ...], ties: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (its place there, from 0 without gaps).

    Shards differ by one row at most. ``by`` names up to 15 columns to cluster by,
    NULLs first; ``ties`` order rows of one cell. Columns already named like the new
    ones are replaced; all others are kept and shuffled once.
    """
    docs = docs.drop("shard", "slot")
    curve = F.arrow_udf(_curve, "long")(F.array(*(_cell(docs, name) for name in by)))
    keys = [F.col(f"row.{name}") for name in dict.fromkeys((*ties, *by))]
    placed = docs.select(F.struct("*").alias("row"), curve.alias("curve"))
    ordered = placed.repartitionByRange("curve", *keys).sortWithinPartitions("curve", *keys)
    ordered = stored(ordered.select("row", F.monotonically_increasing_id().alias("at")), "sharding")
    part = F.shiftright("at", 33)
    counts = sorted((r.part, r.n) for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    before, total = [], 0
    for number, n in counts:  # one row a partition
        before.append((number, total))
        total += n
    starts = F.broadcast(docs.sparkSession.createDataFrame(before, "part long, before long"))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    ranked = ordered.join(starts, part == F.col("part")).withColumn("rank", rank)
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select("row.*", F.col("shard").cast("int"), (F.col("rank") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, by: tuple[str, ...], ties: tuple[str, ...] = ()) -> None:
    """Writes ``docs`` to ``path`` with one folder for each shard. Large shards have several files, each a run of slots."""
    placed = assign_shards(docs, shards, by, ties)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
