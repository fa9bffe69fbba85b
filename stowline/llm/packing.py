"""Documents cut into token sequences of fixed capacity, as few as possible.

Which piece goes with which depends on lengths alone, and there are no more
lengths than ``capacity``. So Spark counts the pieces of each length, the packing
is worked out on those counts, and every piece looks up its place by its length
and its number among the pieces of that length. The counts take the same room for
a thousand documents as for a trillion.

The packing first applies Martello and Toth's reduction: a set of up to three
pieces is fixed for good where no other choice for its largest piece can be
better. What is left goes by best fit, largest pieces first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from stowline.llm.stored import stored
from stowline.llm.tokens import encoded_batches

#: Pieces of one sequence as (length, copies) pairs, and how many sequences are alike.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's ids, ``end_id`` last, in pieces of ``capacity`` ids (the last may be shorter).

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in the
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit). A NULL or
    empty text is one piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, starts in encoded_batches(batches, tokenizer_json, end_id):
            sizes = np.diff(starts)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, sizes[row] - piece * capacity)
            offsets = np.zeros(len(row) + 1, np.int32)
            np.cumsum(4 * length, out=offsets[1:])
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch([rows["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()),
                                   pa.array(piece * capacity), pa.array(length), data],
                                  ["doc_id", "piece", "start", "length", "ids"])

    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _dominating(size: int, left: np.ndarray, capacity: int) -> tuple[int, ...] | None:
    """Pieces to put with one of ``size`` such that no other choice can be better, if at most two more can join it."""
    left[size] -= 1
    there = np.flatnonzero(left)
    small = np.repeat(there[:3], np.minimum(left[there[:3]], 3))[:3]
    room = capacity - size
    try:
        if not len(small) or small[0] > room:
            return (size,)
        best = int(there[np.searchsorted(there, room, "right") - 1])
        if best == room or small[:2].sum() > room or len(small) == 1:
            return size, best
        if len(small) == 3 and small.sum() <= room:
            return None
        # At most two more fit: take the fullest pair a >= b, unless one piece does as well.
        rest = room - there
        at = np.searchsorted(there, rest, "right") - 1
        same = (at >= 0) & (there[at] == there) & (left[there] < 2)
        at = np.where(same, at - 1, at)
        sums = np.where((rest > 0) & (at >= 0), there + there[at], 0)
        if best >= sums.max():
            return size, best
        pick = int(sums.argmax())
        a, b = sorted((int(there[pick]), int(there[at[pick]])), reverse=True)
        larger = there[there > b]
        two = np.repeat(larger[:2], np.minimum(left[larger[:2]], 2))[:2]
        return (size, a, b) if a == best and (len(two) < 2 or two.sum() > room) else None
    finally:
        left[size] += 1


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for ``counts`` pieces of each length, alike ones together."""
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    planned: list[Pattern] = []
    for size in range(capacity, 0, -1):
        while left[size] and (chosen := _dominating(size, left, capacity)):
            need = Counter(chosen)
            times = min(int(left[s]) // n for s, n in need.items())
            planned.append((tuple(need.items()), times))
            for s, n in need.items():
                left[s] -= n * times
    # Best fit over groups of like sequences, by the room they have left.
    room: dict[int, list[Pattern]] = {}
    for size in range(capacity, 0, -1):
        while n := int(left[size]):
            free = min((r for r in room if r >= size), default=capacity)
            inside, alike = room[free].pop() if free in room else ((), n)
            if free in room and not room[free]:
                del room[free]
            copies = min(free // size, n)
            times = min(alike, n // copies)
            room.setdefault(free - copies * size, []).append(((*inside, (size, copies)), times))
            if inside and alike > times:
                room.setdefault(free, []).append((inside, alike - times))
            left[size] -= copies * times
    return planned + [pattern for group in room.values() for pattern in group]


def _layout(planned: list[Pattern]) -> pa.Table:
    """Where the pieces of each length go, by their number among the pieces of that length."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in planned:
        offset = 0
        for size, copies in pattern:
            rows.append((size, taken[size], taken[size] + copies * times, copies, sequence, offset))
            taken[size] += copies * times
            offset += size * copies
        sequence += times
    names = ("_size", "_from", "_to", "_copies", "_sequence", "_offset")
    return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 6, names)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in the sequences, without gaps from 0.

    Needs the column ``length`` (1 to ``capacity``) and keeps all others, which
    are shuffled once; columns already named like the new ones are replaced.
    """
    own = pieces.drop("sequence_id", "offset")
    rows = stored(own.select(F.struct("*").alias("row"), F.col("length").alias("size"), F.monotonically_increasing_id().alias("at")), "packing")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    counts = rows.groupBy("part", "size").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    # At most a few rows for each length, whatever the number of pieces.
    layout = F.broadcast(pieces.sparkSession.createDataFrame(_layout(plan_sequences(totals, capacity))))
    within = Window.partitionBy("part", "size").orderBy("at")
    numbered = rows.join(before, ["part", "size"]).withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
    placed = numbered.join(layout, (F.col("size") == F.col("_size")) & (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to")))
    nth = F.col("rank") - F.col("_from")
    return placed.select("row.*", (F.col("_sequence") + F.floor(nth / F.col("_copies"))).alias("sequence_id"),
                         (F.col("_offset") + nth % F.col("_copies") * F.col("size")).alias("offset"))
