"""Token ids in files that store each id in as few bits as the vocabulary needs.

Documents are sorted by id and encoded. Their ids are packed into blocks of whole
documents; eight ids fill as many bytes as an id has bits, so blocks are packed and
unpacked in numpy without a loop over ids. The blocks are rows of a Parquet table,
which every file system that Spark writes to can hold, with their documents' range
and number of ids beside them: a reader finds one document without unpacking others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from stowline.llm.tokens import encoded_batches

#: Ids in a block, about; a longer document has a block to itself.
BLOCK_IDS = 65_536


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bit first."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.ravel()[:len(ids)] = ids
    out = np.zeros((len(eights), bits), np.uint8)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = eights[:, i] << np.uint64(shift)
        for byte in range(first, -(-(i + 1) * bits // 8)):
            out[:, byte] |= (value >> np.uint64(8 * (byte - first))).astype(np.uint8)
    return out.tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack_ids`` made."""
    rows = np.frombuffer(packed, np.uint8).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for byte in range(first, -(-(i + 1) * bits // 8)):
            value |= rows[:, byte].astype(np.uint64) << np.uint64(8 * (byte - first))
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.ravel()[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Writes the ids of all ``docs`` to ``path`` in ascending doc_id order, ``end_id`` after each document.

    NULL ids come first and NULL texts have the end id alone; rows that share an
    id are all kept.
    """
    bits = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, part = 0, TaskContext.get().partitionId()
        for rows, ids, starts in encoded_batches(batches, tokenizer_json, end_id):
            block = (starts[1:] - 1) // BLOCK_IDS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            made = []
            for low, high in zip(cuts, cuts[1:]):
                own = ids[starts[low]:starts[high]]
                made.append((part, written, bits, len(own), np.diff(starts[low:high + 1]), pack_ids(own, bits)))
                written += len(own)
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()))]
            doc_ids = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows["doc_id"])
            firsts, lasts = (rows["doc_id"].take(pa.array(at)) for at in (cuts[:-1], [c - 1 for c in cuts[1:]]))
            yield pa.record_batch([firsts, lasts, doc_ids, *columns], names)

    kind = docs.schema["doc_id"].dataType
    schema = StructType([StructField("first_doc", kind), StructField("last_doc", kind), StructField("doc_ids", ArrayType(kind)),
                         StructField("part", IntegerType()), StructField("start", LongType()), StructField("bits", IntegerType()),
                         StructField("n_ids", LongType()), StructField("sizes", ArrayType(LongType())), StructField("packed", BinaryType())])
    names = schema.names
    # The text's hash lets rows that share an id be spread over tasks.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    With ``first`` and ``last``, only blocks that may hold such doc_ids are read.
    """
    blocks = spark.read.parquet(path)
    # One row for each file: where its ids start among all.
    sizes = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    totals = np.zeros(max(sizes, default=0) + 2, np.int64)
    for part, n in sizes.items():
        totals[part + 1] = n
    before_part = np.cumsum(totals)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                sizes = row["sizes"].values.to_numpy()
                ids = unpack_ids(row["packed"].as_py(), row["bits"].as_py(), row["n_ids"].as_py())
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                start = before_part[row["part"].as_py()] + row["start"].as_py() + ends - sizes
                yield pa.record_batch([row["doc_ids"].values, pa.array(start), pa.array(sizes), data], ["doc_id", "start", "n_tokens", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType
    schema = StructType([StructField("doc_id", kind), StructField("start", LongType()), StructField("n_tokens", LongType()), StructField("ids", BinaryType())])
    if first is not None:
        blocks = blocks.where(F.col("last_doc") >= first)
    if last is not None:
        blocks = blocks.where(F.col("first_doc").isNull() | (F.col("first_doc") <= last))
    found = blocks.select("doc_ids", "part", "start", "bits", "n_ids", "sizes", "packed").mapInArrow(documents, schema)
    if first is not None:
        found = found.where(F.col("doc_id") >= first)
    return found if last is None else found.where(F.col("doc_id") <= last)
