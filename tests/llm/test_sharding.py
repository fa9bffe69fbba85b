"""Shards: equal counts, gapless slots, and files that filters can skip."""

import zlib
from collections import Counter

import numpy as np
import pytest

from corpus import frame, odd_rows
from stowline.llm import queries
from stowline.llm.sharding import assign_shards, hilbert_index, write_shards


def test_curve_visits_every_cell_in_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_shards_hold_equal_counts_without_gaps(spark):
    rows = odd_rows()
    docs = frame(spark, rows)
    got = assign_shards(docs, 7, by=("doc_id", "text")).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(docs.limit(0), 7, by=("doc_id",)).count() == 0
    assert len(assign_shards(docs.limit(3), 7, by=("doc_id",)).collect()) == 3


def test_columns_keep_their_values(spark):
    rows = [(i, f"at{i}", -i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, _at string, curve long")
    assert sorted(tuple(r)[:3] for r in assign_shards(docs, 4, by=("doc_id",)).collect()) == rows


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_keeps_its_laws(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = queries.document_shards(spark, folder).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    counts = [len(slots.get(n, ())) for n in range(40)]
    assert max(counts) - min(counts) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_span_few_values(spark, scratch):
    rows = [(i, i % 32, i // 32 % 32) for i in range(4096)]
    write_shards(spark.createDataFrame(rows, "doc_id long, a int, b int").repartition(4), scratch, 16, by=("a", "b"))
    spans = spark.read.parquet(scratch).groupBy("shard").agg({"a": "count", "b": "count"}).count()
    assert spans == 16
    met = [spark.read.parquet(scratch).where(f"{c} = 5").select("shard").distinct().count() for c in "ab"]
    assert max(met) <= 6
