"""The whole pipeline on rows with nulls and repeats, and on no rows at all."""

import os
from collections import Counter

import corpus_pipeline
from stowline.session import work_folder


def test_pipeline_packs_what_every_stage_keeps(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and not Counter(map(tuple, kept.collect())) - Counter(map(tuple, docs.collect()))
        docs = kept
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert ids == {r.doc_id for r in pieces} and ids
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 4096
        ends[r.sequence_id] = r.offset + r.length


def test_pipeline_without_documents(spark, data_root):
    folder = work_folder(spark, "empty-tables")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
