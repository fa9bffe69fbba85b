"""Shared passages against a plain search for every window in every text."""

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus import frame, odd_rows
from stowline.llm import overlap as module
from stowline.llm import queries
from stowline.llm.overlap import drop_overlapping, overlap


def plain_words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_overlap(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        own = plain_words(passage)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item or ""))
    return len(words), len(hit), sorted(found)


def plain_longest(text, items, size):
    """Length and start of the longest match with one item, the first of equals."""
    words, best = plain_words(text), (0, 0)
    for _, passage in items:
        own = plain_words(passage)
        for i in range(len(words)):
            for j in range(len(own)):
                n = 0
                while i + n < len(words) and j + n < len(own) and words[i + n] == own[j + n]:
                    n += 1
                if n >= min(size, len(own)):
                    best = min(best, (-n, i))
    return -best[0], best[1]


@pytest.mark.parametrize("block", [16_000_000, 40])
def test_overlap_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_BYTES", block)  # also when the benchmark is searched in several blocks
    rows = [r for r in odd_rows() if len(r[1] or "") < 5000]
    long = max((t for _, t in rows if t), key=len).split()
    items = [(1, " ".join(long[5:30])), (2, "One"), (3, " ".join(long[20:50]).upper()), (3, "house river"), (4, None), (5, " , "), (6, "words nobody wrote"), (None, "no ID!"), (7, " ".join(long[28:32]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    docs = frame(spark, rows)
    got = overlap(docs, benchmark, 6).select("document.doc_id", "document.text", F.col("shared").alias("o")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.o.n_words, r.o.n_hit, r.o["items"]) == plain_overlap(r.text, items, 6), r.text
        assert r.o.n_hit == sum(s.length for s in r.o.spans)
        most = r.o.longest
        assert ((most.length, most.start) if most else (0, 0)) == plain_longest(r.text, items, 6)
        assert not most or plain_words(r.text)[most.start:most.start + most.length] in [
            plain_words(t)[most.item_start:most.item_start + most.length] for i, t in items if str(i or "") == most.item]
    clean = drop_overlapping(docs, benchmark, 6)
    assert clean.columns == docs.columns and clean.count() == sum(r.o.n_hit == 0 for r in got)


def test_empty_benchmark_and_documents(spark):
    docs, none = frame(spark, odd_rows()), spark.createDataFrame([], "item_id long, text string")
    assert drop_overlapping(docs, none).count() == docs.count()
    assert drop_overlapping(docs.limit(0), none).count() == 0


def test_query_equals_plain_search(spark, data_root):
    folder = os.path.join(data_root, "odd")
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    windows, longest = {}, max(len(plain_words(t)) for _, t in items)
    for item, passage in items:
        own = plain_words(passage)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item) if item is not None else "")
    want = Counter()
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        words, hit, found = plain_words(r.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        want[r.doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    got = queries.benchmark_overlap(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in got) == want and any(r.contaminated for r in got)
    assert all((r.longest_passage > 0) == r.contaminated and r.longest_passage <= min(r.n_hit, longest) for r in got)
