"""Counts, line marks and verdicts against plain versions of the rules."""

import itertools
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus import frame, odd_rows
from stowline.llm import queries, text_rules
from stowline.llm.quality import fit


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_best_states_equal_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    counts = np.array([4, 1, 6, 1])
    first = np.cumsum(counts) - counts
    scores, turns = rng.normal(size=(12, 2)), rng.normal(size=(2, 2))
    got = text_rules.best_states(scores, turns, first, counts)
    for start, n in zip(first, counts):
        worth = lambda path: sum(scores[start + i, s] for i, s in enumerate(path)) + sum(turns[a, b] for a, b in zip(path, path[1:]))
        assert tuple(got[start:start + n]) == max(itertools.product((0, 1), repeat=int(n)), key=worth)
    assert len(text_rules.best_states(scores[:0], turns, first[:0], counts[:0])) == 0


def test_counts_of_any_rows(spark, monkeypatch):
    monkeypatch.setattr(text_rules, "SLICE_BYTES", 3000)
    menu = "home | news | shop\n" * 40  # a made-up page of links
    prose = "\n".join(f"the river {i} runs past a house and a garden with {i + 1} trees in it." for i in range(60))
    rows = odd_rows() + [(400, menu), (401, prose), (402, "a b c\n\na b c\n \n \na b c"), (403, "x\n" * 30_000), (404, " a b a b a b ")]
    field = fit([prose[i:].encode() for i in range(9)] + [menu[i:].encode() for i in range(9)], [1] * 9 + [0] * 9)
    docs = frame(spark, rows)
    got = docs.select("doc_id", "text", text_rules.judge_texts(field).alias("j")).select("doc_id", "text", "j.*").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(r.text)
        assert r.kept == (not r.base_failed and r.content_share >= 0.5)
    assert {r.doc_id: r.content_share for r in got if r.doc_id in (400, 401)} == {400: 0.0, 401: 1.0}
    assert docs.limit(0).select(text_rules.judge_texts(field)).count() == 0


def test_query_keeps_good_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    rated = queries.kept_texts(spark, folder).join(labels.where("quality is not null"), "doc_id").where("not base_failed")
    held = rated.where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1)  # not used for fitting
    right = held.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double")).alias("share"), F.count("*").alias("n")).collect()
    assert {r.quality for r in right} == {0, 1} and all(r.share >= 0.97 and r.n > 50 for r in right)
    assert queries.kept_texts(spark, folder).count() == docs.count()


def test_query_counts_on_odd_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = Counter((r.doc_id, *plain_counts(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    got = queries.kept_texts(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == texts
