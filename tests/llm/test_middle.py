"""Texts cut and rearranged by a plain version, and put together again."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import frame, odd_rows
from stowline.llm import middle, queries


def plain_form(doc_id, text, seed="1"):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", text, None, None
    if h[3] % 100 < 20:
        return len(tokens), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return len(tokens), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_ranks_equal_counting():
    symbols = np.random.default_rng(4).integers(0, 4, 700).astype(np.uint8)
    matrix = middle.WaveletMatrix(symbols)
    for symbol in range(4):
        assert matrix.rank(symbol, np.arange(701)).tolist() == [0, *np.cumsum(symbols == symbol)]
    assert middle.WaveletMatrix(symbols[:0]).rank(2, np.zeros(1, np.int64)).tolist() == [0]


@pytest.mark.parametrize("slice_bytes", [500, 4_000_000])
def test_any_rows_rearranged_and_restored(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(middle, "SLICE_BYTES", slice_bytes)
    rows = odd_rows() + [(400 + i, t) for i, t in enumerate(["a<P>b", "<S>", "x <M", "<<<", "a\r\n\n b", "日本語 text 😀😀 ok", "P>S>M>", "<P", "aé" * 40, "[@`{"] * 6)]
    found = frame(spark, rows).select("doc_id", F.coalesce("text", F.lit("")).alias("given"), middle.fill_in_middle().alias("m"))
    got = found.select("doc_id", "given", "m.*", middle.restore(F.col("m.output"), F.col("m.form")).alias("back")).collect()
    assert Counter((r.doc_id, r.n, r.form, r.output, r.prefix_chars, r.middle_chars) for r in got) == Counter((i, *plain_form(i, t)) for i, t in rows)
    assert all(r.back == r.given for r in got) and {r.form for r in got} == {"plain", "psm", "spm"}
    assert frame(spark, rows).limit(0).select(middle.fill_in_middle()).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_equals_plain_version(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = Counter()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        n, form, output, prefix, inner = plain_form(r.doc_id, r.text)
        want[r.doc_id, n, form, prefix, inner, sha(output), sha(r.text or "")] += 1
    assert Counter(map(tuple, queries.middle_texts(spark, folder).collect())) == want
