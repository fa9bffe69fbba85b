"""Exact and near duplicates against plain comparisons of all rows."""

import hashlib
import re
from collections import Counter

import pytest
import xxhash

from corpus import frame, odd_rows
from stowline.llm.exact import DigestCollisionError, drop_exact_duplicates, exact_duplicates
from stowline.llm import exact, queries
from stowline.llm.simhash import drop_near_duplicates, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    roots = {p: p for p in prints}

    def root(p):
        while roots[p] != p:
            p = roots[p]
        return p

    for a in roots:
        for b in roots:
            if (a ^ b).bit_count() <= distance:
                roots[root(a)] = root(b)
    return {p: root(p) for p in roots}


@pytest.mark.parametrize("distance", [4, 6])
def test_near_duplicates_equal_all_pairs(spark, distance):
    rows = odd_rows()
    prints = [plain_fingerprint(t) for _, t in rows]
    roots = plain_components(set(prints), distance)
    least = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            least[roots[p]] = min(i, least.get(roots[p], i))
    want = Counter((i, p, least.get(roots[p])) for (i, _), p in zip(rows, prints))
    got = near_duplicates(frame(spark, rows), max_distance=distance).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want
    assert len(set(roots.values())) < len(roots)  # some groups hold different fingerprints


def test_one_document_of_each_near_duplicate_group_stays(spark):
    docs = frame(spark, odd_rows())
    groups = {r.root for r in near_duplicates(docs).collect()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_no_rows_no_duplicates(spark):
    none = frame(spark, odd_rows()).limit(0)
    assert near_duplicates(none).count() == drop_near_duplicates(none).count() == 0
    assert exact_duplicates(none).count() == drop_exact_duplicates(none).count() == 0


def test_exact_duplicates_equal_grouping_by_text(spark):
    rows = odd_rows()
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    sizes, least = Counter(texts), {}
    for (i, _), t in zip(rows, texts):
        if i is not None:
            least[t] = min(i, least.get(t, i))
    want = Counter((i, least.get(t), sizes[t], hashlib.sha256(t.encode()).hexdigest()) for (i, _), t in zip(rows, texts))
    got = exact_duplicates(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.digest) for r in got) == want
    kept = [r for r in got if r.kept]
    assert Counter(r.digest for r in kept) == Counter(set(r.digest for r in got))
    assert all(r.doc_id == r.keep_id for r in kept)
    stay = drop_exact_duplicates(frame(spark, rows))
    assert stay.count() == len(sizes) and stay.columns == frame(spark, rows).columns


def delivery(spark, path, rows):
    frame(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


def found(rows):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows.collect()}


def test_a_text_kept_first_stays_kept(spark, scratch):
    first = exact_duplicates(delivery(spark, f"{scratch}/1", [(5, "a b"), (6, "c")]), f"{scratch}/memory")
    assert found(first) == {(5, 5, 1, True), (6, 6, 1, True)}
    docs = delivery(spark, f"{scratch}/2", [(7, "a  b"), (2, "c"), (8, "d")])
    later = {(7, 5, 2, False), (2, 6, 2, False), (8, 8, 1, True)}
    assert found(exact_duplicates(docs, f"{scratch}/memory")) == later
    assert found(exact_duplicates(docs, f"{scratch}/memory")) == later  # given again, it adds nothing
    assert {r.doc_id for r in drop_exact_duplicates(docs, f"{scratch}/memory").collect()} == {8}


@pytest.mark.parametrize("step", ["_remember", "_compare"])
def test_a_delivery_that_failed_half_way_loses_nothing(spark, scratch, monkeypatch, step):
    docs = delivery(spark, f"{scratch}/1", [(5, "a b"), (6, "c"), (7, "c ")])

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(exact, step, fail)
        with pytest.raises(RuntimeError):
            exact_duplicates(docs, f"{scratch}/memory")
    assert found(exact_duplicates(docs, f"{scratch}/memory")) == {(5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True)}


def test_texts_of_earlier_deliveries_are_compared_in_full(spark, scratch, monkeypatch):
    exact_duplicates(delivery(spark, f"{scratch}/1", [(1, "a")]), f"{scratch}/memory").count()
    compared = []
    monkeypatch.setattr(exact, "_compare", lambda docs, groups: compared.extend(r.text for r in docs.collect()))
    exact_duplicates(delivery(spark, f"{scratch}/2", [(2, "a"), (3, "b")]), f"{scratch}/memory")
    assert sorted(compared) == ["a", "a", "b"]


def test_columns_keep_their_values(spark):
    rows = [(1, "a", "x", "y"), (2, "a", "z", "w"), (3, "b", "u", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, row string")
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        assert {tuple(r) for r in drop(docs).collect()} == {rows[0], rows[2]}


def test_different_texts_under_one_digest_stop_the_job(spark):
    from pyspark.sql import functions as F
    docs = frame(spark, [(1, "a"), (2, "a")])
    groups = docs.select(F.sha2("text", 256).alias("digest"), F.lit(2).alias("group_size")).distinct()
    exact._compare(docs, groups)  # equal texts pass
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(exact.F, "sha2", lambda column, bits: F.lit("same"))
        with pytest.raises(DigestCollisionError):
            exact._compare(frame(spark, [(1, "a"), (2, "b")]), groups.withColumn("digest", F.lit("same")))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_queries_equal_plain_comparisons(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    prints = [plain_fingerprint(t) for _, t in rows]
    roots = plain_components(set(prints), 4)
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    group, first, sizes = {}, {}, Counter(texts)
    for (i, _), p, t in zip(rows, prints, texts):
        group[roots[p]], first[t] = min(i, group.get(roots[p], i)), min(i, first.get(t, i))
    near = Counter((i, f"{p:016x}", group[roots[p]]) for (i, _), p in zip(rows, prints))
    assert Counter(map(tuple, queries.near_duplicates(spark, folder).collect())) == near
    same = Counter((i, first[t], sizes[t], i == first[t], hashlib.sha256(t.encode()).hexdigest()) for (i, _), t in zip(rows, texts))
    assert Counter(map(tuple, queries.exact_duplicates(spark, folder).collect())) == same
