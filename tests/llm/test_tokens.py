"""Token ids, packed sequences and token files against the tokenizer itself."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus import frame, odd_rows
from stowline.llm import queries, tokens
from stowline.llm.packing import cut_documents, pack, plan_sequences
from stowline.llm.queries import word_tokenizer
from stowline.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files

ODD_TEXTS = ["", None, "   ", "abc<|startoftext|>def <|STARTOFTEXT|> x", "don't 'this can't've", "é café café Caféx á.",
             "A1b2 3.4 x y z q İstanbul ſ K", "\x00a b\x01c\x1cd \x85e", "i.d!! |x|", "中文 abc,def \U0001f600ok", "a" * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return word_tokenizer()


def plain_ids(vocabulary, text):
    return Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_words_encoded_once_give_the_same_ids(vocabulary, monkeypatch):
    texts = ODD_TEXTS + [t for _, t in odd_rows()[:40]]
    encoder = tokens.WordEncoder(vocabulary)
    for limit in (tokens.KNOWN_WORDS, 3):  # also when the known words are forgotten in between
        monkeypatch.setattr(tokens, "KNOWN_WORDS", limit)
        for part in (texts, texts[5:]):
            ids, starts = encoder.encode(pa.array(part, pa.string()))
            assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain_ids(vocabulary, t) for t in part]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 8, 1003):
        ids = rng.integers(0, 2**bits, n, dtype=np.uint64).astype(np.uint32)
        packed = pack_ids(ids, bits)
        assert len(packed) == -(-n // 8) * bits and (unpack_ids(packed, bits, n) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, vocabulary, scratch):
    rows = odd_rows()
    write_token_files(frame(spark, rows), scratch, vocabulary)
    got = sorted(read_token_files(spark, scratch).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    at = 0
    for r in got:
        assert (r.start, len(r.ids)) == (at, 4 * r.n_tokens)
        at += r.n_tokens
    want = sorted((str(i), np.array([*plain_ids(vocabulary, t), 1], "<u4").tobytes()) for i, t in rows)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in got) == want
    some = read_token_files(spark, scratch, 100, 110).collect()
    assert sorted(some) == sorted(r for r in got if r.doc_id is not None and 100 <= r.doc_id <= 110)


def test_no_documents_no_tokens(spark, vocabulary, scratch):
    none = frame(spark, odd_rows()).limit(0)
    write_token_files(none, scratch, vocabulary)
    assert read_token_files(spark, scratch).count() == pack(cut_documents(none, vocabulary)).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark, vocabulary):
    rows = odd_rows()
    got = pack(cut_documents(frame(spark, rows), vocabulary, capacity=64), capacity=64).collect()
    sequences = {}
    for r in got:
        assert len(r.ids) == 4 * r.length and r.start == 64 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in got)
    assert total == sum(len(plain_ids(vocabulary, t)) + 1 for _, t in rows)
    assert len(sequences) <= 1.02 * -(-total // 64) + 1


def fewest(sizes, capacity):
    """The fewest sequences, by trying every place for every piece."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - sizes[i]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    sizes = sorted(sizes, reverse=True)
    place(0, [])
    return best


def test_planned_sequences_are_close_to_the_fewest():
    rng = random.Random(3)
    more = 0
    for _ in range(150):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        planned = plan_sequences({s: sizes.count(s) for s in sizes}, 20)
        assert sorted(s for p, times in planned for s, n in p for _ in range(n * times)) == sorted(sizes)
        assert all(sum(s * n for s, n in p) <= 20 for p, _ in planned)
        more += sum(times for _, times in planned) - fewest(sizes, 20)
    assert 0 <= more <= 1


def test_checksum_matches_python(spark, vocabulary):
    from pyspark.sql import functions as F
    row = cut_documents(frame(spark, [(1, "red tree")]), vocabulary).select(F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(np.array([*plain_ids(vocabulary, "red tree"), 1], "<u4").tobytes())


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_queries_equal_the_tokenizer(spark, data_root, vocabulary, tables):
    folder = os.path.join(data_root, tables)
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    encoder = Tokenizer.from_str(vocabulary)
    ids = [np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in docs]
    starts = np.cumsum([0, *map(len, ids)])
    want = Counter((r.doc_id, int(at), len(own), zlib.crc32(own.tobytes())) for r, at, own in zip(docs, starts, ids))
    assert Counter(map(tuple, queries.stored_token_ids(spark, folder).collect())) == want
    cut = Counter((r.doc_id, at // 4096, at, len(own[at:at + 4096]), zlib.crc32(own[at:at + 4096].tobytes()))
                  for r, own in zip(docs, ids) for at in range(0, len(own), 4096))
    got = queries.packed_pieces(spark, folder).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == cut
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) <= 1.01 * starts[-1] / 4096 + 1
