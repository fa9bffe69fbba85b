"""Passages that documents share word for word with a benchmark.

Each task builds suffix arrays over the words of its documents: every place from which
a passage could be shared, in the order of all the words that follow. Every suffix of
every benchmark item is then found by binary search. Its neighbours in the array hold
its longest matches, and all places that share enough words with it lie side by side.
Stretches of text too short for any match, as they stand between words that the
benchmark does not use, are left out of the arrays, which loses none.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.stored import stored

#: Benchmark text held by the driver and each task at once; a larger benchmark is searched block after block.
BLOCK_BYTES = 16_000_000
#: Document text whose suffix array is built at once.
SHARD_BYTES = 4_000_000
#: For bytes.translate: lower-cases A-Z and blanks out what is no word character.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
SCHEMA = ("struct<n_words: long, n_hit: long, longest: struct<length: long, start: long, item: string, item_start: long>, "
          "items: array<string>, spans: array<struct<start: long, length: long>>>")
SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])
MATCH = pa.struct([("length", pa.int64()), ("start", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())])
KIND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", MATCH), ("items", pa.list_(pa.string())), ("spans", pa.list_(SPAN))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _words_left(line: np.ndarray) -> np.ndarray:
    """How many words follow from each place on before the next 0."""
    stops = np.flatnonzero(line == 0)
    at = np.arange(len(line))
    return stops[np.searchsorted(stops, at)] - at


class Suffixes:
    """Compares the suffixes of a line of word ids, in which a 0 ends each text, over their first ``most`` words or more.

    ``names[k]`` numbers the distinct runs of 2^k words in their order, so two runs are
    equal if their names are. The last names sort the suffixes.
    """

    def __init__(self, line: np.ndarray, most: int):
        self.left = _words_left(line)
        self.names = [line.astype(np.int64)]
        at = np.arange(len(line))
        while 1 << (len(self.names) - 1) < most:
            step = 1 << (len(self.names) - 1)
            after = np.where(self.left > step, self.names[-1][np.minimum(at + step, len(line) - 1)], 0)
            self.names.append(np.unique(self.names[-1] << 32 | after, return_inverse=True)[1])
        self.order = self.names[-1]

    def shared(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``some`` and ``others`` have in common from their start."""
        n, last = np.zeros(len(some), np.int64), len(self.left) - 1
        for k in reversed(range(len(self.names))):
            n += (self.names[k][np.minimum(some + n, last)] == self.names[k][np.minimum(others + n, last)]) * (1 << k)
        return np.minimum(n, np.minimum(self.left[some], self.left[others]))

    def nearest(self, places: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the sorted ``array`` the suffix stands that shares most words with each of ``places``, and how many."""
        at = np.searchsorted(self.order[array], self.order[places])
        before, behind = np.maximum(at - 1, 0), np.minimum(at, len(array) - 1)
        less, more = self.shared(places, array[before]), self.shared(places, array[behind])
        return np.where(more >= less, behind, before), np.maximum(less, more)


class Passages:
    """The suffixes of some benchmark items that are long enough to match: ``size`` words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str, bytes | None]], size: int):
        texts = [(item, words_of(text)) for item, text in sorted(items, key=lambda x: (x[0], x[1] or b""))]
        self.ids = {w: i for i, w in enumerate(sorted({w for _, words in texts for w in words}), 1)}
        self.items = [item for item, _ in texts]
        self.line = np.array([i for _, words in texts for i in (*map(self.ids.get, words), 0)] or [0], np.uint32)
        lengths = np.array([len(words) for _, words in texts], np.int64)
        item = np.repeat(np.arange(len(texts)), lengths + 1)
        need = np.minimum(lengths, size)[item]
        self.places = np.flatnonzero((need > 0) & (_words_left(self.line)[:len(item)] >= need))
        self.item, self.need = item[self.places], need[self.places]
        self.start = self.places - (np.cumsum(lengths + 1) - lengths - 1)[self.item]
        self.least, self.most = int(self.need.min(initial=size)), int(lengths.max(initial=1))

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Matches in ``ids`` (0: no benchmark word), for each number of words that a match needs.

        Yields that number; the places, the passage that stands at each, the words of its
        longest match and the benchmark suffix that has it; then passages and their items.
        """
        stops = np.flatnonzero(ids == 0)
        stretch = np.diff(stops, prepend=-1)  # with the 0 at its end
        kept = np.flatnonzero(np.repeat(stretch > self.least, stretch))
        if not len(kept) or not len(self.places):
            return
        suffixes = Suffixes(np.concatenate([ids[kept], self.line]), self.most)
        array = np.flatnonzero(suffixes.left[:len(kept)] >= self.least)
        array = array[np.argsort(suffixes.order[array], kind="stable")]
        alike = suffixes.shared(array[:-1], array[1:])
        close, length = suffixes.nearest(self.places + len(kept), array)
        for need in np.unique(self.need).tolist():
            passage = np.concatenate([[0], np.cumsum(alike < need)])  # places that share their first words have one number
            own = np.flatnonzero(self.need == need)
            found = own[length[own] >= need]
            holders = np.unique(np.stack([passage[close[found]], self.item[found]], axis=1), axis=0)
            at = np.flatnonzero(np.isin(passage, holders[:, 0]))
            tests = own[np.argsort(suffixes.order[self.places[own] + len(kept)], kind="stable")]
            best, longest = suffixes.nearest(array[at], self.places[tests] + len(kept))
            yield need, kept[array[at]], passage[at], longest, tests[best], holders[:, 0], holders[:, 1]


def _rank(match: dict) -> tuple:
    return -match["length"], match["start"], match["item"], match["item_start"]


def _search(passages: Passages, texts: list[bytes | None], earlier: list[dict | None]) -> list[dict]:
    """What ``texts`` share with ``passages``, added to what was found ``earlier``."""
    words = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # a 0 after each text keeps passages from running on
    ids = np.zeros(int((sizes + 1).sum()), np.uint32)
    for start, own in zip(starts, words):
        ids[start:start + len(own)] = np.fromiter(map(passages.ids.get, own, repeat(0)), np.uint32, len(own))
    # +1 where a match begins, -1 after it ends: words with a positive sum are hit.
    edges = np.zeros(len(ids) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    longest: dict[int, dict] = {}
    for need, places, passage, length, test, held, holder in passages.find(ids):
        np.add.at(edges, places, 1)
        np.add.at(edges, places + need, -1)
        row = np.searchsorted(starts, places, "right") - 1
        for i, p in np.unique(np.stack([row, passage], axis=1), axis=0).tolist():
            items[i].update(passages.items[h] for h in holder[np.searchsorted(held, p):np.searchsorted(held, p, "right")])
        order = np.lexsort((places, -length, row))
        for n in order[np.unique(row[order], return_index=True)[1]]:
            i, t = int(row[n]), test[n]
            match = {"length": int(length[n]), "start": int(places[n] - starts[i]), "item": passages.items[passages.item[t]], "item_start": int(passages.start[t])}
            longest[i] = min(match, longest.get(i, match), key=_rank)
    for i, old in enumerate(earlier):
        if old and old["n_hit"]:
            for span in old["spans"]:
                edges[starts[i] + span["start"]] += 1
                edges[starts[i] + span["start"] + span["length"]] -= 1
            items[i].update(old["items"])
            longest[i] = min(old["longest"], longest.get(i, old["longest"]), key=_rank)
    hit = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8)])))
    begins, lengths = turns[::2], np.diff(turns.reshape(-1, 2)).ravel()
    spans: dict[int, list[dict]] = defaultdict(list)
    for i, start, length in zip((np.searchsorted(starts, begins, "right") - 1).tolist(), begins.tolist(), lengths.tolist()):
        spans[i].append({"start": start - int(starts[i]), "length": length})
    return [{"n_words": int(n), "n_hit": sum(s["length"] for s in spans.get(i, ())), "longest": longest.get(i),
             "items": sorted(items.get(i, ())), "spans": spans.get(i, [])} for i, n in enumerate(sizes)]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes | None]]]:
    """The benchmark's items, some at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        block.append((item or "", text if text is None else bytes(text)))
        size += len(text or b"")
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def _searcher(passages: Passages):
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found: list[dict] = []
        block: list[bytes | None] = []
        size = low = 0
        for i, text in enumerate(texts):
            block.append(text.as_py())
            size += len(block[-1] or b"")
            if size > SHARD_BYTES or i + 1 == len(texts):
                found += _search(passages, block, earlier[low:i + 1].to_pylist())
                block, size, low = [], 0, i + 1
        return pa.array(found, KIND)
    return F.arrow_udf(search, SCHEMA)


def overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each row's ``text`` shares with the texts of ``benchmark``: the row as struct ``document``, and a struct ``shared``.

    ``shared`` has ``n_words``, ``n_hit`` (words inside shared passages), ``items``
    (sorted item_ids; NULL as empty text), ``spans`` (``start`` and ``length`` of each
    stretch of hit words) and ``longest``, the longest match with a single item: its
    ``length``, its ``start`` in the text, the ``item`` and ``item_start``, all in words.
    Of equally long ones it is the first in the text; if several items hold that, one of
    them. It is NULL where nothing is shared. A passage is shared from ``window`` words
    on, or when a shorter item stands there whole. NULL and empty texts have no words.

    A benchmark beyond ``BLOCK_BYTES`` takes one pass over the rows for each block, with
    the rows stored in between, so no process ever holds more than one.
    """
    rows = docs.select(F.struct("*").alias("document"), F.lit(None).cast(SCHEMA).alias("shared"))
    for number, items in enumerate(_blocks(benchmark)):
        rows = stored(rows, "benchmark-overlap") if number else rows
        rows = rows.select("document", _searcher(Passages(items, window))(F.col("document.text").cast("binary"), F.col("shared")).alias("shared"))
    return rows


def drop_overlapping(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark``."""
    return overlap(docs, benchmark, window).where("shared.n_hit = 0").select("document.*")
