"""Whole texts to token ids, tokenising each distinct word once per batch.

The tokenizer drops white space and never joins across it, so a text's ids are
its words' ids one after the other. Most of a corpus is repeated words; a batch
is therefore split into words, the distinct ones are encoded, and the ids are put
back in place by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Texts encoded at once; bounds a task's memory when rows are short.
BATCH_BYTES = 3_000_000
#: Distinct words whose ids a worker remembers, at about 40 bytes each.
KNOWN_WORDS = 800_000
#: Letters before the first ASCII character that is no letter. The tokenizer always splits there.
HEAD = r"^(?P<head>[A-Za-z]+)(?P<rest>(?:[\x21-\x40\x5B-\x60\x7B-\x7E](?s:.)*)?)$"


class WordEncoder:
    """Encodes columns of text with a tokenizer given as its JSON.

    It must split words at white space and between letters and other ASCII
    characters, and ignore case, as word-level BPE vocabularies do. Words met
    before are looked up; past ``KNOWN_WORDS`` the list of them starts anew.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.starts = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        plain = self.tokenizer.model.tokenize
        ids = [[t.id for t in plain(w)] if w.isascii() and w.isalpha() else None for w in words.to_pylist()]
        odd = [i for i, found in enumerate(ids) if found is None]
        texts = words.take(pa.array(odd, pa.int64())).to_pylist()
        for i, e in zip(odd, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids[i] = e.ids
        ends = len(self.ids) + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        self.starts = np.concatenate([self.starts, ends])
        self.words = pa.concat_arrays([self.words, words])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where ``words`` stand in the list of known words, which takes in those it lacks."""
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        found = pc.index_in(words, value_set=self.words)
        new = found.is_null()
        places = found.fill_null(-1).to_numpy().copy()
        places[places < 0] = len(self.words) + np.arange(found.null_count)
        self._learn(words.filter(new))
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and where each text's begin (one more entry for the end). NULL counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        heads = pc.extract_regex(words.dictionary, HEAD)
        whole = heads.is_null()
        head = pc.if_else(whole, "", pc.ascii_lower(heads.field("head"))).dictionary_encode()
        rest = pc.if_else(whole, words.dictionary, heads.field("rest")).dictionary_encode()
        places = self._places(pa.concat_arrays([head.dictionary, rest.dictionary]))
        # A word is its head's ids, then its rest's; either may be empty.
        parts = places[np.stack([head.indices.to_numpy(), len(head.dictionary) + rest.indices.to_numpy()], axis=1).ravel()]
        ids, starts = _joined(self.ids, self.starts[parts], np.diff(self.starts)[parts])
        at, starts = words.indices.to_numpy(), starts[::2]
        ids, starts = _joined(ids, starts[at], np.diff(starts)[at])
        return ids, starts[split.offsets.to_numpy() - split.offsets[0].as_py()]


def _joined(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` that begin at ``starts``, one after the other, and where each begins there."""
    ends = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=ends[1:])
    return ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends


@cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batches`` with their ids and starts; each text ends with ``end_id``. The column ``text`` is encoded."""
    encoder = _encoder(tokenizer_json)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            rows = batch.slice(low, high - low)
            ids, starts = encoder.encode(rows["text"])
            closed = np.insert(ids, starts[1:], end_id)
            yield rows, closed, starts + np.arange(len(starts))
