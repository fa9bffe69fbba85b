"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut between tokens at two places into prefix, middle and suffix, and the
middle is moved to the end, each part behind its marker. Tokens are words of A-Z and
a-z, and every other character by itself.

The places are given as numbers of tokens. A wavelet matrix holds, for each class of
bytes, how many stand before any position. Adding the ranks of the two classes that
begin a token counts the tokens up to there, so each cut is found by bisection, for
all texts of a slice at once; another rank turns bytes into characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.llm.stored import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Classes of bytes: inside a character, inside a word, the beginning of a word, any other character.
WITHIN, LETTER, WORD, OTHER = range(4)
#: Text that is cut at once.
SLICE_BYTES = 4_000_000
KIND = pa.struct([("n", pa.int64()), ("form", pa.string()), ("output", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


class Bits:
    """Bits that know how many ones stand before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Symbols of a few bits, stored bit by bit from the highest; each level puts the zeros of the one above first."""

    def __init__(self, symbols: np.ndarray, bits: int = 2):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How many of the symbols before each position are ``symbol``."""
        low, high = np.zeros(1, np.int64), np.asarray(at, np.int64)
        for bit, ones, zeros in self.levels:
            if symbol >> bit & 1:
                low, high = zeros + ones.ones(low), zeros + ones.ones(high)
            else:
                low, high = low - ones.ones(low), high - ones.ones(high)
        return high - low


def byte_classes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The class of every byte of some texts in a row, which begin at ``first``."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    goes_on = np.concatenate([[False], letter[:-1]])
    goes_on[first[first < len(data)]] = False
    return np.where(letter, np.where(goes_on, LETTER, WORD), np.where(data & 0xC0 == 0x80, WITHIN, OTHER)).astype(np.uint8)


def cut_texts(texts: list[bytes], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its tokens, the bytes and the characters before both cuts.

    ``draws`` has two numbers for each text; the cuts lie after ``draw % (tokens + 1)``
    tokens, the smaller first.
    """
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    matrix = WaveletMatrix(byte_classes(np.frombuffer(b"".join(texts), np.uint8), starts))
    begun = lambda at: matrix.rank(WORD, at) + matrix.rank(OTHER, at)
    before = begun(starts)
    tokens = begun(ends) - before
    wanted = np.sort(draws % (tokens[:, None] + 1), axis=1) + before[:, None]
    # The last position with no more tokens begun before it: where the next one begins, or the end.
    low, high = np.repeat(starts[:, None], 2, axis=1), np.repeat(ends[:, None], 2, axis=1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        reached = begun(middle) <= wanted
        low, high = np.where(reached, middle, low), np.where(reached, high, middle - 1)
    characters = lambda at: at - matrix.rank(WITHIN, at)
    return tokens, low - starts[:, None], characters(low) - characters(starts)[:, None]


def _rearranged(text: bytes, cuts: list[int], suffix_first: bool) -> bytes:
    prefix, middle, suffix = text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:]
    if suffix_first:
        return b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(seed: str = "1", share: int = 90, suffix_first: int = 20) -> Column:
    """The column ``text`` rearranged, as a struct of ``n`` (tokens), ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    About ``share`` percent of the texts are rearranged, ``suffix_first`` percent of them
    with the suffix before the prefix (form ``spm``, else ``psm``). The others stay as they
    are (``plain``, without lengths), and so do empty texts and those that hold a marker.
    NULL counts as empty. All choices follow from ``seed`` and the column ``doc_id`` (NULL
    as empty text), so every run makes the same ones and rows that share an id share them.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))

    def rearrange(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        numbers, done = drawn.flatten().to_numpy().reshape(-1, 4), 0
        found = [pa.array([], KIND)]
        for own in slices(texts, SLICE_BYTES):
            whole = [t or b"" for t in own.to_pylist()]
            drawn_here = numbers[done:done + len(whole)]
            done += len(whole)
            tokens, cuts, characters = cut_texts(whole, drawn_here[:, :2])
            plain = np.array([not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in whole]) | (drawn_here[:, 2] % 100 >= share)
            turned = drawn_here[:, 3] % 100 < suffix_first
            output = [t if p else _rearranged(t, c, s) for t, p, c, s in zip(whole, plain, cuts.tolist(), turned)]
            columns = [pa.array(tokens), pa.array(np.where(plain, "plain", np.where(turned, "spm", "psm")).tolist()), pa.array(output, pa.binary()).cast(pa.string()),
                       pa.array(characters[:, 0], mask=plain), pa.array(characters[:, 1] - characters[:, 0], mask=plain)]
            found.append(pa.StructArray.from_arrays(columns, fields=list(KIND)))
        return pa.concat_arrays(found)

    schema = "struct<n: long, form: string, output: string, prefix_chars: long, middle_chars: long>"
    return F.arrow_udf(rearrange, schema)(F.col("text").cast("binary"), draws)


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from; exact, since a rearranged text holds no marker of its own."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
