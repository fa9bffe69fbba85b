"""Rules that a text must pass to be kept, and how much of it is content.

Plain counts find texts that are too short or repeat themselves. What they cannot see
is text around the content: menus, lists of links, runs of symbols. A linear-chain
conditional random field over the lines (see ``stowline.llm.quality``) therefore marks
every line as content or boilerplate; Viterbi's algorithm picks the marks that fit best
together, and the share of characters in content lines decides.

Words are separated by ASCII white space. Everything is counted over the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.llm.quality import LineField, lines_of
from stowline.llm.stored import slices

#: Text that is counted at once.
SLICE_BYTES = 2_000_000
SYMBOLS = r"[#*$%&|<>]"
KIND = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
                  ("n_repeat_words", pa.int64()), ("content_share", pa.float64())])


def _numbered(values: pa.Array | np.ndarray) -> np.ndarray:
    """Equal values as equal numbers, each smaller than the number of values."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def in_repeated_windows(words: np.ndarray, text: np.ndarray, size: int = 3) -> np.ndarray:
    """Which words stand in a window of ``size`` words that their text holds twice or more.

    ``words`` are numbers of words and ``text`` says which text each belongs to, in order.
    """
    windows = len(words) - size + 1
    if windows <= 0:
        return np.zeros(len(words), bool)
    window = words[:windows]
    for nth in range(1, size):
        window = _numbered(window * len(words) + words[nth:windows + nth])
    window = _numbered(window * (text[-1] + 1) + text[:windows])
    whole = text[:windows] == text[size - 1:]
    again = (whole & (np.bincount(window[whole], minlength=windows)[window] > 1)).astype(np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:windows] += again
    edges[size:] -= again
    return np.cumsum(edges)[:-1] > 0


def count_texts(texts: pa.Array) -> list[np.ndarray]:
    """For each text its words, their characters, its symbols, its lines that repeat an earlier one, and its repeated words."""
    number = len(texts)

    def parts(split: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The non-blank parts of all texts, and the text each belongs to."""
        text = np.repeat(np.arange(number), np.diff(split.offsets.to_numpy()))
        found = split.flatten()
        filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(found)), 0)
        return found.filter(filled), text[filled.to_numpy(zero_copy_only=False)]

    lines, text = parts(pc.split_pattern(texts, "\n"))
    different = np.unique(_numbered(lines) * number + text) % number
    repeated_lines = np.bincount(text, minlength=number) - np.bincount(different, minlength=number)
    words, text = parts(pc.ascii_split_whitespace(texts))
    characters = np.bincount(text, pc.utf8_length(words).to_numpy(), number).astype(np.int64)
    repeated = in_repeated_windows(_numbered(words), text)
    return [np.bincount(text, minlength=number), characters, pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
            repeated_lines, np.bincount(text[repeated], minlength=number)]


def best_states(scores: np.ndarray, turns: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most likely states (0 or 1) of the lines of every text, by Viterbi's algorithm.

    ``scores`` rate both states of each line, ``turns`` each step from state to state. A
    text's lines begin at ``first`` and are ``counts`` many. All texts advance together,
    those with the most lines first, so the ones still under way are always the first few.
    """
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    going = np.searchsorted(-counts, -np.arange(1, longest + 1), "right")  # texts with more than t lines
    ahead, came = scores.copy(), np.zeros(scores.shape, np.int8)
    for t in range(1, longest):
        at = first[:going[t]] + t
        ways = ahead[at - 1][:, :, None] + turns  # from each state to each
        came[at] = ways.argmax(axis=1)
        ahead[at] += ways.max(axis=1)
    states = np.zeros(len(scores), np.int8)
    ends = first + counts - 1
    states[ends] = ahead[ends].argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        at = first[:going[t]] + t
        states[at - 1] = came[at, states[at]]
    return states


def content_share(field: LineField, texts: list[bytes | None]) -> np.ndarray:
    """The share of each text's characters that stand in content lines; line ends count as one character."""
    lines = lines_of(texts)
    scores = np.stack([np.zeros(len(lines.length)), lines.features @ field.weights], axis=1)
    weight = lines.length + 1.0
    content = best_states(scores, field.turns, lines.first, lines.counts) == 1
    return np.add.reduceat(weight * content, lines.first) / np.add.reduceat(weight, lines.first)


def judge_texts(field: LineField, least_words: int = 50, most_repeated: int = 50, least_content: float = 0.5) -> Column:
    """What the rules say of the column ``text``, as a struct.

    ``n_words``, ``word_chars`` (their characters), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one, blank ones aside), ``n_repeat_words`` (words in repeated
    windows of three), ``content_share``, ``base_failed`` (fewer than ``least_words`` words,
    or more than ``most_repeated`` percent of them repeated) and ``kept``. NULL counts as
    empty: no words, and therefore not kept.
    """

    def measure(texts: pa.Array) -> pa.Array:
        found = [pa.array([], KIND)]
        for own in slices(texts, SLICE_BYTES):
            own = pc.fill_null(own, "")
            columns = [*count_texts(own), content_share(field, own.cast(pa.binary()).to_pylist())]
            found.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, KIND)], fields=list(KIND)))
        return pa.concat_arrays(found)

    schema = ", ".join(f"{f.name}: {'double' if f.type == pa.float64() else 'long'}" for f in KIND)
    counts = F.arrow_udf(measure, f"struct<{schema}>")("text")
    failed = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > most_repeated * counts["n_words"])
    return F.struct(*(counts[f.name].alias(f.name) for f in KIND), failed.alias("base_failed"),
                    (~failed & (counts["content_share"] >= least_content)).alias("kept"))
