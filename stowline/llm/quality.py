"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is the make-up of the line and of
the lines beside it (kinds of characters, length, word length, repetition), and a
state tends to go on from line to line. Forward-backward gives each line's chance of
being good; their mean, weighted by line length, rates the document.

Only documents are labelled. Lines start with their document's label; then lines
of bad documents that the field takes for good are relabelled and it is fitted once
more. A logistic curve turns the mean into a score whose middle separates the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.stored import labelled_sample

#: Kinds of bytes counted in a line.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"()?-", b"!", b"|<>{}[]\\/_=+~^`@", b"#$%&*",
         bytes(range(128, 256)))
#: A number for each byte; white space has none.
CODES = np.where(np.arange(256) <= 32, 0, np.arange(256, dtype=np.uint64) ** 5 % 1_000_003 + 1).astype(np.uint32)
#: Text whose lines are rated at once.
SHARD_BYTES = 2_000_000


@dataclass
class Lines:
    """The lines of some texts: their features, lengths, and where each text's lines begin."""
    features: np.ndarray
    length: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.append(self.first, len(self.length)))


def lines_of(texts: list[bytes | None]) -> Lines:
    """Splits at line feeds; every text has one line at least, which may be empty."""
    sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
    data = np.frombuffer(b"".join((t or b"") + b"\n" for t in texts), np.uint8)  # each line now ends with a line feed
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    first = np.searchsorted(starts, np.cumsum(sizes) - sizes)
    length = ends - starts
    own = np.maximum(length, 1)
    columns = []
    for kind in KINDS:
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        columns.append(np.add.reduceat(table[data], starts, dtype=np.int64) / own if len(starts) else np.zeros(0))
    # A word is known by its length and the sum of its bytes' codes.
    blank = data <= 32
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    codes = np.add.reduceat(CODES[data], begins) if len(begins) else begins
    again = np.zeros(len(begins), np.int64)
    again[1:] = codes[1:] == codes[:-1]
    repeats = np.concatenate([[0], np.cumsum(again)])[np.searchsorted(begins, np.append(starts, len(data)))]
    words = columns[3] * own + 1
    columns.append(np.diff(repeats) / words)
    last = data[np.maximum(ends - 1, 0)]
    columns += [np.log1p(length) / 5, np.minimum(length / words / 10, 3), np.isin(last, list(b".!?:\"")) * (length > 0), length == 0]
    plain = np.stack(columns, axis=1).astype(np.float64)
    before, after = np.roll(plain, 1, axis=0), np.roll(plain, -1, axis=0)
    before[first], after[np.append(first[1:], len(starts))[:len(first)] - 1] = 0, 0
    return Lines(np.concatenate([plain, before, after, np.ones((len(starts), 1))], axis=1), length, first)


def forward_backward(scores: np.ndarray, turns: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chances of both states, and the expected number of each turn from state to state.

    All texts advance line by line together; those with the most lines come first,
    so the ones still under way are always the first few.
    """
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    going = np.searchsorted(-counts, -np.arange(1, longest + 1), "right")  # texts with more than t lines
    ahead, back = scores.copy(), np.zeros_like(scores)
    for t in range(1, longest):
        at = first[:going[t]] + t
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + turns[0], ahead[at - 1, 1:] + turns[1])
    total = np.zeros(len(scores))
    ends = first + counts - 1
    whole = np.logaddexp(ahead[ends, 0], ahead[ends, 1])
    expected = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[:going[t]] + t
        after = scores[at] + back[at]
        back[at - 1] = np.logaddexp(turns[:, 0] + after[:, :1], turns[:, 1] + after[:, 1:])
        expected += np.exp(ahead[at - 1][:, :, None] + turns + after[:, None, :] - whole[:going[t], None, None]).sum(axis=0)
    total = np.logaddexp(*(ahead + back).T)
    return np.exp(ahead + back - total[:, None]), expected


@dataclass
class LineField:
    """A fitted field: weights of the good state (the bad one has none), turns, and the curve for the score."""
    weights: np.ndarray
    turns: np.ndarray
    slope: float = 1.0
    middle: float = 0.5

    def good(self, lines: Lines) -> np.ndarray:
        scores = np.stack([np.zeros(len(lines.length)), lines.features @ self.weights], axis=1)
        return forward_backward(scores, self.turns, lines.first, lines.counts)[0][:, 1]

    def ratings(self, lines: Lines) -> np.ndarray:
        weight = lines.length + 1.0
        return np.add.reduceat(self.good(lines) * weight, lines.first) / np.add.reduceat(weight, lines.first)

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (self.ratings(lines_of(texts)) - self.middle)))


def _fit_field(lines: Lines, good: np.ndarray, start: LineField, steps: int) -> LineField:
    """Climbs the likelihood of the line labels ``good``, both classes weighing alike."""
    share = np.where(good, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3))
    inner = np.ones(len(good), bool)
    inner[lines.first] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[at - 1].astype(int), good[at].astype(int)), 1)
    spread = lines.features.std(axis=0)
    spread = np.where(spread > 1e-6, spread, 1.0)
    features = lines.features / spread  # so that rare kinds of characters count as fast as common ones
    theta = np.concatenate([start.weights * spread, start.turns.ravel()])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, turns = theta[:-4], theta[-4:].reshape(2, 2)
        scores = np.stack([np.zeros(len(good)), features @ weights], axis=1)
        chance, expected = forward_backward(scores, turns, lines.first, lines.counts)
        up = np.concatenate([features.T @ (share * (good - chance[:, 1])), (seen - expected).ravel()]) / len(good) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:-4] / spread, theta[-4:].reshape(2, 2))


def fit(texts: list[bytes | None], labels: list[int], steps: int = 150) -> LineField:
    """A field from whole texts and their labels (1: good)."""
    lines, labels = lines_of(texts), np.array(labels, bool)
    of_text = np.repeat(labels, lines.counts)
    field = LineField(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
    if labels.all() or not labels.any():
        field.middle = 0.0 if labels.all() and len(labels) else 1.0
        return field
    field = _fit_field(lines, of_text, field, steps)
    chance = field.good(lines)
    worst = np.repeat(np.minimum.reduceat(chance, lines.first), lines.counts)
    relabelled = of_text | ((chance > 0.5) & (chance > worst))  # a bad text keeps a bad line
    field = _fit_field(lines, relabelled, field, steps)
    ratings = field.ratings(lines)
    cuts = np.unique(ratings)
    cuts = (np.concatenate([[0.0], cuts]) + np.concatenate([cuts, [1.0]])) / 2
    wrong = np.searchsorted(np.sort(ratings[labels]), cuts) + (~labels).sum() - np.searchsorted(np.sort(ratings[~labels]), cuts)
    best = cuts[wrong == wrong.min()]
    field.middle, field.slope = float(best[len(best) // 2]), 12.0
    return field


def train(docs: DataFrame, labels: DataFrame, most: int = 3000, longest: int = 50_000) -> LineField:
    """Fits on at most ``most`` labelled documents of at most ``longest`` characters, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); NULL labels and texts are left out.
    """
    sample = labelled_sample(docs, labels, most, longest)
    return fit([r.text.encode() for r in sample], [r.label for r in sample])


def quality(field: LineField) -> Column:
    """Quality of the column ``text`` from 0 to 1 (higher: better). NULL counts as empty, which is one empty line."""

    def score(texts: pa.Array) -> pa.Array:
        sizes = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts], np.int64)
        part = np.cumsum(sizes) // SHARD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        found = [field.scores(texts[a:b].to_pylist()) for a, b in zip(cuts, cuts[1:]) if a < b]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return F.arrow_udf(score, "double")(F.col("text").cast("binary"))


def drop_bad_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs`` whose quality is 0.5 or more."""
    return docs.where(quality(field) >= 0.5)
