"""Toxic documents, by a string kernel that sees insults through gaps and extra letters.

Two words are alike as far as they share letters in the same order: every three
letters that follow one another within a short span count, and the more they are
stretched the less. "idxiot" and "i.d.i.o.t" therefore stay close to "idiot". A
support vector machine over that kernel, approximated with a few landmark words
(Nyström), learns from the sentences of labelled texts: a sentence is as toxic as its
worst word. It then rates each word of a text; the few worst and their number rate the
document.

The kernel's features are few enough to number, so the fitted machine folds into one
table of weights and a word is rated by looking its letter triples up. Distinct words
are rated once for each batch. Letters spelled out with spaces are read as a word, too.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.stored import labelled_sample

#: Three letters count if they lie within this many, and each step apart costs this factor.
SPAN, DECAY = 6, 0.6
#: Letters as 1 to 26, bytes of other scripts as 27 to 31, all else skipped.
CODES = np.array([(b | 32) - 96 if chr(b | 32).isalpha() and b < 128 and b >= 64 else 27 + b % 5 if b >= 128 else 0 for b in range(256)], np.uint8)
TABLE = 1 << 15
#: Text whose words are rated at once.
SHARD_BYTES = 24_000_000


def rate_words(words: pa.Array, tables: np.ndarray) -> np.ndarray:
    """The kernel-weighted sum of each table (rows) over every word's letter triples, scaled by the word's own weight."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    codes = CODES[np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]]
    kept = np.flatnonzero(codes)
    word = np.repeat(np.arange(len(words)), np.diff(offsets))[kept]
    # Words stand apart by more than a span, so no triple runs over.
    line = np.zeros(len(kept) + SPAN * (len(words) + 1), np.int32)
    at = np.arange(len(kept)) + SPAN * word
    line[at] = codes[kept]
    total, own = np.zeros((len(tables), len(words))), np.zeros(len(words))
    for last in range(2, SPAN):
        for middle in range(1, last):
            second, third = line[at + middle], line[at + last]
            full = np.flatnonzero((second > 0) & (third > 0))
            triple = (line[at[full]] << 10) | (second[full] << 5) | third[full]
            own += np.bincount(word[full], minlength=len(words)) * DECAY ** (2 * last)
            for row, table in zip(total, tables):
                row += np.bincount(word[full], table[triple], minlength=len(words)) * DECAY**last
    return total / np.sqrt(np.maximum(own, 1e-12))


def _landmark_tables(words: list[str]) -> np.ndarray:
    """Each word's own features, as a table to rate others by."""
    tables = np.zeros((len(words), TABLE), np.float32)
    for table, word in zip(tables, words):
        codes = [int(c) for c in CODES[np.frombuffer(word.encode(), np.uint8)] if c]
        for i, a in enumerate(codes):
            for last in range(2, min(SPAN, len(codes) - i)):
                for middle in range(1, last):
                    table[a << 10 | codes[i + middle] << 5 | codes[i + last]] += DECAY**last
    return tables / np.maximum(np.linalg.norm(tables, axis=1, keepdims=True), 1e-6)


@dataclass
class WordMachine:
    """A fitted machine: weights of letter triples, and of what they say of a text (see ``marks``; the last is the constant)."""
    table: np.ndarray
    constant: float
    weights: np.ndarray

    def rate(self, words: pa.Array) -> np.ndarray:
        """Each word's side of the boundary: above 0 for bad words."""
        return rate_words(words, self.table[None])[0] + self.constant

    def marks(self, texts: pa.Array) -> np.ndarray:
        """For each text the ratings of its three worst words and how many words (as a logarithm) are on the bad side."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py() if len(split) else np.zeros(1, np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(offsets))
        of_word = words.indices.to_numpy()
        rated = self.rate(words.dictionary)[of_word]
        bad = np.flatnonzero(rated > 0)
        text_of, rating = text[bad], rated[bad]
        # Single characters in a row spell a word.
        single = (pc.utf8_length(words.dictionary).to_numpy() == 1)[of_word]
        line = np.concatenate([[0], np.where(single, text + 1, 0), [0]])
        turns = np.flatnonzero(np.diff(line))
        runs = [(a, b) for a, b in zip(turns, turns[1:]) if b - a >= 3 and single[a]]
        if runs:
            letters = [words.dictionary.take(words.indices[a:b]).to_pylist() for a, b in runs]
            spelled = self.rate(pa.array(map("".join, letters), pa.string()))
            text_of = np.concatenate([text_of, text[[a for a, _ in runs]]])
            rating = np.concatenate([rating, np.maximum(spelled, 0)])
        order = np.lexsort((-rating, text_of))
        text_of, rating = text_of[order], rating[order]
        nth = np.arange(len(order)) - np.searchsorted(text_of, text_of)
        out = np.zeros((len(texts), 5))
        worst = nth < 3
        out[text_of[worst], nth[worst]] = np.minimum(rating[worst], 2)
        out[:, 3] = np.log1p(np.bincount(text_of, minlength=len(texts)))
        out[:, 4] = 1
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.marks(texts) @ self.weights))


def _labelled_sentences(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """All words of more than two letters; then, for every word of every distinct sentence, its number, the sentence and its text."""
    vocabulary: dict[str, int] = {}
    seen: set[str] = set()
    rows = array("q")
    for text, whole in enumerate(texts):
        for sentence in re.split(r"[.\n!?]+\s", whole):
            if sentence not in seen:  # copies of a text say nothing new
                seen.add(sentence)
                own = {"".join(re.findall(r"[^\W\d_]+", w)) for w in sentence.lower().split()}
                for w in sorted(own):
                    if len(w) > 2:
                        rows.extend((vocabulary.setdefault(w, len(vocabulary)), len(seen), text))
    return list(vocabulary), *np.frombuffer(rows, np.int64).reshape(-1, 3).T


def _telling(word: np.ndarray, text: np.ndarray, toxic: np.ndarray, n: int) -> np.ndarray:
    """How far each of ``n`` words is more frequent in toxic texts than chance allows, in standard deviations."""
    pairs = np.unique(np.stack([text, word], axis=1), axis=0)
    bad = toxic[pairs[:, 0]]
    clean_share, bad_share = (np.bincount(pairs[bad == k, 1], minlength=n) / (toxic == k).sum() for k in (False, True))
    share = np.bincount(pairs[:, 1], minlength=n) / len(toxic)
    return (bad_share - clean_share) * np.sqrt(toxic.sum() / np.maximum(share * (1 - share), 1e-9))


def _worst(rating: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The place of each group's highest rating."""
    order = np.lexsort((-rating, group))
    return order[np.unique(group[order], return_index=True)[1]]


def _boundary(features: np.ndarray, sign: np.ndarray, share: np.ndarray) -> np.ndarray:
    """A support vector machine with squared hinge loss over sentences that weigh ``share``."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):  # least squares over the sentences inside the margin
        inside = sign * (features @ weights) < 1
        own = features[inside] * share[inside, None]
        weights = np.linalg.solve(own.T @ features[inside] + 0.1 * np.eye(len(weights)), own.T @ sign[inside])
    return weights


def fit(texts: list[str], labels: list[int], landmarks: int = 240, rounds: int = 5) -> WordMachine:
    """A machine from whole texts and their labels (1: toxic).

    It learns from sentences, each seen through its worst word. Of a toxic text, the
    sentences count whose words tell most; of clean texts, in each of ``rounds``, the
    worst sentence of each and all that the machine still takes for toxic.
    """
    toxic = np.array(labels, bool)
    words, word, sentence, text = _labelled_sentences(texts)
    bad = toxic[text]
    if not bad.any() or bad.all():
        return WordMachine(np.zeros(TABLE), -1.0, np.array([0, 0, 0, 0, -3.0]))
    rating = _telling(word, text, toxic, len(words))
    half = landmarks // 2
    first = np.argsort(-rating, kind="stable")[:half]
    common = np.argsort(-np.bincount(word[~bad], minlength=len(words)), kind="stable")
    common = common[~np.isin(common, first)]
    tables = _landmark_tables([words[i] for i in [*first, *common[::max(1, len(common) // half)][:half]]])
    # Nyström: features whose products are the kernel on the landmarks.
    values, vectors = np.linalg.eigh((tables @ tables.T).astype(float))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])

    def features(some: list[str]) -> np.ndarray:
        return np.column_stack([rate_words(pa.array(some, pa.string()), tables).T @ root, np.ones(len(some))])

    telling = np.where(bad, rating[word], 0)
    most = np.zeros(len(texts))
    np.maximum.at(most, text, telling)
    chosen = _worst(telling, sentence)
    chosen = chosen[bad[chosen] & (telling[chosen] >= most[text[chosen]] / 2)]
    weight = np.bincount(word[chosen])
    insults = [(words[i], weight[i]) for i in np.flatnonzero(weight)]
    stretched = [(w[:i] + extra + w[i:], n / 2 / (len(w) - 1)) for w, n in insults for i in range(1, len(w)) for extra in "xe"]
    positive = features([w for w, _ in insults + stretched])
    share = np.array([n for _, n in insults + stretched])
    clean, everyday = np.flatnonzero(~bad), pa.array(words)
    met, known, negative = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, positive.shape[1]))
    for _ in range(rounds):
        now = rating[word[clean]]
        worst = _worst(now, sentence[clean])
        wrong = worst[now[worst] > 0] if len(known) else worst[:0]
        met = np.union1d(met, clean[np.union1d(_worst(now, text[clean]), wrong)])
        new = np.setdiff1d(word[met], known)
        known, negative = np.concatenate([known, new]), np.concatenate([negative, features([words[i] for i in new])])
        times = np.bincount(word[met], minlength=len(words))[known]
        both = np.concatenate([share / share.sum(), times / times.sum()]) * 5000  # both sides weigh alike
        weights = _boundary(np.concatenate([positive, negative]), np.repeat([1.0, -1.0], [len(positive), len(negative)]), both)
        machine = WordMachine((root @ weights[:-1]) @ tables, float(weights[-1]), np.zeros(5))
        rating = machine.rate(everyday)
    marks = np.concatenate([machine.marks(pa.array(texts[i:i + 500])) for i in range(0, len(texts), 500)])
    step = 4 / np.linalg.eigvalsh(marks.T @ marks)[-1]
    for _ in range(3000):  # logistic regression in which no bad word can speak for a text
        chance = 1 / (1 + np.exp(-marks @ machine.weights))
        machine.weights = machine.weights + step * (marks.T @ (toxic - chance))
        machine.weights[:4] = np.maximum(machine.weights[:4], 0)
    return machine


def train(docs: DataFrame, labels: DataFrame, most: int = 4000, longest: int = 50_000) -> WordMachine:
    """Fits on at most ``most`` labelled documents of at most ``longest`` characters, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); NULL labels and texts are left out.
    """
    sample = labelled_sample(docs, labels, most, longest)
    return fit([r.text for r in sample], [r.label for r in sample])


def toxicity(machine: WordMachine) -> Column:
    """Toxicity of the column ``text`` from 0 to 1 (higher: more likely toxic). NULL counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // SHARD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return pa.array(np.concatenate([np.zeros(0), *(machine.scores(texts[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b)]))

    return F.arrow_udf(score, "double")("text")
