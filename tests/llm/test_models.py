"""The quality and toxicity models on made-up texts, held-out rows and plain formulas."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus import frame, odd_rows, words
from stowline.llm import queries
from stowline.llm.quality import drop_bad_documents, fit, forward_backward, quality
from stowline.llm.toxicity import DECAY, SPAN, _landmark_tables, rate_words, toxicity
from stowline.llm.toxicity import fit as fit_words


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(1)
    counts = np.array([3, 1, 5])
    first = np.array([0, 3, 4])
    scores, turns = rng.normal(size=(9, 2)), rng.normal(size=(2, 2))
    chance, expected = forward_backward(scores, turns, first, counts)
    want, pairs = np.zeros((9, 2)), np.zeros((2, 2))
    for start, n in zip(first, counts):
        paths = list(itertools.product((0, 1), repeat=int(n)))
        weight = np.array([np.exp(sum(scores[start + i, s] for i, s in enumerate(p)) + sum(turns[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            for i, s in enumerate(path):
                want[start + i, s] += share
            for a, b in zip(path, path[1:]):
                pairs[a, b] += share
    assert np.allclose(chance, want) and np.allclose(expected, pairs)


def made_up_pages(n):
    rng = random.Random(9)
    good = [(". ".join(words(rng, 12) for _ in range(6)) + ".\n") * 2 for _ in range(n)]
    bad = [words(rng, 12) + "\n" + " | ".join(words(rng, 1) + "%%%" for _ in range(60)) for _ in range(n)]
    return good, bad


def test_quality_of_any_rows(spark):
    good, bad = made_up_pages(60)
    field = fit([t.encode() for t in good[:40] + bad[:40]], [1] * 40 + [0] * 40)
    rows = [(i, t) for i, t in enumerate(good[40:] + bad[40:])]
    docs = frame(spark, rows)
    assert {r.doc_id for r in drop_bad_documents(docs, field).collect()} == set(range(20))
    scores = frame(spark, odd_rows()).select(quality(field).alias("s")).collect()
    assert len(scores) == len(odd_rows()) and all(0 <= r.s <= 1 for r in scores)
    assert drop_bad_documents(docs.limit(0), field).columns == docs.columns
    assert drop_bad_documents(docs.limit(0), fit([], [])).count() == 0


def plain_kernel(a, b):
    def parts(w):
        found = {}
        for i, j, k in itertools.combinations(range(len(w)), 3):
            if k - i < SPAN:
                found.setdefault(w[i] + w[j] + w[k], []).append(DECAY ** (k - i))
        return found
    own, other = parts(a), parts(b)
    norm = sum(x * x for v in own.values() for x in v) ** 0.5
    whole = sum(sum(v) ** 2 for v in other.values()) ** 0.5
    return sum(sum(v) * sum(other.get(u, ())) for u, v in own.items()) / norm / whole


def test_ratings_equal_the_string_kernel():
    some = ["banana", "bandana", "cabana", "window"]
    got = rate_words(pa.array(["ba.na-na", "bxanana", "widow"]), _landmark_tables(some))
    for i, a in enumerate(["banana", "bxanana", "widow"]):
        assert np.allclose(got[:, i], [plain_kernel(a, b) for b in some], atol=1e-5)


def test_insults_are_found_through_gaps_and_extra_letters(spark):
    rng = random.Random(7)
    insults = ["blockhead", "numbskull", "dimwit"]  # mild ones, for the test
    rude = lambda: ". ".join(f"{words(rng, 6)} {rng.choice(insults)} {words(rng, 4)}" for _ in range(4))
    texts = [words(rng, 40) for _ in range(120)] + [rude() for _ in range(60)]
    machine = fit_words(texts, [0] * 120 + [1] * 60)
    rows = [(1, "a blocckhead and a numb.skull and a dimxwit"), (2, "a b l o c k h e a d, a numbskkull and a di-mwit"), (3, words(rng, 50)), (4, None), (5, "")]
    got = {r.doc_id: r.s for r in frame(spark, rows).select("doc_id", toxicity(machine).alias("s")).collect()}
    assert got[1] > 0.5 < got[2] and max(got[3], got[4], got[5]) < 0.5
    assert all(0 <= r.s <= 1 for r in frame(spark, odd_rows()).select(toxicity(fit_words([], [])).alias("s")).collect())


@pytest.mark.parametrize("query, label, least", [(queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    held = query(spark, folder).where("held_out").join(labels.where("label is not null"), "doc_id")
    right = held.select(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("share"), F.count("*").alias("n")).first()
    assert right.n > 300 and right.share >= least
