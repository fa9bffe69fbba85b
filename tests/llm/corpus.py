"""Small corpora for the tests. All texts are made up for the test."""

import random

VOCABULARY = "the of and red blue tree house river stone cloud winter market garden window letter music".split()


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + (str(rng.randrange(40)) if rng.random() < 0.5 else "") for _ in range(n))


def odd_rows(seed: int = 5, n: int = 60) -> list[tuple]:
    """(doc_id, text) with NULLs, blanks, copies, near copies, repeated ids and rows and one very long text."""
    rng = random.Random(seed)
    texts = [words(rng, rng.randrange(3, 120)) for _ in range(n)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i] + " extra") for i in range(20)]
    rows += [(200 + i, texts[i % 3].replace(" ", "  \n", 2)) for i in range(15)]
    rows += [(3, texts[3]), (3, "another text under a used id"), (None, "no id"), (None, texts[1]), (300, None), (301, None), (302, ""),
             (303, " \t\n "), (304, "One"), (305, "one ONE one"), (306, "Café naïve ÉTÉ don't 12ab!!x"), (307, words(rng, 30_000))]
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    extra = "fingerprint string, digest string, component_id string, first string, overlap string, shard string, sequence_id string, _key string"
    return spark.createDataFrame([(*r, *"abcdefgh") for r in rows], f"doc_id long, text string, {extra}").repartition(5)
