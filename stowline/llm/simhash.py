"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set. Two fingerprints that differ in at most
``max_distance`` bits always have a value in the middle that is within half
that distance of both, so every fingerprint stands for all values within half
the distance and those that meet on a value are linked.

The shuffle does not carry the 2,081 values of a fingerprint one by one. It deals
them out by their leading bits: a fingerprint goes once to each lead that its
values can have, and the task for a lead makes the values under it. The number of
leads grows with the number of fingerprints, so a task's share does not.

NULL and blank texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from functools import cache
from itertools import chain, combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.components import components, local_components
from stowline.llm.stored import content_key, keep_rows, stored

BITS = 64
SEED = 42
#: Fingerprints that share a lead, on average, before another leading bit is used.
PER_LEAD = 256
#: Values made at once inside a task; larger groups are split by further bits.
VALUES_AT_ONCE = 4_000_000


def _shingle_hashes(text: bytes, shingle: int):
    words = text.lower().split()  # on bytes: A-Z only, and ASCII white space only
    if len(words) < shingle:
        words, shingle = [b" ".join(words)] if words else [], 1
    shifted = (words[i:] for i in range(shingle))
    return map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))


def fingerprint_texts(texts: list[bytes | None], shingle: int) -> np.ndarray:
    """The fingerprints of ``texts`` as unsigned 64-bit integers."""
    sizes = np.zeros(len(texts), np.int64)

    def counted(i: int, text: bytes | None) -> np.ndarray:
        found = np.fromiter(_shingle_hashes(text or b"", shingle), np.uint64)
        sizes[i] = len(found)
        return found

    hashes = np.concatenate([np.zeros(0, np.uint64), *(counted(i, t) for i, t in enumerate(texts))])
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Eight counters of a byte each share a word, so a run holds 255 hashes at most.
    ends = np.cumsum(sizes[full])
    runs = -(-sizes[full] // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(ends - sizes[full], runs) + 255 * within
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(counts, first_run, axis=0, dtype=np.int64)
        for lane in range(8):
            out[full] |= (2 * ones[:, lane] > sizes[full]).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``content`` (key of the text) and ``fingerprint`` (64 bits as a long) for every row."""

    def of_texts(texts: pa.Array) -> pa.Array:
        parts = [fingerprint_texts(texts[i:i + 500].to_pylist(), shingle) for i in range(0, len(texts), 500)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    fingerprint = F.arrow_udf(of_texts, "long")
    return docs.select("doc_id", content_key().alias("content"),
                       fingerprint(F.col("text").cast("binary")).alias("fingerprint"))


@cache
def flips(bits: int, most: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with at most ``most`` bits set."""
    masks = chain.from_iterable(combinations(range(bits), n) for n in range(most + 1))
    return np.array([sum(1 << b for b in mask) for mask in masks], np.uint64)


def meetings(prints: np.ndarray, left: np.ndarray, bits: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a value under one lead.

    ``left`` says how many of the lowest ``bits`` bits each may still flip. All
    that meet on a value are linked to the first of them, not to each other.
    """
    values = sum(int((left == n).sum()) * sum(comb(bits, i) for i in range(n + 1)) for n in range(int(left.max()) + 1))
    if values > VALUES_AT_ONCE and bits > 4:
        found = []
        own = (prints >> np.uint64(bits - 4)) & np.uint64(15)
        for lead in range(16):
            after = left - np.bitwise_count(own ^ np.uint64(lead)).astype(left.dtype)
            if (near := after >= 0).sum() > 1:
                found.append(meetings(prints[near], after[near], bits - 4, distance))
        pairs = [np.concatenate(side) for side in zip(*found)] if found else [prints[:0], prints[:0]]
        return local_components(*pairs)
    made, owner = [], []
    low = prints & np.uint64((1 << bits) - 1)
    for n in range(int(left.max()) + 1):
        own = np.flatnonzero(left == n)
        masks = flips(bits, n)
        made.append((low[own, None] ^ masks).ravel())
        owner.append(np.repeat(own, len(masks)))
    made = np.concatenate(made)
    ordered = np.sort(made)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return prints[:0], prints[:0]
    at = np.minimum(np.searchsorted(shared, made), len(shared) - 1)
    hit = np.flatnonzero(shared[at] == made)
    who, at = np.concatenate(owner)[hit], at[hit]
    first = np.full(len(shared), len(prints))
    np.minimum.at(first, at, who)
    a, b = prints[who], prints[first[at]]
    true = (a != b) & (np.bitwise_count(a ^ b) <= distance)
    return local_components(a[true], b[true])


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits, directly or by others."""
    if max_distance % 2 or not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be 0, 2, 4 or 6")
    half = max_distance // 2
    lead_bits = min(32, max(0, (prints.count() // PER_LEAD).bit_length()))
    masks = F.lit([int(m) for m in flips(lead_bits, half)])
    own = F.shiftrightunsigned("fingerprint", BITS - lead_bits) if lead_bits else F.lit(0)
    dealt = (prints.select("fingerprint", own.cast("long").alias("own"), F.explode(masks).alias("mask"))
             .select("fingerprint", F.col("own").bitwiseXOR(F.col("mask")).alias("lead"), F.bit_count("mask").alias("used")))

    def meet(group: pa.Table) -> pa.Table:
        own = group["fingerprint"].to_numpy().view(np.uint64)
        a, b = meetings(own, half - group["used"].to_numpy().astype(np.int64), BITS - lead_bits, max_distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("lead").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``content``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included; it is NULL only where no linked row has a doc_id.
    """
    rows = stored(fingerprints(docs, shingle), "simhash-rows")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-prints")
    joined = prints.join(components(links(prints, max_distance)), F.col("fingerprint") == F.col("node"), "left")
    joined = joined.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = stored(joined.join(least, "root").select("fingerprint", "component_id", "root"), "simhash-classes")
    return rows.join(classes, "fingerprint").select("doc_id", "content", "fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id, then the smallest content key."""
    groups = near_duplicates(docs, shingle, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "content")).alias("first")
    return keep_rows(docs, groups.groupBy("root").agg(first).select("first.doc_id", "first.content"), content_key())
