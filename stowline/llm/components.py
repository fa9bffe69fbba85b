"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.stored import stored


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a``-``b`` of one task as fewer links with the same components: each value to its component's least."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    least = np.arange(len(values))
    while True:
        before = least.copy()
        low = np.minimum(least[left], least[right])
        np.minimum.at(least, least[left], low)
        np.minimum.at(least, least[right], low)
        least = least[least]
        if (least == before).all():
            other = np.flatnonzero(least != np.arange(len(values)))
            return values[other], values[least[other]]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node in ``links`` (longs ``a`` and ``b``).

    Alternates two steps until the links no longer change: each node's larger
    neighbours are linked to its least neighbour, then its smaller ones are. Every
    step replaces links one for one, so the graph never grows, and a node with
    very many links is only ever met in a grouped minimum and a join, both of
    which Spark splits.
    """
    links = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "components")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        joined = larger.join(least, "u")
        smaller = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v")
        links = stored(smaller.union(least.select("u", "least")).distinct(), "components")
