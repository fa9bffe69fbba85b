"""Keep one row per key: the greatest by an ordering, with a total tie rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest.

    Ties on ``order`` are broken by the remaining columns, so the winner never
    depends on row order or on how the input is split. Values compare with NULL
    lowest and text by code point (Spark orders UTF-8 bytes, which is code point
    order). This is one grouped ``max`` over a struct, so each task combines its
    own rows before the shuffle: a key holding a large share of the rows costs
    one row per task, not one task for the whole key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in (*order, *rest)])
    return (df.groupBy(*keys)
              .agg(F.max(ranked).alias(_WINNER))
              .select(*keys, f"{_WINNER}.*")
              .select(*df.columns))


def distinct_count(df: DataFrame, groups: Sequence[str], column: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` per ``groups``, in two stages.

    Distinct (groups, column) pairs are shuffled on all of those columns, so a
    group holding a large share of the rows is spread over many tasks; the
    per-group count is then combined in each task before the final shuffle.
    """
    pairs = df.select(*groups, column).where(F.col(column).isNotNull()).distinct()
    return pairs.groupBy(*groups).agg(F.count(F.lit(1)).alias(name))
