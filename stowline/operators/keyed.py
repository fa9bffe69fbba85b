"""Keyed writes and reads over a commit log of rows.

A keyed table is a log: every write appends rows tagged with the commit instant
(``_commit_time``, 17 digits, text order is time order) and an operation
(``_op``: ``insert``, ``upsert``, ``delete`` or ``clear``). A row's identity is its record
key plus its partition value, NULL partition values forming one value.

The state of the table at an instant is a query over the log:

1. keep rows committed at or before the instant;
2. per identity, ``cut`` is the latest commit among its ``upsert`` and
   ``delete`` rows;
3. keep the non-``delete`` rows committed at or after ``cut`` (all of them
   when there is no cut).

A ``clear`` row names a partition value and no key: it does to every row of the
partition what a delete does to one identity.

So an upsert or a delete supersedes every earlier row of its identity, a bulk
insert keeps duplicates, and a write costs only the size of its own batch.
Every function here is a pure ``DataFrame -> DataFrame`` step; the stored form
lives in ``stowline.plans.keyed_table``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.columns import empty_as_null
from stowline.operators.dedup import latest_per_key

COMMIT = "_commit_time"
OP = "_op"
INSERT, UPSERT, DELETE, CLEAR = "insert", "upsert", "delete", "clear"
_PV = "_pv"
_CUT = "_cut"


@dataclass(frozen=True)
class KeySpec:
    """How rows of a keyed table are identified and ordered.

    ``key`` are the record key columns, ``partition`` the partition column (its
    value is part of the identity; empty text and NULL count as one value) and
    ``order`` the precombine columns, most significant first. Ties on ``order``
    fall to the remaining columns, so the winner is always deterministic.
    """

    key: tuple[str, ...]
    partition: str | None = None
    order: tuple[str, ...] = ()

    def __init__(self, key: str | Sequence[str], partition: str | None = None,
                 order: str | Sequence[str] = ()):
        object.__setattr__(self, "key", (key,) if isinstance(key, str) else tuple(key))
        object.__setattr__(self, "partition", partition)
        object.__setattr__(self, "order", (order,) if isinstance(order, str) else tuple(order))

    def partition_value(self) -> Column:
        """The partition value as it counts for identity."""
        if self.partition is None:
            return F.lit(None).cast("string")
        return empty_as_null(F.col(self.partition))

    def with_identity(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PV, self.partition_value())

    @property
    def identity(self) -> tuple[str, ...]:
        return (*self.key, _PV)


def _identity_join(left: DataFrame, right: DataFrame, spec: KeySpec, how: str) -> DataFrame:
    """Join two frames that both carry the identity columns, NULL-safe on all of them."""
    renamed = right.select(*[F.col(c).alias(f"_r{c}") for c in spec.identity],
                           *[c for c in right.columns if c not in spec.identity])
    cond = None
    for c in spec.identity:
        term = F.col(c).eqNullSafe(F.col(f"_r{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r{c}" for c in spec.identity])


def _uncleared(rows: DataFrame) -> DataFrame:
    """Rows (with their partition value) not committed before a later clearing of their partition."""
    cleared = (rows.where(F.col(OP) == CLEAR).groupBy(F.col(_PV).alias("_cleared"))
               .agg(F.max(F.col(COMMIT)).alias("_since")))
    joined = rows.where(F.col(OP) != CLEAR).join(cleared, F.col(_PV).eqNullSafe(F.col("_cleared")), "left")
    return joined.where(F.col("_since").isNull() | (F.col(COMMIT) >= F.col("_since"))).drop("_cleared", "_since")


def snapshot(log: DataFrame, spec: KeySpec, cleared: bool = False) -> DataFrame:
    """The current state of a log: every visible row, all columns but ``_op``.

    ``cleared`` says that the log may hold ``clear`` rows.

    The cut per identity is a grouped ``max`` (combined in each task before the
    shuffle) joined back to the log rows. An identity holding many rows makes one
    join key hot; adaptive execution splits that skewed partition, and broadcasts
    the cut side at run time when it turns out small.
    """
    rows = spec.with_identity(log)
    if cleared:
        rows = _uncleared(rows)
    # A 17-digit instant orders like its number; as a long the grouped max is a
    # hash aggregate instead of a sort-based one.
    instant = F.col(COMMIT).cast("long")
    cuts = (rows.where(F.col(OP).isin(UPSERT, DELETE))
                .groupBy(*spec.identity).agg(F.max(instant).alias(_CUT)))
    joined = _identity_join(rows, cuts, spec, "left")
    keep = (F.col(OP) != DELETE) & (F.col(_CUT).isNull() | (instant >= F.col(_CUT)))
    return joined.where(keep).select(*[c for c in log.columns if c != OP])


def snapshot_in_one_shuffle(log: DataFrame, spec: KeySpec) -> DataFrame:
    """``snapshot`` for logs without ``clear`` rows whose identities have few rows each, such as
    the versions of a dimension: an identity's rows meet in one task, so the log is read and
    shuffled once. A log that is already split by record key stays as it is."""
    instant = F.col(COMMIT).cast("long")
    cut = F.max(F.when(F.col(OP).isin(UPSERT, DELETE), instant)).over(Window.partitionBy(*spec.identity))
    rows = spec.with_identity(log).withColumn(_CUT, cut)
    keep = (F.col(OP) != DELETE) & (F.col(_CUT).isNull() | (instant >= F.col(_CUT)))
    return rows.where(keep).select(*[c for c in log.columns if c != OP])


def as_of(log: DataFrame, spec: KeySpec, instant: str, cleared: bool = False) -> DataFrame:
    """The state right after the last commit at or before ``instant``."""
    return snapshot(log.where(F.col(COMMIT) <= F.lit(instant)), spec, cleared)


def visible_commits(snap: DataFrame) -> DataFrame:
    """Distinct commit instants that still contribute rows to a snapshot."""
    return snap.select(COMMIT).distinct()


def number_in_order(df: DataFrame, order_col: str, name: str = "seq") -> DataFrame:
    """Number rows 1, 2, 3 ... in ascending order of ``order_col``.

    Meant for commit listings, whose size is the number of commits, not rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(F.col(order_col))))


def tag(batch: DataFrame, op: str, commit: str) -> DataFrame:
    """Stamp batch rows with an operation and a commit instant."""
    return batch.withColumns({COMMIT: F.lit(commit), OP: F.lit(op)})


def fail_on_null(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The batch, failing the job that reads it at the first NULL in ``columns``.

    The check runs inside the write itself, so it costs no extra pass.
    """
    checks = {c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL {c} in a keyed write")))
              .otherwise(F.col(c)) for c in columns}
    return batch.withColumns(checks)


def split_on_null(batch: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with all ``columns`` set, rows with any of them NULL)."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    return batch.where(ok), batch.where(~ok)


def precombine(batch: DataFrame, spec: KeySpec, within: Sequence[str] = ()) -> DataFrame:
    """One batch row per identity (and per ``within`` column, such as a batch id)."""
    with_id = spec.with_identity(batch)
    out = latest_per_key(with_id, [*within, *spec.identity], spec.order)
    return out.drop(_PV)


def upsert_rows(batch: DataFrame, spec: KeySpec, commit: str,
                within: Sequence[str] = ()) -> DataFrame:
    """The log rows of an upsert: the precombined batch tagged ``upsert``."""
    return tag(precombine(batch, spec, within), UPSERT, commit)


def bulk_insert_rows(batch: DataFrame, commit: str) -> DataFrame:
    """The log rows of a bulk insert: every batch row, duplicates kept."""
    return tag(batch, INSERT, commit)


def _markers(identities: DataFrame, spec: KeySpec, commit: str) -> DataFrame:
    cols = [*spec.key] + ([spec.partition] if spec.partition else [])
    return tag(identities.select(*cols).distinct(), DELETE, commit)


def delete_rows(batch: DataFrame, spec: KeySpec, commit: str) -> DataFrame:
    """Delete markers for every distinct identity named in the batch.

    Markers carry only the key and partition columns; other columns are NULL
    once they are unioned into the log.
    """
    return _markers(batch, spec, commit)


def clear_rows(partitions: DataFrame, spec: KeySpec, commit: str) -> DataFrame:
    """One marker for each partition value that the frame's rows have."""
    values = spec.with_identity(partitions).select(F.col(_PV).alias(spec.partition or "_all")).distinct()
    return tag(values, CLEAR, commit)


def overwrite_rows(cleared: DataFrame, batch: DataFrame, spec: KeySpec, commit: str) -> DataFrame:
    """Replace the partitions that ``cleared`` has rows of by the batch: a marker for
    each, plus every batch row as an insert of the same commit. With the batch itself
    as ``cleared`` only the partitions it touches are replaced, with the stored rows
    the whole table is."""
    return clear_rows(cleared, spec, commit).unionByName(bulk_insert_rows(batch, commit), allowMissingColumns=True)


def delete_partitions_rows(partitions: DataFrame, spec: KeySpec, commit: str) -> DataFrame:
    """Markers for the listed partition values.

    ``partitions`` has one column of partition values; NULL values are ignored.
    """
    values = partitions.select(F.col(partitions.columns[0]).alias(spec.partition))
    return clear_rows(values.where(F.col(spec.partition).isNotNull()), spec, commit)


def append_log(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The log with new rows appended, columns aligned by name."""
    return log.unionByName(new_rows.select(*[c for c in log.columns if c in new_rows.columns]),
                           allowMissingColumns=True)
