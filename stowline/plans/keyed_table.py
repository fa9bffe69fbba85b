"""A keyed, partitioned Parquet table with commits, as-of reads and restores.

Layout under the table path::

    data/_partition=<value>/part-*.parquet     log rows of every commit
    _commits/_write=<write id>/part-*.json      commit records of one write job

Log rows (see ``stowline.operators.keyed``) carry their commit instant and the
id of the write job that made them. A write job first appends its rows, then
writes the records of the commits it made. Readers only see rows whose (commit,
write id) pair has a record, so a job that stopped half-way is never visible,
and a retried job (a new write id) replaces the records of the same instants:
each commit becomes visible exactly once, whatever the number of attempts. An
instant names one commit: of two deliveries that arrive in the same millisecond, the
second takes the next free one. A job may write a whole backlog of commits, each with
its own instant and record, at the cost of one write.

The partition value is kept in the data files as well as in the folder name,
so text such as ``'20220111'`` or an empty string comes back exactly as written.
An upsert costs only the size of its batch and never rewrites a file it reads;
reads grow with history until the snapshot is compacted into a new table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.functions.columns import empty_as_null, instant_of, timestamp_of
from stowline.operators import keyed
from stowline.operators.keyed import COMMIT, OP, KeySpec

PART = "_partition"
WRITE = "_write"
_RECORD_SCHEMA = T.StructType([
    T.StructField(COMMIT, T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("restored_to", T.StringType()),
    T.StructField("recorded_at", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField(WRITE, T.StringType()),
])


@dataclass(frozen=True)
class Commit:
    """One entry of a table's commit record."""

    instant: str
    operation: str
    write: str
    batch_id: int | None = None
    restored_to: str | None = None
    recorded_at: str = ""
    number: int = 0  # counts the table's write jobs; clocks may step back


class SelfOverwriteError(ValueError):
    """A write would replace data that its own input reads."""


def _missing_path(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def now_instant() -> str:
    """The current UTC time as a 17-digit instant."""
    return instant_of(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))


CLEARING = ("insert_overwrite", "insert_overwrite_table", "delete_partition")


class KeyedTable:
    """A keyed table at ``path`` with user columns ``schema`` and keys ``spec``.

    ``base`` is a commit log that already exists elsewhere, such as the files of a
    table written by another loader. It is read where it lies, as the table's
    earliest commits; writes only ever add files under ``path``. Without ``folders``
    the files are not split by partition value, which suits tables whose small commits
    touch many values and whose readers want them all. Without ``gather`` the rows of a
    partition value are not brought together before a write, which saves a shuffle where
    values are few, such as years: each task then adds one file to each.
    """

    def __init__(self, spark: SparkSession, path: str, spec: KeySpec, schema: T.StructType,
                 base: DataFrame | None = None, folders: bool = True, gather: bool = True):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.schema = T.StructType([f for f in schema.fields if f.name not in (COMMIT, OP)])
        self.base = base
        self.folders = folders
        self.gather = gather and folders

    # ------------------------------------------------------------------ layout
    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def records_path(self) -> str:
        return f"{self.path}/_commits"

    def _file_schema(self) -> T.StructType:
        fields = [T.StructField(COMMIT, T.StringType()), T.StructField(OP, T.StringType())]
        fields += list(self.schema.fields)
        fields += [T.StructField(WRITE, T.StringType()), T.StructField(PART, T.StringType())]
        return T.StructType(fields)

    def log_columns(self) -> list[str]:
        return [COMMIT, OP, *self.schema.fieldNames()]

    # ----------------------------------------------------------------- records
    def records(self) -> list[Commit]:
        """Every record in the order it was written, repeated writes of a commit included."""
        try:
            rows = self.spark.read.schema(_RECORD_SCHEMA).json(self.records_path).collect()
        except AnalysisException as exc:
            if _missing_path(exc):
                return []
            raise
        found = [Commit(r[COMMIT], r["operation"], r[WRITE], r["batch_id"], r["restored_to"], r["recorded_at"] or "",
                        r["number"] or 0) for r in rows]
        return sorted(found, key=lambda c: (c.number, c.recorded_at, c.instant))

    def _state(self, known: Sequence[Commit] | None = None) -> tuple[list[Commit], str | None]:
        """The commits readers see, in time order, and the instant up to which the base log counts.

        Replaces and restores undo what was written before them, whatever its
        instant, and nothing that was written later. A withdrawn delivery counts as if
        it had never arrived: what it had undone or replaced is back. ``known`` are the
        records so far, if already read.
        """
        live: dict[str, Commit] = {}
        base_until = "9" * 17 if self.base is not None else None
        records = self.records() if known is None else known
        withdrawn = {rec.batch_id: at for at, rec in enumerate(records) if rec.operation == "withdraw"}
        for at, rec in enumerate(records):
            if rec.operation == "withdraw" or at < withdrawn.get(rec.batch_id, 0):
                continue
            if rec.operation == "restore":
                live = {k: c for k, c in live.items() if k <= rec.restored_to}
                base_until = base_until and min(base_until, rec.restored_to)
            elif rec.operation == "replace":
                live, base_until = {rec.instant: rec}, None
            else:
                live[rec.instant] = rec
        return [live[k] for k in sorted(live)], base_until

    def live_commits(self, as_of: str | None = None) -> list[Commit]:
        """Commits written to this table that readers see, up to ``as_of``."""
        return [c for c in self._state()[0] if as_of is None or c.instant <= as_of]

    def committed_batches(self, known: Sequence[Commit] | None = None) -> set[int]:
        """Batch ids of deliveries already dealt with: committed and still live, or withdrawn.

        ``known`` are the records so far, if already read.
        """
        records = self.records() if known is None else known
        withdrawn = {c.batch_id for c in records if c.operation == "withdraw"}
        return withdrawn | {c.batch_id for c in self._state(records)[0] if c.batch_id is not None}

    def _record(self, commits: Sequence[Commit], write: str, known: Sequence[Commit] | None = None) -> None:
        """Make a write's commits visible; ``known`` are the records so far, if already read."""
        at = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        number = 1 + max((c.number for c in (self.records() if known is None else known)), default=0)
        rows = pa.table({COMMIT: [c.instant for c in commits], "operation": [c.operation for c in commits],
                         "batch_id": pa.array([c.batch_id for c in commits], pa.int64()),
                         "restored_to": pa.array([c.restored_to for c in commits], pa.string()),
                         "recorded_at": [at] * len(commits), "number": [number] * len(commits)})
        rec = self.spark.createDataFrame(rows)  # from Arrow, so no Python worker has to start
        rec.coalesce(1).write.json(f"{self.records_path}/{WRITE}={write}")

    # -------------------------------------------------------------------- read
    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self._file_schema()).select(*self.log_columns())

    def log(self, as_of: str | None = None, partitions: Sequence[str | None] | None = None,
            partition_range: tuple[str, str] | None = None) -> DataFrame:
        """The committed log rows, optionally pruned to some partition folders."""
        live, base_until = self._state()
        live = [c for c in live if as_of is None or c.instant <= as_of]
        parts = []
        if live:
            # A missing data folder is an error here: its commits are on record.
            df = self.spark.read.schema(self._file_schema()).parquet(self.data_path)
            # The plain range reaches the scan; the exact pairs follow in a join, whose plan does not grow with them.
            df = df.where(F.col(COMMIT).between(live[0].instant, live[-1].instant))
            pairs = pa.table({COMMIT: [c.instant for c in live], WRITE: [c.write for c in live]})
            df = df.join(self.spark.createDataFrame(pairs), [COMMIT, WRITE], "left_semi")
            parts.append(self._pruned(df, F.col(PART) if self.folders else self.spec.partition_value(), partitions, partition_range))
        if base_until is not None:
            df = self.base.where(F.col(COMMIT) <= min(base_until, as_of or base_until))
            parts.append(self._pruned(df, self.spec.partition_value(), partitions, partition_range))
        out = [p.select(*self.log_columns()) for p in parts]
        return self._empty() if not out else out[0] if len(out) == 1 else out[0].unionByName(out[1])

    @staticmethod
    def _pruned(df: DataFrame, value: Column, partitions: Sequence[str | None] | None,
                partition_range: tuple[str, str] | None) -> DataFrame:
        if partition_range is not None:
            df = df.where(value.between(*partition_range))
        if partitions is not None:
            vals = [p for p in partitions if p is not None]
            cond = value.isin(vals) if vals else F.lit(False)
            if any(p is None for p in partitions):
                cond = cond | value.isNull()
            df = df.where(cond)
        return df

    def snapshot(self, as_of: str | None = None, **prune) -> DataFrame:
        """The table's current rows (or as of an instant), all columns but ``_op``."""
        cleared = any(c.operation in CLEARING for c in self.live_commits(as_of))
        return keyed.snapshot(self.log(as_of, **prune), self.spec, cleared)

    def timeline(self) -> list[str]:
        """Instants of the live data commits written to this table, in time order."""
        return [c.instant for c in self.live_commits()]

    # ------------------------------------------------------------------- write
    def free_instants(self, deliveries: Sequence[tuple[str, int | None]],
                      known: Sequence[Commit] | None = None) -> list[tuple[str, int | None]]:
        """(instant, batch id) of each delivery; if another delivery holds an instant, the next free one.

        ``known`` are the records so far, if already read.
        """
        holders = {c.instant: c.batch_id for c in (self.records() if known is None else known) if c.operation != "withdraw"}
        placed = []
        for instant, batch_id in deliveries:
            while batch_id is not None and holders.get(instant, batch_id) != batch_id:
                instant = instant_of(timestamp_of(instant) + _dt.timedelta(milliseconds=1))
            holders[instant] = batch_id
            placed.append((instant, batch_id))
        return placed

    def _append(self, rows: DataFrame, write: str) -> None:
        present = set(rows.columns)
        types = {f.name: f.dataType for f in self._file_schema().fields}
        cols = [F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c)
                for c in self.log_columns()]
        part = F.col(self.spec.partition) if self.spec.partition and self.folders else F.lit(None)
        out = rows.select(*cols).withColumns({
            WRITE: F.lit(write), PART: empty_as_null(part.cast("string"))})
        # rebalance: about one file per partition value, with hot partition
        # values split by adaptive execution instead of landing in one task.
        # The default output committer publishes task files only at job commit,
        # so a task retried after a lost executor never leaves a second copy.
        # Without folders there is nothing to gather, and rows stay as they come.
        (out.hint("rebalance", PART) if self.gather else out).write.mode("append").partitionBy(PART).parquet(self.data_path)

    def commit(self, rows: DataFrame, instant: str, operation: str,
               batch_id: int | None = None, publish: bool = True) -> Commit:
        """Write one commit of log rows (the log's columns, ``_op`` included).

        If another delivery holds ``instant``, the commit takes the next free one.
        Without ``publish`` no reader sees it until it is given to ``publish``.
        """
        known = self.records()
        [(instant, _)] = self.free_instants([(instant, batch_id)], known)
        made = Commit(instant, operation, uuid.uuid4().hex, batch_id)
        self._append(rows.withColumn(COMMIT, F.lit(instant)), made.write)
        if publish:
            self._record([made], made.write, known)
        return made

    def publish(self, *commits: Commit) -> None:
        """Let readers see commits that one job wrote without ``publish``."""
        if commits:
            self._record(commits, commits[0].write)

    def commit_many(self, rows: DataFrame, commits: Sequence[tuple[str, int | None]],
                    operation: str, publish: bool = True) -> list[Commit]:
        """Write a backlog of commits in one job; ``rows`` carry their ``_commit_time``.

        ``commits`` lists (instant, batch id) in arrival order, no instant twice. Each
        gets its own record, so snapshots and as-of reads are exactly those of one
        write per commit.
        """
        if len({c for c, _ in commits}) < len(commits):
            raise ValueError("two commits of a backlog share an instant")
        write = uuid.uuid4().hex
        self._append(rows, write)
        recs = [Commit(c, operation, write, b) for c, b in commits]
        if publish:
            self._record(recs, write)
        return recs

    def withdraw(self, batch_ids: Sequence[int]) -> None:
        """Take back deliveries: the table reads as if they had never arrived.

        Everything other deliveries wrote stays, before and after them. Deliveries that
        are not in the table, or no longer, are ignored.
        """
        held = {c.batch_id: c for c in self.live_commits()}
        found = [Commit(held[b].instant, "withdraw", "", b) for b in batch_ids if b in held]
        if found:
            self._record(found, uuid.uuid4().hex)

    def upsert(self, batch: DataFrame, instant: str | Sequence[tuple[str, int | None]], batch_id: int | None = None,
               publish: bool = True) -> Commit | list[Commit]:
        """Precombine the batch and let it supersede its identities. A NULL key or
        NULL ordering value fails the write, which then leaves no visible rows.

        For several deliveries at once ``instant`` lists the (instant, batch id) of each, and
        the rows carry their ``_commit_time``; each becomes a commit, as in ``commit_many``.
        """
        checked = keyed.fail_on_null(batch, [*self.spec.key, *self.spec.order[:1]])
        if not isinstance(instant, str):
            rows = keyed.precombine(checked, self.spec, within=[COMMIT])
            return self.commit_many(rows.withColumn(OP, F.lit(keyed.UPSERT)), instant, "upsert", publish)
        return self.commit(keyed.upsert_rows(checked, self.spec, instant), instant, "upsert", batch_id, publish)

    def bulk_insert(self, batch: DataFrame, instant: str, batch_id: int | None = None) -> Commit:
        """Append every batch row, duplicates kept; a NULL key fails the write."""
        checked = keyed.fail_on_null(batch, self.spec.key)
        return self.commit(keyed.bulk_insert_rows(checked, instant), instant, "bulk_insert", batch_id)

    def delete(self, batch: DataFrame, instant: str) -> Commit:
        return self.commit(keyed.delete_rows(batch, self.spec, instant), instant, "delete")

    def overwrite_partitions(self, batch: DataFrame, instant: str) -> Commit:
        return self.commit(keyed.overwrite_rows(batch, batch, self.spec, instant), instant, "insert_overwrite")

    def overwrite_table(self, batch: DataFrame, instant: str) -> Commit:
        return self.commit(keyed.overwrite_rows(self.log(), batch, self.spec, instant), instant, "insert_overwrite_table")

    def delete_partitions(self, partitions: DataFrame, instant: str) -> Commit:
        return self.commit(keyed.delete_partitions_rows(partitions, self.spec, instant), instant, "delete_partition")

    def replace(self, batch: DataFrame, instant: str) -> Commit:
        """Full refresh: the table becomes exactly the batch and earlier commits are
        no longer readable. Their files stay until the table's owner removes them."""
        checked = keyed.fail_on_null(batch, self.spec.key)
        return self.commit(keyed.bulk_insert_rows(checked, instant), instant, "replace")

    def restore(self, instant: str, at: str | None = None) -> Commit:
        """Undo every commit after ``instant``. The undo is recorded at ``at`` (now by
        default); what is written after it counts again, whatever its instant."""
        write = uuid.uuid4().hex
        rec = Commit(at or now_instant(), "restore", write, None, instant)
        self._record([rec], write)
        return rec

    def compact_into(self, target: KeyedTable, instant: str) -> Commit:
        """Write this table's snapshot as a single bulk-insert commit of ``target``."""
        if target.path == self.path:
            raise SelfOverwriteError(f"{self.path} cannot be compacted into itself")
        return target.commit(keyed.bulk_insert_rows(self.snapshot(), instant), instant, "bulk_insert")

    def copy_without(self, keys: DataFrame, target: KeyedTable) -> None:
        """Write all commits of this table to ``target``, at their instants, without the rows whose record key is in ``keys``.

        Every read of ``target`` then gives what this table gives, less those keys, and none
        of its files holds them. This table's own files are its owner's to remove.
        """
        refuse_self_write(self.path, target.path)
        log, made = self.log(), {c.instant: c for c in self.live_commits()}
        instants = {r[0] for r in log.select(COMMIT).distinct().collect()}  # one for each commit
        kept = log.join(keys.select(*self.spec.key).distinct(), list(self.spec.key), "left_anti")
        write = uuid.uuid4().hex
        target._append(kept, write)
        records = []
        for instant in sorted(instants | set(made)):
            old = made.get(instant)
            # What a replacement undid is not copied, so its rows count as an insert.
            operation = "bulk_insert" if old is None or old.operation == "replace" else old.operation
            records.append(Commit(instant, operation, write, old.batch_id if old else None))
        target._record(records, write)


def in_parts(deliveries: Sequence, parts: int = 4) -> list[Sequence]:
    """Waiting deliveries in order, cut into at most ``parts`` runs that are written one after another.

    The number of jobs does not grow with the backlog, and a stop repeats one run at most.
    """
    size = max(1, -(-len(deliveries) // parts))
    return [deliveries[at:at + size] for at in range(0, len(deliveries), size)]


def refuse_self_write(source: str, target: str) -> None:
    """Refuse to write a table at ``target`` from data at ``source`` if one lies in the other."""
    def bare(p: str) -> str:
        return p.split("://", 1)[-1].removeprefix("file:").rstrip("/") + "/"
    if bare(source).startswith(bare(target)) or bare(target).startswith(bare(source)):
        raise SelfOverwriteError(f"{target} is read by the data written into it")


@dataclass(frozen=True)
class KeyedSource:
    """A keyed table's rows, now or as of an instant, as the source of an ingestion job."""

    table: KeyedTable
    as_of: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.snapshot(self.as_of)


@dataclass(frozen=True)
class KeyedSink:
    """Writes a job's rows to a keyed table as one commit.

    ``operation`` is a write of ``KeyedTable`` that takes a batch and an instant:
    ``upsert``, ``bulk_insert``, ``delete``, ``replace``, ``overwrite_partitions`` or
    ``overwrite_table``. An upsert of several deliveries takes a list as ``instant``, as in
    ``KeyedTable.upsert``.
    """

    table: KeyedTable
    instant: str | Sequence[tuple[str, int | None]]
    operation: str = "upsert"
    batch_id: int | None = None

    def __post_init__(self) -> None:
        if self.operation not in ("upsert", "bulk_insert", "delete", "replace", "overwrite_partitions", "overwrite_table"):
            raise ValueError(f"unknown operation {self.operation!r}")

    def write(self, df: DataFrame) -> None:
        getattr(self.table, self.operation)(df, self.instant)

    def stage(self, df: DataFrame) -> Callable[..., None]:
        """Upsert ``df`` so that readers see it once the returned function is called.

        Of several deliveries, those whose batch ids the function is given stay hidden.
        """
        if self.operation != "upsert":
            raise ValueError(f"{self.operation} cannot be held back")
        made = self.table.upsert(df, self.instant, self.batch_id, publish=False)
        commits = made if isinstance(made, list) else [made]
        return lambda withheld=(): self.table.publish(*[c for c in commits if c.batch_id not in withheld])
