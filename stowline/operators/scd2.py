"""Type 2 slowly changing dimensions: open, compare, close and replay loads.

A dimension row is a version of a key with business columns, a validity interval
``[effective_start_date, effective_end_date)`` and an ``is_active`` flag. A load
at time ``T`` brings at most one candidate row per key and compares it with the
key's active versions, NULL equal to NULL:

* no active version: open one from ``T`` to the open end;
* some active version differs: close each differing one at ``T`` and open a new one;
* all equal: nothing changes.

Closed versions never change, and keys absent from a load keep their versions.

``replay`` applies a whole sequence of loads in one pass. After the first load of
a key every active version of it equals that load's candidate, so a later load
opens a version exactly when its candidate differs from the previous load's
candidate. Versions opened by the loads close at the next opening; a version
that was active before the first load closes at the first load whose candidate
differs from it. That makes the replay a window over each key's candidates,
one row per load, instead of one job per load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.columns import OPEN_END, day_bucket, same_values, ts_literal
from stowline.operators.dedup import latest_per_key

ACTIVE = "is_active"
START = "effective_start_date"
END = "effective_end_date"
STAMP = "w_create_ts"
LOAD_TS = "_load_ts"


def apply_loads(active: DataFrame, candidates: DataFrame, key: str, tracked: Sequence[str],
                restamp: bool = False, bucket_from: str = "updated_date") -> DataFrame:
    """The rows that loads write to a dimension, with their operation (``_op``) and load time (``_load_ts``).

    ``candidates`` holds one row per key and load with its ``_load_ts``, ``active`` the
    versions active before them. A version that differs is closed and a new one opens; an
    equal one stays as it is. With ``restamp`` every load opens a new version, which takes
    the place of an equal one.

    Candidates are shuffled once, by key: all later steps use the same order.
    """
    cols, at = active.columns, F.col(LOAD_TS)
    by_key = Window.partitionBy(key).orderBy(LOAD_TS)
    state = F.struct(*tracked)
    needed = {*cols, *tracked, bucket_from, LOAD_TS} & set(candidates.columns)
    rows = candidates.select(*sorted(needed)).withColumns(
        {"_first": F.row_number().over(by_key) == 1, "_equal": state.eqNullSafe(F.lag(state).over(by_key))})
    if not restamp:  # a load that repeats the one before it does nothing
        rows = rows.where("_first or not _equal")
    rows = rows.withColumn("_next", F.lead(F.struct(LOAD_TS, "_equal")).over(by_key))
    # A key has few active versions.
    held = active.groupBy(F.col(key).alias("_key")).agg(F.collect_list(F.struct(*cols)).alias("_held"))
    rows = rows.join(held, (F.col(key) == F.col("_key")) & F.col("_first"), "left")

    def version(values: dict[str, Column], op: Column, when: Column) -> Column:
        return F.struct(*[values[c].alias(c) for c in cols], when.alias(LOAD_TS), op.alias("_op"))

    def ended(values: dict[str, Column], equal: Column, when: Column) -> Column:
        closed = {ACTIVE: F.lit(False), END: when, STAMP: when}
        return F.when(when.isNotNull(), version(values | closed, F.when(equal, "delete").otherwise("upsert"), when))

    def same(a: Column) -> Column:
        return same_values([a[c] for c in tracked], [F.col(c) for c in tracked])

    def held_ended(a: Column) -> Column:
        when = at if restamp else F.when(same(a), F.col("_next")[LOAD_TS]).otherwise(at)
        return ended({c: a[c] for c in cols}, same(a) & F.lit(restamp), when)

    new = {ACTIVE: F.lit(True), START: at, END: ts_literal(OPEN_END), "date": day_bucket(bucket_from), STAMP: at}
    opened = {c: new[c] if c in new else F.col(c) for c in cols}
    opens = F.lit(restamp) | ~F.col("_first") | F.coalesce(F.exists("_held", lambda a: ~same(a)), F.lit(True))
    events = F.array(F.when(opens, version(opened, F.lit("upsert"), at)),
                     F.when(opens, ended(opened, F.col("_next")["_equal"], F.col("_next")[LOAD_TS])))
    earlier = F.when(F.col("_held").isNotNull(), F.transform("_held", held_ended)).otherwise(F.array())
    return rows.select(F.explode(F.concat(events, earlier)).alias("_row")).where("_row is not null").select("_row.*")


def replay(dim: DataFrame, candidates: DataFrame, key: str, tracked: Sequence[str],
           bucket_from: str = "updated_date", restamp: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply every load in ``candidates`` to ``dim``, in order of load time.

    ``candidates`` holds at most one row per key and load: ``key``, the business
    columns and ``_load_ts``. Returns ``(dimension, writes)``: the dimension after
    the last load, and the rows each load writes, as ``apply_loads`` gives them.
    """
    writes = apply_loads(dim.where(F.col(ACTIVE)), candidates, key, tracked, restamp, bucket_from)
    last = latest_per_key(writes, [key, START], [LOAD_TS]).where(F.col("_op") != "delete")
    untouched = dim.join(writes.select(key, START).distinct(), [key, START], "left_anti")
    return untouched.select(*dim.columns).unionByName(last.select(*dim.columns)), writes


def changed_rows(stored: DataFrame, extract: DataFrame, columns: Sequence[str],
                 carry: Sequence[str] = ()) -> DataFrame:
    """Stored tuples of ``columns`` beyond their copies in the extract (multiset
    difference, NULL equal to NULL), each with its stored ``carry`` columns.

    Equal tuples are numbered on both sides, so the k-th stored copy survives
    exactly when the extract has fewer than k copies; this is ``exceptAll``
    that also keeps the stored row's other columns.
    """
    cols = list(columns)
    w = Window.partitionBy(*cols).orderBy(*[F.col(c) for c in carry]) if carry else \
        Window.partitionBy(*cols).orderBy(F.lit(1))
    left = stored.select(*cols, *carry).withColumn("_n", F.row_number().over(w))
    counts = extract.groupBy(*cols).agg(F.count(F.lit(1)).alias("_have"))
    cond = same_values([left[c] for c in cols], [counts[c] for c in cols])
    joined = left.join(counts, cond, "left")
    keep = F.col("_have").isNull() | (F.col("_n") > F.col("_have"))
    return joined.where(keep).select(*[left[c] for c in cols], *[left[c] for c in carry])
