"""Type 2 replay against a one-load-at-a-time reference written in plain Python."""

import datetime as dt
import random

from pyspark.sql import types as T

from stowline.functions.columns import OPEN_END
from stowline.operators.scd2 import LOAD_TS, changed_rows, replay

DIM = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                    T.StructField("updated_date", T.TimestampType()),
                    T.StructField("is_active", T.BooleanType()),
                    T.StructField("effective_start_date", T.TimestampType()),
                    T.StructField("effective_end_date", T.TimestampType()),
                    T.StructField("date", T.StringType()), T.StructField("w_create_ts", T.TimestampType())])
CAND = "id bigint, a string, updated_date timestamp, _load_ts timestamp"
TRACKED = ["a", "updated_date"]


def sequential(dim, loads):
    """Apply loads one at a time, exactly as the rules say."""
    dim = [dict(r) for r in dim]
    for t, cands in loads:
        for c in cands:
            act = [r for r in dim if r["id"] == c["id"] and r["is_active"]]
            differ = [r for r in act if any(r[k] != c[k] for k in TRACKED)]
            if act and not differ:
                continue
            for r in differ:
                r.update(is_active=False, effective_end_date=t, w_create_ts=t)
            dim.append(dict(id=c["id"], a=c["a"], updated_date=c["updated_date"], is_active=True,
                            effective_start_date=t, effective_end_date=OPEN_END,
                            date=c["updated_date"].strftime("%Y%m%d"), w_create_ts=t))
    return sorted((tuple(r[f] for f in DIM.fieldNames()) for r in dim), key=repr)


def test_replay_matches_sequential_loads(spark):
    rnd = random.Random(7)
    base = dt.datetime(2022, 1, 1)
    dim = []
    for k in range(1, 9):
        start = base + dt.timedelta(days=k)
        active = k % 4 != 0
        dim.append(dict(id=k, a=rnd.choice(["x", "y", None]), updated_date=start, is_active=active,
                        effective_start_date=start, effective_end_date=OPEN_END if active else start + dt.timedelta(days=1),
                        date=start.strftime("%Y%m%d"), w_create_ts=start))
    dim.append(dict(dim[1], effective_start_date=base, a="other"))  # a key with two active versions
    loads = []
    for n in range(5):
        t = dt.datetime(2023, 1, 1) + dt.timedelta(days=n)
        cands = [dict(id=k, a=rnd.choice(["x", "y", None]), updated_date=base + dt.timedelta(days=rnd.choice([k, 40])))
                 for k in rnd.sample(range(1, 12), 6)]
        loads.append((t, cands))
    dim_df = spark.createDataFrame([tuple(r[f] for f in DIM.fieldNames()) for r in dim], DIM)
    cand_df = spark.createDataFrame([(c["id"], c["a"], c["updated_date"], t) for t, cs in loads for c in cs], CAND)
    got, writes = replay(dim_df, cand_df, "id", TRACKED)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sequential(dim, loads)
    # Closed versions are written once, when they close, and never again.
    closed = [r for r in writes.collect() if not r["is_active"]]
    keys = [(r["id"], r["effective_start_date"]) for r in closed]
    assert len(keys) == len(set(keys))
    assert all(r[LOAD_TS] == r["effective_end_date"] for r in closed)


def test_changed_rows_is_multiset_difference(spark):
    stored = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (2, None, 12), (3, "c", 13)],
                                   "id bigint, v string, s int")
    extract = spark.createDataFrame([(1, "a"), (2, None), (3, "C")], "id bigint, v string")
    got = sorted(tuple(r) for r in changed_rows(stored, extract, ["id", "v"], carry=["s"]).collect())
    assert got == [(1, "a", 11), (3, "c", 13)]
