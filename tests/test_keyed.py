import pytest

from stowline.operators import keyed
from stowline.operators.dedup import latest_per_key
from stowline.operators.keyed import KeySpec

LOG = "_commit_time string, _op string, id bigint, date string, v string"
SPEC = KeySpec("id", "date", ("v",))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key_ties_are_deterministic(spark):
    data = [(1, 5, "a", None), (1, 5, "b", None), (1, 4, "z", "z"), (2, None, "x", None), (2, None, None, "y")]
    df = spark.createDataFrame(data, "k bigint, o int, t1 string, t2 string")
    for parts in (1, 3, 8):
        got = rows(latest_per_key(df.repartition(parts), ["k"], ["o", "t1", "t2"]))
        assert got == [(1, 5, "b", None), (2, None, "x", None)]


def test_snapshot_rule(spark):
    log = spark.createDataFrame([
        ("001", "insert", 1, "d1", "a"), ("001", "insert", 1, "d1", "a"),   # bulk duplicates stay
        ("001", "insert", 2, "d1", "b"),
        ("002", "upsert", 2, "d1", "b2"),                                   # supersedes commit 001
        ("002", "upsert", 3, None, "n1"),
        ("003", "upsert", 3, None, "n2"),                                   # NULL partition is one value
        ("003", "delete", 4, "d2", None), ("002", "insert", 4, "d2", "gone"),
        ("004", "insert", 4, "d2", "back"),                                 # a later write after a delete
        ("002", "upsert", 1, "d9", "other partition"),                      # identity includes the partition
    ], LOG)
    got = rows(keyed.snapshot(log, SPEC))
    assert got == [("001", 1, "d1", "a"), ("001", 1, "d1", "a"), ("002", 1, "d9", "other partition"),
                   ("002", 2, "d1", "b2"), ("003", 3, None, "n2"), ("004", 4, "d2", "back")]
    once = keyed.snapshot_in_one_shuffle(log, SPEC)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows(once) == got
    assert rows(keyed.as_of(log, SPEC, "000")) == []
    assert ("002", 2, "d1", "b2") in rows(keyed.as_of(log, SPEC, "002"))
    assert rows(keyed.as_of(log, SPEC, "999")) == got


def test_upsert_replaces_even_with_older_row(spark):
    stored = spark.createDataFrame([("001", "upsert", 1, "d1", "z")], LOG)
    batch = spark.createDataFrame([(1, "d1", "a"), (1, "d1", "b")], "id bigint, date string, v string")
    log = keyed.append_log(stored, keyed.upsert_rows(batch, SPEC, "002"))
    assert rows(keyed.snapshot(log, SPEC)) == [("002", 1, "d1", "b")]


def test_overwrite_and_delete_partitions(spark):
    stored = spark.createDataFrame([("001", "insert", 1, "d1", "a"), ("001", "insert", 2, "d2", "b"),
                                    ("001", "insert", 3, None, "c")], LOG)
    snap = keyed.snapshot(stored, SPEC)
    batch = spark.createDataFrame([(9, "d1", "new"), (9, "d1", "new")], "id bigint, date string, v string")
    log = keyed.append_log(stored, keyed.overwrite_rows(batch, batch, SPEC, "002"))
    assert rows(keyed.snapshot(log, SPEC, cleared=True)) == [("001", 2, "d2", "b"), ("001", 3, None, "c"),
                                               ("002", 9, "d1", "new"), ("002", 9, "d1", "new")]
    parts = spark.createDataFrame([("d2",), (None,)], "date string")
    log2 = keyed.append_log(stored, keyed.delete_partitions_rows(parts, SPEC, "002"))
    assert rows(keyed.snapshot(log2, SPEC, cleared=True)) == [("001", 1, "d1", "a"), ("001", 3, None, "c")]
    log3 = keyed.append_log(stored, keyed.overwrite_rows(snap, batch.limit(1), SPEC, "002"))
    assert rows(keyed.snapshot(log3, SPEC, cleared=True)) == [("002", 9, "d1", "new")]
    assert rows(keyed.as_of(log3, SPEC, "001", cleared=True)) == rows(snap)


def test_fail_on_null(spark):
    batch = spark.createDataFrame([(None, "d1", "a")], "id bigint, date string, v string")
    with pytest.raises(Exception, match="NULL id"):
        keyed.fail_on_null(batch, ["id"]).collect()
    ok = spark.createDataFrame([(1, None, "a")], "id bigint, date string, v string")
    assert keyed.fail_on_null(ok, ["id"]).count() == 1
