import uuid

from pyspark.sql import types as T

from stowline.operators import keyed
from stowline.operators.keyed import KeySpec
from stowline.plans.keyed_table import  KeyedTable, SelfOverwriteError, refuse_self_write

import pytest

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("date", T.StringType()),
                       T.StructField("v", T.StringType())])
SPEC = KeySpec("id", "date", ("v",))


def table(spark, scratch):
    return KeyedTable(spark, f"{scratch}/{uuid.uuid4().hex}", SPEC, SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def batch(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_commits_snapshot_and_as_of(spark, scratch):
    t = table(spark, scratch)
    t.bulk_insert(batch(spark, [(1, "20220111", "a"), (1, "20220111", "a"), (2, "", "e")]), "001")
    t.upsert(batch(spark, [(1, "20220111", "b"), (3, None, "n")]), "002")
    t.delete(batch(spark, [(3, None, None)]), "003")
    assert t.timeline() == ["001", "002", "003"]
    assert rows(t.snapshot()) == [("001", 2, "", "e"), ("002", 1, "20220111", "b")]
    assert rows(t.snapshot(as_of="001")) == [("001", 1, "20220111", "a"), ("001", 1, "20220111", "a"),
                                            ("001", 2, "", "e")]
    assert rows(t.snapshot(as_of="000")) == []
    # Partition text comes back as written, not as a number, and empty text stays empty.
    assert dict(t.snapshot().dtypes)["date"] == "string"


def test_unrecorded_write_is_invisible_and_retry_is_exact(spark, scratch):
    t = table(spark, scratch)
    t.upsert(batch(spark, [(1, "d", "a")]), "001")
    # A write that stopped before its record: rows on disk, no record.
    t._append(keyed.upsert_rows(batch(spark, [(1, "d", "half")]), SPEC, "002"), "orphan")
    assert rows(t.snapshot()) == [("001", 1, "d", "a")]
    t.upsert(batch(spark, [(1, "d", "b")]), "002")
    t.upsert(batch(spark, [(1, "d", "b")]), "002")  # the same commit written again
    assert rows(t.snapshot()) == [("002", 1, "d", "b")]


def test_restore_replace_and_compact(spark, scratch):
    t = table(spark, scratch)
    t.upsert(batch(spark, [(1, "d", "a")]), "001")
    t.upsert(batch(spark, [(1, "d", "b"), (2, "d", "c")]), "002")
    before = rows(t.snapshot(as_of="001"))
    t.restore("001", at="003")
    assert rows(t.snapshot()) == before and t.timeline() == ["001"]
    t.restore("001", at="004")
    assert rows(t.snapshot()) == before
    t.replace(batch(spark, [(5, "x", "z"), (5, "x", "z")]), "009")
    assert rows(t.snapshot()) == [("009", 5, "x", "z"), ("009", 5, "x", "z")]
    target = table(spark, scratch)
    t.compact_into(target, "010")
    assert rows(target.snapshot()) == [("010", 5, "x", "z"), ("010", 5, "x", "z")]
    with pytest.raises(SelfOverwriteError):
        t.compact_into(t, "011")
    with pytest.raises(SelfOverwriteError):
        refuse_self_write(t.data_path, t.path)


def test_committed_batches(spark, scratch):
    t = table(spark, scratch)
    t.upsert(batch(spark, [(1, "d", "a")]), "001", batch_id=7)
    assert t.committed_batches() == {7}


def test_null_key_fails_write_and_leaves_nothing(spark, scratch):
    t = table(spark, scratch)
    with pytest.raises(Exception, match="NULL id"):
        t.upsert(batch(spark, [(None, "d", "a"), (2, "d", "b")]), "001")
    assert t.records() == [] and rows(t.snapshot()) == []


def test_commits_written_after_a_restore_count_again(spark, scratch):
    t = table(spark, scratch)
    for instant, v in (("001", "a"), ("002", "b"), ("003", "c")):
        t.upsert(batch(spark, [(int(instant), "d", v)]), instant)
    t.restore("001")
    assert rows(t.snapshot()) == rows(t.snapshot(as_of="003")) == [("001", 1, "d", "a")]
    t.upsert(batch(spark, [(2, "d", "again")]), "002")
    assert rows(t.snapshot()) == [("001", 1, "d", "a"), ("002", 2, "d", "again")]


def test_replace_removes_all_commits_whatever_their_instant(spark, scratch):
    t = table(spark, scratch)
    t.upsert(batch(spark, [(1, "d", "a")]), "001")
    t.upsert(batch(spark, [(2, "d", "late")]), "009")
    t.replace(batch(spark, [(5, "x", "z")]), "005")
    assert rows(t.snapshot()) == [("005", 5, "x", "z")] and rows(t.snapshot(as_of="001")) == []


def test_missing_data_is_an_error(spark, scratch):
    t = table(spark, scratch)
    t.upsert(batch(spark, [(1, "d", "a")]), "001")
    gone = KeyedTable(spark, t.path, SPEC, SCHEMA)
    type(gone).data_path, kept = property(lambda self: f"{self.path}/nowhere"), type(gone).data_path
    try:
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            gone.snapshot()
    finally:
        type(gone).data_path = kept


def test_writes_add_only_the_change_to_a_stored_log(spark, scratch):
    stored = batch(spark, [(i, f"d{i % 5}", "old") for i in range(50)])
    t = KeyedTable(spark, f"{scratch}/{uuid.uuid4().hex}", SPEC, SCHEMA, base=keyed.bulk_insert_rows(stored, "001"))
    t.upsert(batch(spark, [(1, "d1", "new"), (2, "d2", "new")]), "002")
    written = spark.read.parquet(t.data_path)
    assert written.count() == 2 and {r[0] for r in written.select("_partition").distinct().collect()} == {"d1", "d2"}
    t.overwrite_partitions(batch(spark, [(7, "d3", "only")]), "003")
    assert spark.read.parquet(t.data_path).count() == 4  # one marker and one row
    assert t.snapshot().count() == 41 and t.snapshot(as_of="001").count() == 50
    t.restore("001")
    assert rows(t.snapshot()) == rows(t.snapshot(as_of="001"))


def test_plans_do_not_grow_with_the_number_of_commits(spark, scratch):
    def plan(commits):
        t = table(spark, scratch)
        log = keyed.tag(batch(spark, [(1, "d", "a")]), keyed.UPSERT, "001")
        t.commit_many(log, [(f"{n:03}", n) for n in range(1, commits + 1)], "upsert")
        assert rows(t.snapshot()) == [("001", 1, "d", "a")]
        return t.log()._jdf.queryExecution().optimizedPlan().toString()
    few, many = plan(2), plan(400)
    assert "LocalRelation" in many and len(many) < len(few) + 100
