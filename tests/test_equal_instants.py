"""Deliveries that arrive in the same millisecond, withdrawals and clocks that step back."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from stowline.operators.keyed import COMMIT, KeySpec
from stowline.plans import keyed_table, loads, shop
from stowline.plans.keyed_table import KeyedTable
from stowline.session import work_folder

SCHEMA = "id long, date string, v string"


def rows(df):
    return Counter(map(tuple, df.collect()))


def small_table(spark, name):
    return KeyedTable(spark, work_folder(spark, name), KeySpec("id", "date", "v"), spark.createDataFrame([], SCHEMA).schema)


def test_two_deliveries_of_one_instant_are_both_kept(spark):
    table, at = small_table(spark, "ties"), "20230131235959999"
    table.upsert(spark.createDataFrame([(1, "d", "a"), (2, "d", "a")], SCHEMA), at, 1)
    table.upsert(spark.createDataFrame([(2, "d", "b"), (3, "d", "b")], SCHEMA), at, 2)
    table.upsert(spark.createDataFrame([(2, "d", "c")], SCHEMA), at, 2)  # the second delivery written again
    later = "20230201000000000"
    assert rows(table.snapshot()) == Counter([(at, 1, "d", "a"), (later, 2, "d", "c")])
    assert table.committed_batches() == {1, 2}


def tied_folder(spark, small):
    """The shop's tables with the first five customer deliveries arriving at one time, made up for the test."""
    folder = work_folder(spark, "tied-tables")
    for name in ("customer_feed", "customer_dim"):
        shop.read(spark, small, name).write.parquet(f"{folder}/{name}.parquet")
    d = shop.read(spark, small, "deliveries").where("entity = 'customers'")
    first = [r.delivered_at for r in d.orderBy("delivered_at").limit(5).collect()]
    same = d.withColumn("delivered_at", F.when(F.col("delivered_at") <= F.lit(first[-1]), F.lit(first[0])).otherwise(F.col("delivered_at")))
    same.write.parquet(f"{folder}/deliveries.parquet")
    apart = F.when(F.col("delivered_at") == F.lit(first[0]), F.timestamp_millis(F.unix_millis("delivered_at") + F.rank().over(
        shop.Window.partitionBy("delivered_at").orderBy("batch_id")) - 1)).otherwise(F.col("delivered_at"))
    return folder, same.withColumn("delivered_at", apart)


def test_loads_of_tied_deliveries_equal_loads_a_millisecond_apart(spark, small):
    folder, apart = tied_folder(spark, small)
    other = work_folder(spark, "untied-tables")
    for name in ("customer_feed", "customer_dim"):
        shop.read(spark, small, name).write.parquet(f"{other}/{name}.parquet")
    apart.write.parquet(f"{other}/deliveries.parquet")
    assert rows(loads.load_customers_scd2(spark, folder)) == rows(loads.load_customers_scd2(spark, other))
    drop = lambda df: rows(df.drop(shop.STAMP))  # the arrival time itself differs
    want = drop(loads.load_customers_upsert(spark, other))
    assert drop(loads.load_customers_upsert(spark, folder)) == want
    assert drop(loads.resume_upsert(spark, folder, work_folder(spark, "tied-resume")).snapshot()) == want


def test_withdrawn_deliveries_never_arrived(spark):
    table = small_table(spark, "withdrawn")
    for number, batch in enumerate([[(1, "d", "a"), (2, "d", "a")], [(1, "d", "b"), (2, "d", "b"), (3, "d", "b")], [(2, "d", "c")]], 1):
        table.upsert(spark.createDataFrame(batch, SCHEMA), f"2023010{number}000000000", number)
    table.withdraw([2])
    want = Counter([("20230101000000000", 1, "d", "a"), ("20230103000000000", 2, "d", "c")])
    assert rows(table.snapshot()) == want
    table.withdraw([2, 77])
    assert rows(table.snapshot()) == want and table.committed_batches() == {1, 2, 3}
    table.upsert(spark.createDataFrame([(3, "d", "d")], SCHEMA), "20230104000000000", 4)
    assert rows(table.snapshot()) == want + Counter([("20230104000000000", 3, "d", "d")])


def test_a_withdrawn_replacement_brings_back_what_it_replaced(spark):
    table = small_table(spark, "withdrawn-replace")
    table.upsert(spark.createDataFrame([(1, "d", "a")], SCHEMA), "20230101000000000", 1)
    table.commit(spark.createDataFrame([(2, "d", "b", "insert")], f"{SCHEMA}, _op string"), "20230102000000000", "replace", 2)
    table.withdraw([2])
    assert rows(table.snapshot()) == Counter([("20230101000000000", 1, "d", "a")])


def test_a_clock_that_steps_back_changes_nothing(spark, monkeypatch):
    table = small_table(spark, "clock")
    table.upsert(spark.createDataFrame([(1, "d", "a")], SCHEMA), "20230101000000000")
    table.upsert(spark.createDataFrame([(1, "d", "b")], SCHEMA), "20230102000000000")

    class Earlier(dt.datetime):
        @classmethod
        def now(cls, tz=None):
            return cls(2001, 1, 1, tzinfo=tz)

    monkeypatch.setattr(keyed_table._dt, "datetime", Earlier)
    table.restore("20230101000000000")
    assert [r[COMMIT] for r in table.snapshot().collect()] == ["20230101000000000"]
