"""Deliveries that arrive in any order are applied in their own."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from stowline.plans import loads, shop
from stowline.session import work_folder
from stowline.streaming import deliveries as streaming
from stowline.streaming.ordering import ordered_upsert_stream


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_restarts_give_the_same_table(spark, small, seed):
    root = work_folder(spark, "ordering")
    number = F.row_number().over(Window.orderBy("delivered_at", "batch_id"))
    listed = shop.deliveries(spark, small, "customers").select("batch_id", "delivered_at", number.alias("number"))
    order = [r.number for r in listed.select("number").collect()]
    random.Random(seed).shuffle(order)
    feed = shop.read(spark, small, "customer_feed")

    def arrive(numbers):
        listed.where(F.col("number").isin(numbers)).coalesce(1).write.mode("append").parquet(f"{root}/list")

    arrive(order[:3])
    table, run = ordered_upsert_stream(spark, streaming.arrivals(spark, f"{root}/list", listed.schema), feed, root)
    run()
    ready = next(n for n in range(1, 10) if n not in order[:3]) - 1
    assert len(table.committed_batches()) == ready  # the others are held back
    arrive(order[2:])  # one arrives twice
    upsert, calls = table.upsert, []

    def failing(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped part-way")
        return upsert(*args, **kwargs)

    table.upsert = failing
    with pytest.raises(StreamingQueryException):
        run()
    table.upsert = upsert
    run()
    assert rows(table.snapshot()) == rows(loads.load_customers_upsert(spark, small))
    assert len(table.records()) == len(order)
    assert len({c.write for c in table.records()}) < len(order)  # deliveries share writes


def test_state_is_one_part_and_shuffles_keep_their_size(spark, small):
    root, parts = work_folder(spark, "ordering"), spark.conf.get("spark.sql.shuffle.partitions")
    number = F.row_number().over(Window.orderBy("delivered_at", "batch_id"))
    listed = shop.deliveries(spark, small, "customers").select("batch_id", "delivered_at", number.alias("number"))
    listed.where("number = 1").write.parquet(f"{root}/list")
    table, run = ordered_upsert_stream(spark, streaming.arrivals(spark, f"{root}/list", listed.schema), shop.read(spark, small, "customer_feed"), root)
    run()
    assert len(table.committed_batches()) == 1
    assert {r.numPartitions for r in spark.read.format("state-metadata").load(f"{root}/checkpoint").collect()} == {1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == parts
