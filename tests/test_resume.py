"""A resumable load stopped in the middle of a write, then started again."""

from collections import Counter

from pyspark.sql import functions as F

from stowline.operators import keyed
from stowline.plans import loads, shop
from stowline.session import work_folder


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_resume_after_a_write_stopped_half_way(spark, small):
    path = work_folder(spark, "resume-test")
    table = loads.resume_upsert(spark, small, path, stop_after=2)
    done = table.committed_batches()
    order = shop.delivery_order(shop.deliveries(spark, small, "customers"))
    instant, batch_id = next((c, b) for c, b in order if b not in done)
    # The next delivery's write stopped after its rows reached storage: made-up
    # rows with that delivery's instant, but no commit record.
    stray = spark.createDataFrame([(999999, "19700101", "half written", None, None, None, None, None)],
                                  shop.CUSTOMER_TABLE)
    table._append(keyed.tag(stray, keyed.UPSERT, instant), "stopped-write")
    assert rows(table.snapshot().where(F.col("id") == 999999)) == Counter()

    resumed = loads.resume_upsert(spark, small, path)
    whole = loads.load_customers_upsert(spark, small)
    assert rows(resumed.snapshot()) == rows(whole)
    commits = len(resumed.records())
    again = loads.resume_upsert(spark, small, path)
    assert len(again.records()) == commits and rows(again.snapshot()) == rows(whole)
