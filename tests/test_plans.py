"""Plan checks: filters reach the scan, no Python UDF, no Cartesian product."""

import pytest

from stowline.plans import feeds, loads, orders, store


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [store.read_customer_snapshot, store.snapshot_count_per_commit,
                                 feeds.late_rows_report, feeds.precombine_customer_deliveries,
                                 store.snapshot_diff])
def test_no_python_and_no_cartesian(spark, small, job):
    text = plan(job(spark, small))
    assert "Cartesian" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_partition_range_reaches_scan(spark, small):
    text = plan(store.read_customer_partitions(spark, small))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,20221101)" in text


def test_keyed_table_prunes_partition_folders(spark, small):
    table = loads.load_backlog(spark, small, f"{loads.work_folder(spark, 'plan-test')}", "customers",
                               "updated_date", "yyyyMMdd")
    df = table.snapshot(partition_range=("20230101", "20230131"))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(_partition" in text
    assert df.where("date < '20230101' or date > '20230131'").count() == 0


def test_hot_key_aggregates_combine_before_shuffle(spark, small):
    text = plan(orders.orders_per_customer(spark, small))
    assert "partial_count" in text
