"""Loads of many waiting deliveries: one commit each, from far fewer writes."""

import re

import pytest
from pyspark.sql import functions as F

from stowline.plans import loads, shop
from stowline.plans.keyed_table import KeyedTable
from stowline.session import work_folder
from stowline.streaming import deliveries as streaming

COUNT = 12


@pytest.fixture(scope="module")
def backlog(spark):
    """Tables with a dozen deliveries of two made-up customers; each brings a new name for the first."""
    folder = work_folder(spark, "backlog-tables")
    n = spark.range(1, COUNT + 1)
    at = "timestamp'2023-01-01 00:00:00' + make_interval(0, 0, 0, cast(id as int))"
    n.selectExpr("id batch_id", "'customers' entity", "'delta' kind", "concat('in/', id) file_path", f"{at} delivered_at").write.parquet(f"{folder}/deliveries.parquet")
    row = "id batch_id", "explode(array(1L, 2L)) customer", "id n"
    feed = n.selectExpr(*row).selectExpr("batch_id", "customer id", "if(customer = 1, concat('n', n), 'same') name", "'e' email", "'F' gender",
                                         "'2022-01-01 00:00:00' created_date", "'2022-01-01 00:00:00' updated_date")
    feed.write.parquet(f"{folder}/customer_feed.parquet")
    spark.createDataFrame([], shop.CUSTOMER_DIM).write.parquet(f"{folder}/customer_dim.parquet")
    return folder


def check(table, most):
    """A commit for every delivery, from at most ``most`` writes."""
    assert len(table.timeline()) == COUNT
    assert len({c.write for c in table.records()}) <= most


def test_restamped_dimension(spark, backlog):
    table = loads.load_dimension(spark, backlog, work_folder(spark, "backlog"), "customers", restamp=True)
    check(table, 1)
    assert table.snapshot().where("is_active and day(effective_start_date) = 13").count() == 2
    assert table.snapshot().where("id = 2").count() == 1


def test_load_with_a_limit_of_rejects(spark, backlog):
    table = KeyedTable(spark, work_folder(spark, "backlog"), loads.CUSTOMER_UPSERT, shop.CUSTOMER_TABLE, folders=False)
    outcomes = loads.load_within_limit(spark, backlog, table, 0.0)
    assert [(b, o.rows, o.rejected, o.loaded) for b, o in outcomes] == [(b, 2, 0, True) for b in range(1, COUNT + 1)]
    check(table, 1)


def test_resumable_load(spark, backlog):
    check(loads.resume_upsert(spark, backlog, work_folder(spark, "backlog")), 4)


def test_resumable_load_works_out_its_deliveries_once(spark, backlog, monkeypatch):
    plans, write = [], KeyedTable.commit_many

    def seen(self, rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write(self, rows, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "commit_many", seen)
    loads.resume_upsert(spark, backlog, work_folder(spark, "backlog"))
    assert len(plans) == 4 and not any("Window" in plan for plan in plans)


def test_load_with_a_limit_needs_no_python_workers(spark, backlog, monkeypatch):
    made, create = [], type(spark).createDataFrame

    def seen(*args, **kwargs):
        made.append(create(*args, **kwargs))
        return made[-1]

    monkeypatch.setattr(type(spark), "createDataFrame", seen)
    report = loads.load_customers_with_reject_limit(spark, backlog)
    assert made and all(frame.isLocal() for frame in made)
    assert {tuple(r) for r in report.collect()} == {(b, 2, 0, True, 2) for b in range(1, COUNT + 1)}


def apply(spark, folder, table, step):
    """Applies every delivery to the table as a micro-batch that lists them all would."""
    listed = shop.deliveries(spark, folder, "customers")
    streaming.DeliveryApplier(table, shop.read(spark, folder, "customer_feed"), step)(listed)
    check(table, 1)


def test_streamed_dimension(spark, backlog):
    path = work_folder(spark, "backlog")
    table = KeyedTable(spark, path, streaming.DIMENSION_SPEC, shop.CUSTOMER_DIM, folders=False)
    apply(spark, backlog, table, streaming.scd2_step(table, shop.CUSTOMER_ORDER, shop.CUSTOMER_TRACKED, f"{path}/quarantine"))
    assert {(r.id, r["count"]) for r in table.snapshot().groupBy("id").count().collect()} == {(1, COUNT), (2, 1)}


@pytest.mark.parametrize("bucket_from", ["created_date", "updated_date"])
def test_streamed_upsert(spark, backlog, bucket_from):
    path = work_folder(spark, "backlog")
    table = KeyedTable(spark, path, loads.CUSTOMER_UPSERT, shop.CUSTOMER_TABLE, folders=False)
    apply(spark, backlog, table, streaming.keyed_upsert_step(table, bucket_from, "yyyyMMdd", f"{path}/quarantine"))
    assert {r.name for r in table.snapshot().collect()} == {f"n{COUNT}", "same"}


def test_streamed_counts(spark, backlog):
    table = KeyedTable(spark, work_folder(spark, "backlog"), streaming.KeySpec("batch_id"), streaming.COUNT_SCHEMA)
    apply(spark, backlog, table, streaming.count_step(table))
    assert table.snapshot().agg(F.sum("rows"), F.sum("invalid_rows")).first() == (2 * COUNT, 0)


def test_a_micro_batch_reads_the_commit_records_twice(spark, backlog, monkeypatch):
    """Once to see what is waiting and once to number its own write."""
    table = KeyedTable(spark, work_folder(spark, "backlog"), streaming.KeySpec("batch_id"), streaming.COUNT_SCHEMA)
    reads, records = [], KeyedTable.records
    monkeypatch.setattr(KeyedTable, "records", lambda self: reads.append(self) or records(self))
    listed = shop.deliveries(spark, backlog, "customers")
    streaming.DeliveryApplier(table, shop.read(spark, backlog, "customer_feed"), streaming.count_step(table))(listed)
    assert len(reads) == 2


def test_a_micro_batch_is_computed_once(spark, backlog):
    table, computed = KeyedTable(spark, work_folder(spark, "backlog"), streaming.KeySpec("batch_id"), streaming.COUNT_SCHEMA), spark.sparkContext.accumulator(0)

    def counted(batch_id):
        computed.add(1)
        return batch_id

    listed = shop.deliveries(spark, backlog, "customers").repartition(3).withColumn("batch_id", F.udf(counted, "long").asNondeterministic()("batch_id"))
    streaming.DeliveryApplier(table, shop.read(spark, backlog, "customer_feed"), streaming.count_step(table))(listed)
    assert computed.value == len(table.timeline()) == COUNT
    assert [c.batch_id for c in table.records()] == list(range(1, COUNT + 1))


def test_a_table_without_folders_is_written_without_a_shuffle(spark):
    table = KeyedTable(spark, work_folder(spark, "backlog"), streaming.KeySpec("batch_id"), streaming.COUNT_SCHEMA, folders=False)
    table.bulk_insert(spark.range(0, 30, 1, 3).selectExpr("id batch_id", "id rows", "id invalid_rows"), "20230101000000000")
    assert len(spark.read.parquet(table.data_path).inputFiles()) == 3 and table.snapshot().count() == 30


def test_few_partition_values_are_written_without_a_shuffle(spark):
    spec = streaming.KeySpec("batch_id", "entity")
    table = KeyedTable(spark, work_folder(spark, "backlog"), spec, streaming.ARRIVAL_SCHEMA, gather=False)
    rows = spark.range(0, 30, 1, 3).selectExpr("id batch_id", "if(id % 2 = 0, 'a', 'b') entity", "timestamp'2023-01-01' delivered_at")
    table.bulk_insert(rows, "20230101000000000")
    assert len(spark.read.parquet(table.data_path).inputFiles()) == 6  # a file for each of 3 tasks and 2 values
    assert table.snapshot(partitions=["a"]).count() == 15


def test_type_2_load_shuffles_changes_by_key_alone(spark, backlog, monkeypatch):
    plans, write = [], KeyedTable.commit_many

    def seen(self, rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(self, rows, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "commit_many", seen)
    table = loads.load_dimension(spark, backlog, work_folder(spark, "backlog"), "customers")
    assert len(plans) == 1 and not re.search(r"hashpartitioning\([^)]*_load_ts", plans[0])


def test_commit_records_are_made_without_python_workers(spark, monkeypatch):
    made, create = [], type(spark).createDataFrame

    def seen(*args, **kwargs):
        made.append(create(*args, **kwargs))
        return made[-1]

    table = KeyedTable(spark, work_folder(spark, "backlog"), streaming.KeySpec("batch_id"), streaming.COUNT_SCHEMA)
    monkeypatch.setattr(type(spark), "createDataFrame", seen)
    table.bulk_insert(spark.range(3).selectExpr("id batch_id", "id rows", "id invalid_rows"), "20230101000000000")
    assert len(made) == 1 and made[0].isLocal()
    assert [(c.instant, c.operation, c.batch_id, c.restored_to, c.number) for c in table.records()] == [("20230101000000000", "bulk_insert", None, None, 1)]
