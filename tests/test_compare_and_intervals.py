"""Differences between tables, versions valid at a time, running totals and column changes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stowline.operators import keyed
from stowline.operators.intervals import join_valid
from stowline.operators.keyed import COMMIT
from stowline.plans import schemas, shop, totals
from stowline.session import work_folder


def test_versions_valid_at_a_time(spark):
    rng = random.Random(4)
    day = lambda n: f"timestamp'2020-01-01' + make_interval(0, 0, 0, {n})"
    versions = [(k, start, start + rng.randrange(1, 200), f"{k}-{start}") for k in range(5) for start in range(0, 900, 150)] + [(1, 850, 350_000, "open")]
    rows = [(n, rng.choice([1, 1, 1, 2, 3, 9, None]), rng.choice([rng.randrange(-20, 1000), None] if n % 9 == 0 else [rng.randrange(1000)])) for n in range(600)]
    times = lambda df, *names: df.withColumns({n: F.expr(day(n)) for n in names})
    left = times(spark.createDataFrame(rows, "n int, k int, at int"), "at")
    right = times(spark.createDataFrame(versions, "key int, start int, stop int, v string"), "start", "stop")
    want = Counter()
    for n, k, at in rows:
        valid = [v for key, a, b, v in versions if key == k and at is not None and a <= at < b]
        want.update((n, v) for v in valid or [None])
    joined = join_valid(left, right, ("k", "key"), "at", "start", "stop")
    assert Counter((r.n, r.v) for r in joined.collect()) == want
    assert join_valid(left.limit(0), right, ("k", "key"), "at", "start", "stop").count() == 0


def test_a_busy_key_is_spread_over_tasks(spark):
    at = F.timestamp_seconds(F.col("id") * 86_400)
    rows = spark.range(3000).select(F.lit(1).alias("k"), at.alias("at"))
    versions = spark.range(0, 3000, 100).select(F.lit(1).alias("key"), at.alias("start"), F.timestamp_seconds((F.col("id") + 100) * 86_400).alias("stop"))
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {n: spark.conf.get(n) for n in names}
    try:
        spark.conf.set(names[0], "-1"), spark.conf.set(names[1], "false")
        tasks = join_valid(rows, versions, ("k", "key"), "at", "start", "stop").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for n, v in before.items():
            spark.conf.set(n, v)
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 1500


def test_totals_brought_up_in_steps_equal_a_recount(spark, data_root):
    log = shop.read(spark, f"{data_root}/odd", "customer_store")
    commits = [r[0] for r in log.select(COMMIT).distinct().orderBy(COMMIT).collect()]
    kept = totals.totals_table(spark, work_folder(spark, "totals"), "gender")
    for until in (commits[len(commits) // 3], commits[len(commits) // 2], commits[-1], commits[-1]):
        totals.update_totals(log.where(F.col(COMMIT) <= until), shop.STORE_SPEC, kept, "gender")
        counted = keyed.as_of(log, shop.STORE_SPEC, until).groupBy("gender").count().collect()
        assert {r.gender: r.rows for r in kept.snapshot().collect() if r.rows} == {r.gender: r["count"] for r in counted}
    whole = totals.totals_table(spark, work_folder(spark, "totals"), "gender")
    totals.update_totals(log, shop.STORE_SPEC, whole, "gender")
    assert Counter(map(tuple, kept.log().collect())) == Counter(map(tuple, whole.log().collect()))
    assert kept.timeline() == commits


def test_columns_a_table_can_take(spark):
    target = spark.createDataFrame([], "id int, name string, at timestamp")
    same = schemas.compare_columns(schemas.columns_of(target), schemas.columns_of(target))
    assert {r.verdict for r in same.collect()} == {"same"}
    schemas.refuse_unfit(same)
    batch = spark.createDataFrame([], "id bigint, NAME string, town string")
    found = schemas.compare_columns(schemas.columns_of(batch), schemas.columns_of(target))
    assert {(r.column, r.verdict) for r in found.collect()} == {("id", "widened"), ("NAME", "refused"), ("name", "absent"), ("town", "added"), ("at", "absent")}
    with pytest.raises(schemas.BatchRefusedError, match="NAME"):
        schemas.refuse_unfit(found)
    narrower = schemas.compare_columns(schemas.columns_of(target), schemas.columns_of(batch))
    assert {r.verdict for r in narrower.where("column = 'id'").collect()} == {"refused"}
