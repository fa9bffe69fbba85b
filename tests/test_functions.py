import datetime as dt

from pyspark.sql import functions as F

from stowline.functions import (
    cast_timestamps, commit_instant, day_bucket, instant_of, parse_timestamp, patch_value, timestamp_of,
)


def test_parse_timestamp_is_strict(spark):
    # Made-up timestamp text, valid and malformed, as feeds deliver it.
    texts = ["2023-01-05 10:11:12", "2023-02-30 10:00:00", "2023-13-01 00:00:00", "0000-00-00 00:00:00",
             "31/01/2023 10:00", "N/A", "", None, " 2023-01-05 10:11:12", "2023-1-5 10:11:12",
             "2023-01-05 24:00:00", "tomorrow"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2023, 1, 5, 10, 11, 12)
    assert got[1:] == [None] * (len(texts) - 1)


def test_parsed_value_formats_back(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59",), ("1999-12-31 00:00:00",)], "s string")
    back = df.select(F.date_format(parse_timestamp("s"), "yyyy-MM-dd HH:mm:ss").alias("b"), "s").collect()
    assert all(r.b == r.s for r in back)


def test_cast_timestamps_leaves_timestamp_columns(spark):
    df = spark.createDataFrame([("2023-01-01 00:00:00", dt.datetime(2020, 1, 1))], "a string, b timestamp")
    out = cast_timestamps(df, ["a", "b"])
    assert dict(out.dtypes) == {"a": "timestamp", "b": "timestamp"}


def test_buckets_and_instants(spark):
    ts = dt.datetime(2023, 1, 2, 1, 0, 0, 1000)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(
        day_bucket("t").alias("d"), day_bucket("t", "yyyy").alias("y"), commit_instant("t").alias("c")).first()
    assert (row.d, row.y, row.c) == ("20230102", "2023", "20230102010000001")
    assert instant_of(ts) == row.c and timestamp_of(row.c) == ts


def test_patch_value_truth_table(spark):
    rows = [("a", "b", "b"), ("a", "a", "a"), ("a", None, "a"), (None, "b", None), (None, None, None)]
    df = spark.createDataFrame([r[:2] for r in rows], "stored string, incoming string")
    got = [r.v for r in df.select(patch_value("stored", "incoming").alias("v")).collect()]
    assert got == [r[2] for r in rows]


def test_constants_mean_the_session_zone(spark, monkeypatch):
    import time
    from pyspark.sql import functions as F
    from stowline.functions.columns import OPEN_END, ts_literal
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text = spark.range(1).select(F.date_format(ts_literal(OPEN_END), "yyyy-MM-dd HH:mm:ss").alias("t")).first().t
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2999-12-31 23:59:59"
