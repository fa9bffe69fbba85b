"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows compare as multisets after normalising values: timestamps to naive UTC,
floats to 9 significant digits, decimals to floats.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    got_cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    rel = duck(folder).sql(sql)
    want_cols = [c for c in rel.columns]
    want = rows_of(rel.fetchall())
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns {got_cols} != {want_cols}"
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"only in spark {extra}; only in sql {missing}")
