"""The type 2 customer load end to end against a plain loop over the deliveries."""

import datetime as dt
import os
import re

from sqlcheck import duck, norm
from stowline.functions.columns import OPEN_END
from stowline.plans import loads

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
TRACKED = ("name", "email", "gender", "created_date", "updated_date")


def parse(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def ranked(v):
    return (0,) if v is None else (1, v)


def expected(folder, until=None, restamp=False):
    con = duck(folder)
    cols = ["id", "name", "email", "gender", "created_date", "updated_date", "is_active",
            "effective_start_date", "effective_end_date", "date", "w_create_ts"]
    dim = [dict(zip(cols, map(norm, r))) for r in con.sql(f"SELECT {', '.join(cols)} FROM customer_dim").fetchall()]
    deliveries = con.sql("SELECT batch_id, delivered_at FROM deliveries WHERE entity = 'customers' "
                         "ORDER BY delivered_at, batch_id").fetchall()
    feed = con.sql("SELECT batch_id, id, name, email, gender, created_date, updated_date FROM customer_feed").fetchall()
    for batch_id, at in deliveries:
        t = norm(at)
        if until is not None and t > until:
            break
        best = {}
        for b, i, name, email, gender, created, updated in feed:
            row = dict(id=i, name=name, email=email, gender=gender, created_date=parse(created),
                       updated_date=parse(updated))
            if b != batch_id or i is None or row["updated_date"] is None:
                continue
            rank = tuple(ranked(row[k]) for k in ("updated_date", "name", "email", "gender", "created_date"))
            if i not in best or rank > best[i][0]:
                best[i] = (rank, row)
        for i, (_, c) in best.items():
            act = [r for r in dim if r["id"] == i and r["is_active"]]
            differ = [r for r in act if any(r[k] != c[k] for k in TRACKED)]
            if act and not differ and not restamp:
                continue
            if restamp:  # an equal version makes way for the new one
                dim = [r for r in dim if not (r["id"] == i and r["is_active"] and r not in differ)]
            for r in differ:
                r.update(is_active=False, effective_end_date=t, w_create_ts=t)
            dim.append(dict(c, is_active=True, effective_start_date=t, effective_end_date=OPEN_END,
                            date=c["updated_date"].strftime("%Y%m%d"), w_create_ts=t))
    return sorted((tuple(r[k] for k in cols) for r in dim), key=repr)


def test_customer_scd2_load_matches_loop(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = sorted((tuple(norm(v) for v in r) for r in loads.load_customers_scd2(spark, folder).collect()), key=repr)
    assert got == expected(folder)


def test_dimension_as_of_a_delivery(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = loads.customer_dimension_as_of_delivery(spark, folder, "20230701003000000")
    rows = sorted((tuple(norm(v) for v in r) for r in got.collect()), key=repr)
    assert rows == expected(folder, until=dt.datetime(2023, 7, 1, 0, 30))


def test_restamped_load_matches_loop(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = sorted((tuple(norm(v) for v in r) for r in loads.load_customers_scd2_restamped(spark, folder).collect()), key=repr)
    assert got == expected(folder, restamp=True)
