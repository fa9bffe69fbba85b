"""Estimates against exact answers computed in DuckDB, within their allowed errors."""

import math
import os

from sqlcheck import duck
from stowline.plans import feeds

VALID = r"regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"


def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_customers_per_day(spark, data_root):
    f = folder(data_root)
    exact = dict(duck(f).sql(f"""
        SELECT strftime(try_strptime(updated_date, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS day, count(DISTINCT id)
        FROM customer_feed WHERE id IS NOT NULL AND {VALID.format(c='updated_date')} GROUP BY 1""").fetchall())
    got = {r.day: r.customers for r in feeds.approx_distinct_customers_per_day(spark, f).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_update_lag_quantiles(spark, data_root):
    f = folder(data_root)
    con = duck(f)
    got = {r.entity: r for r in feeds.approx_update_lag_quantiles(spark, f).collect()}
    for entity, feed in (("customers", "customer_feed"), ("orders", "order_feed")):
        lags = sorted(x[0] for x in con.sql(f"""
            SELECT epoch(d.delivered_at) - epoch(timezone('UTC', try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S')))
            FROM {feed} f JOIN deliveries d ON f.batch_id = d.batch_id
            WHERE {VALID.format(c='f.updated_date')}""").fetchall())
        n = len(lags)
        assert got[entity].rows == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = lags[math.ceil(q * n) - 1]
            assert abs(getattr(got[entity], name) - exact) <= 0.02 * abs(exact), (entity, name)


def test_hot_keys(spark, data_root):
    f = folder(data_root)
    counts = dict(duck(f).sql("SELECT customer_id, count(*) FROM order_feed WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.customer_id: r.share for r in feeds.approx_hot_keys(spark, f).collect()}
    must = {k for k, c in counts.items() if c >= 0.01 * n}
    may = {k for k, c in counts.items() if c >= 0.005 * n}
    assert must <= set(got) <= may and 1000 in got
    assert all(abs(s - counts[k] / n) <= 0.01 * counts[k] / n for k, s in got.items())
