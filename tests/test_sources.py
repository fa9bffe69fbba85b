import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"
# Made-up text with the characters exports must keep.
ODD_TEXT = ["plain", " spaced ", 'quo"te', "com,ma", "Ünïcødé", "zero​width", "UPPER", "new\nline"]


def derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def test_a_job_of_user_code(spark, small):
    from stowline.plans import exports, shop
    feed = shop.read(spark, small, "customer_feed").collect()
    tidy = lambda t: t and t.strip(" ")
    want = Counter((r.batch_id, r.id, tidy(r.name), tidy(r.email and r.email.lower()), r.gender, r.created_date, r.updated_date) for r in feed)
    assert Counter(map(tuple, exports.custom_transform(spark, small).collect())) == want and want
