-- The first ten current rows in key order.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete')  GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) )
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, date NULLS FIRST, _commit_time NULLS FIRST, name NULLS FIRST,
       email NULLS FIRST, gender NULLS FIRST, created_date NULLS FIRST, updated_date NULLS FIRST, w_create_ts NULLS FIRST) AS INTEGER) AS rank, *
FROM snap
ORDER BY rank LIMIT 10
