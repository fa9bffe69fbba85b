-- Every commit, its row count and whether it still contributes rows.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete')  GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) ),
written AS (SELECT _commit_time, count(*) AS rows FROM customer_store GROUP BY _commit_time),
seen AS (SELECT DISTINCT _commit_time FROM snap)
SELECT CAST(row_number() OVER (ORDER BY w._commit_time) AS INTEGER) AS seq, w._commit_time,
       s._commit_time IS NOT NULL AS visible, w.rows
FROM written w LEFT JOIN seen s ON w._commit_time = s._commit_time
