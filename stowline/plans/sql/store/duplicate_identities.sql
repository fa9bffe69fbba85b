-- Identities with more than one current row.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete')  GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) ),
copies AS (SELECT id, date, count(*) AS n FROM snap GROUP BY _commit_time, id, date, name, email, gender, created_date, updated_date, w_create_ts)
SELECT id, date, sum(n) AS rows, count(*) AS distinct_rows FROM copies GROUP BY id, date HAVING sum(n) > 1
