-- Load stamps present as of instant 20220901000000000.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete') AND _commit_time <= '20220901000000000' GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) AND l. _commit_time <= '20220901000000000')
SELECT DISTINCT w_create_ts FROM snap
