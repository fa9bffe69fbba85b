-- Rows gained and lost between instant 20220901000000000 and now.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete')  GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) ),
acut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete') AND _commit_time <= '20220901000000000' GROUP BY id, date),
a_state AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN acut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._commit_time <= '20220901000000000' AND l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut))
SELECT 'added' AS change, * FROM (SELECT * FROM snap EXCEPT ALL SELECT * FROM a_state)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT * FROM a_state EXCEPT ALL SELECT * FROM snap)
