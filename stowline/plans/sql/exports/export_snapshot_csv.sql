-- Current rows of the stored customer table after a CSV round trip; empty text
-- may come back as NULL, so text is compared with empty text as NULL.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete') GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut))
SELECT _commit_time, id, nullif(date, '') AS date, nullif(name, '') AS name, nullif(email, '') AS email,
       nullif(gender, '') AS gender, created_date, updated_date, w_create_ts
FROM snap
