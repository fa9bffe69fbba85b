-- Rows per commit by operation, still visible rows and distinct ids.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete')  GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) ),
vis AS (SELECT _commit_time, count(*) AS visible FROM snap GROUP BY _commit_time)
SELECT w._commit_time,
       count(*) FILTER (WHERE _op = 'insert') AS inserted,
       count(*) FILTER (WHERE _op = 'upsert') AS upserted,
       count(*) FILTER (WHERE _op = 'delete') AS deleted,
       coalesce(any_value(v.visible), 0) AS visible,
       count(DISTINCT w.id) AS ids
FROM customer_store w LEFT JOIN vis v ON w._commit_time = v._commit_time
GROUP BY w._commit_time
