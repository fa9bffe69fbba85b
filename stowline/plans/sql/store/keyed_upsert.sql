-- The snapshot after an upsert of the patch rows at commit 20230101000000000.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete')  GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) ), batch AS (
  SELECT id, strftime(timezone('UTC', updated_date), '%Y%m%d') AS date, name, email, gender, created_date, updated_date,
         TIMESTAMPTZ '2023-01-01 00:00:00+00' AS w_create_ts FROM customer_patches),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY updated_date DESC, name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, created_date DESC NULLS LAST) AS rn
                       FROM batch WHERE updated_date IS NOT NULL) WHERE rn = 1)
SELECT s.* FROM snap s WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.id = s.id AND w.date IS NOT DISTINCT FROM s.date)
UNION ALL SELECT '20230101000000000', id, date, name, email, gender, created_date, updated_date, w_create_ts FROM win
