-- The snapshot after removing the partitions named by the patch rows' update days.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete')  GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) ), batch AS (
  SELECT id, strftime(timezone('UTC', updated_date), '%Y%m%d') AS date, name, email, gender, created_date, updated_date,
         TIMESTAMPTZ '2023-01-01 00:00:00+00' AS w_create_ts FROM customer_patches)
SELECT s.* FROM snap s WHERE s.date IS NULL OR s.date NOT IN (SELECT date FROM batch WHERE date IS NOT NULL)
