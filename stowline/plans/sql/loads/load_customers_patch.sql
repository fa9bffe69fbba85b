-- The snapshot after patching the newest version of each stored id.
WITH cut AS (
  SELECT id, date, max(_commit_time) AS cut FROM customer_store
  WHERE _op IN ('upsert', 'delete')  GROUP BY id, date),
snap AS (
  SELECT l._commit_time, l.id, l.date, l.name, l.email, l.gender, l.created_date, l.updated_date, l.w_create_ts
  FROM customer_store l LEFT JOIN cut c ON l.id = c.id AND l.date IS NOT DISTINCT FROM c.date
  WHERE l._op <> 'delete' AND (c.cut IS NULL OR l._commit_time >= c.cut) ),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST,
             date DESC NULLS LAST, _commit_time DESC, name DESC NULLS LAST, email DESC NULLS LAST,
             gender DESC NULLS LAST, created_date DESC NULLS LAST) AS rn FROM snap) WHERE rn = 1),
copies AS (
  SELECT n.id,
         CASE WHEN n.name IS NOT NULL AND p.name IS NOT NULL THEN p.name ELSE n.name END AS name,
         CASE WHEN n.email IS NOT NULL AND p.email IS NOT NULL THEN p.email ELSE n.email END AS email,
         CASE WHEN n.gender IS NOT NULL AND p.gender IS NOT NULL THEN p.gender ELSE n.gender END AS gender,
         CASE WHEN n.created_date IS NOT NULL AND p.created_date IS NOT NULL THEN p.created_date ELSE n.created_date END AS created_date,
         CASE WHEN n.updated_date IS NOT NULL AND p.updated_date IS NOT NULL THEN p.updated_date ELSE n.updated_date END AS updated_date
  FROM newest n LEFT JOIN customer_patches p ON n.id = p.id),
dated AS (SELECT *, strftime(timezone('UTC', updated_date), '%Y%m%d') AS date FROM copies),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY updated_date DESC NULLS LAST,
          name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, created_date DESC NULLS LAST) AS rn FROM dated) WHERE rn = 1)
SELECT s.* FROM snap s WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.id = s.id AND w.date IS NOT DISTINCT FROM s.date)
UNION ALL
SELECT '20230101000000000', id, date, name, email, gender, created_date, updated_date, TIMESTAMPTZ '2023-01-01 00:00:00+00' FROM win
