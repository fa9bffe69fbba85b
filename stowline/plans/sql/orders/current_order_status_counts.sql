-- Current order rows per normalised status.
WITH t AS (
WITH typed AS (
  SELECT f.batch_id, id, customer_id, status, total, timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date, d.delivered_at
  FROM order_feed f JOIN deliveries d ON f.batch_id = d.batch_id AND d.entity = 'orders'
  WHERE f.id IS NOT NULL AND timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
b AS (SELECT *, strftime(timezone('UTC', created_date), '%Y') AS date FROM typed),
r AS (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY delivered_at DESC, batch_id DESC, updated_date DESC, customer_id DESC NULLS LAST, status DESC NULLS LAST, total DESC NULLS LAST, created_date DESC NULLS LAST) AS rn FROM b)
SELECT strftime(timezone('UTC', delivered_at), '%Y%m%d%H%M%S%g') AS _commit_time, id, date, customer_id, status, total, created_date, updated_date, delivered_at AS w_create_ts
FROM r WHERE rn = 1)
SELECT lower(trim(status)) AS status, count(*) AS rows FROM t GROUP BY 1
