-- The latest full extract with one row per identity.
WITH whole AS (
WITH full_day AS (
  SELECT max(CAST(timezone('UTC', delivered_at) AS DATE)) AS day FROM deliveries WHERE entity = 'customers' AND kind = 'full'),
chosen AS (
  SELECT batch_id, delivered_at FROM deliveries
  WHERE entity = 'customers' AND kind = 'full' AND CAST(timezone('UTC', delivered_at) AS DATE) = (SELECT day FROM full_day)),
load AS (SELECT max(delivered_at) AS t FROM chosen)
SELECT strftime(timezone('UTC', (SELECT t FROM load)), '%Y%m%d%H%M%S%g') AS _commit_time, f.id, strftime(timezone('UTC', timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END)), '%Y%m%d') AS date, f.name, f.email, f.gender,
       timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date, (SELECT t FROM load) AS w_create_ts
FROM customer_feed f WHERE f.batch_id IN (SELECT batch_id FROM chosen) AND f.id IS NOT NULL),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY updated_date DESC, name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, created_date DESC NULLS LAST) AS rn FROM whole WHERE updated_date IS NOT NULL) WHERE rn = 1)
SELECT _commit_time, id, date, name, email, gender, created_date, updated_date, w_create_ts FROM e
