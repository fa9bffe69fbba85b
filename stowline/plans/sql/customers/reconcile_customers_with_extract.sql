-- Where the table of earlier deliveries and the latest full extract disagree.
WITH files AS (
  SELECT batch_id, delivered_at FROM deliveries WHERE entity = 'customers' AND kind = 'full' AND CAST(timezone('UTC', delivered_at) AS DATE) =
    (SELECT max(CAST(timezone('UTC', delivered_at) AS DATE)) FROM deliveries WHERE entity = 'customers' AND kind = 'full')),
t AS (
WITH typed AS (
  SELECT f.batch_id, id, name, email, gender, timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date, d.delivered_at
  FROM customer_feed f JOIN deliveries d ON f.batch_id = d.batch_id AND d.entity = 'customers' AND d.delivered_at < (SELECT min(delivered_at) FROM files)
  WHERE f.id IS NOT NULL AND timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
b AS (SELECT *, strftime(timezone('UTC', created_date), '%Y%m%d') AS date FROM typed),
r AS (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY delivered_at DESC, batch_id DESC, updated_date DESC, name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, created_date DESC NULLS LAST) AS rn FROM b)
SELECT strftime(timezone('UTC', delivered_at), '%Y%m%d%H%M%S%g') AS _commit_time, id, date, name, email, gender, created_date, updated_date, delivered_at AS w_create_ts
FROM r WHERE rn = 1),
whole AS (
WITH full_day AS (
  SELECT max(CAST(timezone('UTC', delivered_at) AS DATE)) AS day FROM deliveries WHERE entity = 'customers' AND kind = 'full'),
chosen AS (
  SELECT batch_id, delivered_at FROM deliveries
  WHERE entity = 'customers' AND kind = 'full' AND CAST(timezone('UTC', delivered_at) AS DATE) = (SELECT day FROM full_day)),
load AS (SELECT max(delivered_at) AS t FROM chosen)
SELECT strftime(timezone('UTC', (SELECT t FROM load)), '%Y%m%d%H%M%S%g') AS _commit_time, f.id, strftime(timezone('UTC', timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END)), '%Y%m%d') AS date, f.name, f.email, f.gender,
       timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date, (SELECT t FROM load) AS w_create_ts
FROM customer_feed f WHERE f.batch_id IN (SELECT batch_id FROM chosen) AND f.id IS NOT NULL),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY updated_date DESC, name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, created_date DESC NULLS LAST) AS rn FROM whole WHERE updated_date IS NOT NULL) WHERE rn = 1),
both_sides AS (
  SELECT coalesce(t.id, e.id) AS id, coalesce(t.date, e.date) AS date,
         CASE WHEN t.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'surplus' WHEN t.updated_date < e.updated_date THEN 'outdated'
              WHEN t.updated_date > e.updated_date THEN 'newer'
              WHEN row(t.name, t.email, t.gender, t.created_date) IS DISTINCT FROM row(e.name, e.email, e.gender, e.created_date) THEN 'conflict' END AS finding,
         t.updated_date AS table_updated_date, e.updated_date AS extract_updated_date
  FROM t FULL JOIN e ON t.id = e.id AND coalesce(t.date, '') = coalesce(e.date, ''))
SELECT * FROM both_sides WHERE finding IS NOT NULL
