-- Customers upserted by (id, gender), versions ordered by load time.
WITH typed AS (
  SELECT f.batch_id, f.id, f.gender, f.name, f.email, timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date,
         timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date, d.delivered_at
  FROM customer_feed f JOIN deliveries d ON f.batch_id = d.batch_id AND d.entity = 'customers'
  WHERE f.id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id, nullif(gender, '') ORDER BY delivered_at DESC, batch_id DESC,
        name DESC NULLS LAST, email DESC NULLS LAST, created_date DESC NULLS LAST, updated_date DESC NULLS LAST,
        gender DESC NULLS LAST) AS rn FROM typed)
SELECT strftime(timezone('UTC', delivered_at), '%Y%m%d%H%M%S%g') AS _commit_time, id, gender, name, email, created_date, updated_date, delivered_at AS last_modified
FROM r WHERE rn = 1
