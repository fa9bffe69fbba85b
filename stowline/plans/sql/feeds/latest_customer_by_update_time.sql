-- Each customer's newest version by update time over all deliveries.
WITH typed AS (
  SELECT batch_id, id, name, email, gender, timezone('UTC', CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date
  FROM customer_feed WHERE id IS NOT NULL AND timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, created_date DESC NULLS LAST, batch_id DESC) AS rn FROM typed)
SELECT id, batch_id, name, email, gender, created_date, updated_date FROM r WHERE rn = 1
