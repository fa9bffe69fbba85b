-- Rows per customer delivery that moved an identity back in time.
WITH typed AS (
  SELECT batch_id, id, name, email, gender, timezone('UTC', CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date
  FROM customer_feed WHERE id IS NOT NULL AND timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
b AS (SELECT *, strftime(timezone('UTC', created_date), '%Y%m%d') AS date FROM typed),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id, id, date ORDER BY updated_date DESC, name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, created_date DESC NULLS LAST) AS rn FROM b),
w AS (SELECT r.*, d.delivered_at FROM r JOIN deliveries d ON r.batch_id = d.batch_id WHERE rn = 1),
l AS (SELECT batch_id, coalesce(lag(updated_date) OVER (PARTITION BY id, date ORDER BY delivered_at, batch_id) > updated_date, false) AS late FROM w)
SELECT d.batch_id, d.kind, count(l.batch_id) AS written, count(*) FILTER (WHERE l.late) AS regressions
FROM deliveries d LEFT JOIN l ON d.batch_id = l.batch_id WHERE d.entity = 'customers' GROUP BY d.batch_id, d.kind
