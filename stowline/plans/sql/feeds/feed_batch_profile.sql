-- Counts per delivered file.
WITH p AS (
  SELECT batch_id, 'customers' AS entity, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
         count(*) FILTER (WHERE timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS bad_updated,
         count(*) FILTER (WHERE timezone('UTC', CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS bad_created,
         count(DISTINCT id) AS distinct_ids,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed g WHERE g.batch_id = f.batch_id)) AS repeated
  FROM customer_feed f GROUP BY batch_id
  UNION ALL
  SELECT batch_id, 'orders' AS entity, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
         count(*) FILTER (WHERE timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS bad_updated,
         count(*) FILTER (WHERE timezone('UTC', CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS bad_created,
         count(DISTINCT id) AS distinct_ids,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed g WHERE g.batch_id = f.batch_id)) AS repeated
  FROM order_feed f GROUP BY batch_id)
SELECT d.batch_id, d.entity, d.kind, coalesce(p.rows, 0) AS rows, coalesce(p.null_ids, 0) AS null_ids,
       coalesce(p.bad_updated, 0) AS bad_updated, coalesce(p.bad_created, 0) AS bad_created,
       coalesce(p.distinct_ids, 0) AS distinct_ids, coalesce(p.repeated, 0) AS repeated
FROM deliveries d LEFT JOIN p ON d.batch_id = p.batch_id AND d.entity = p.entity
