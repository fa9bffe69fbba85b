-- The order feed with parsed timestamps.
SELECT batch_id, id, customer_id, status, total, timezone('UTC', CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date
FROM order_feed
