-- Rows a keyed load must reject, with the reason.
SELECT batch_id, id, name, email, gender, created_date, updated_date, CASE WHEN id IS NULL THEN 'null_id' ELSE 'bad_updated_date' END AS reason
FROM customer_feed WHERE id IS NULL OR timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) IS NULL
