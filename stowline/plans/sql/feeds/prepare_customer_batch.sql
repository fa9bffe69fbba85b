-- Every customer row typed, with its creation day and load stamp.
SELECT f.batch_id, f.id, f.name, f.email, f.gender, timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date,
       timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date, strftime(timezone('UTC', timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END)), '%Y%m%d') AS date, d.delivered_at AS w_create_ts
FROM customer_feed f LEFT JOIN deliveries d ON f.batch_id = d.batch_id
