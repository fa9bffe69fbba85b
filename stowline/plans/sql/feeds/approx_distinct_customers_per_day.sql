-- Distinct customers with a valid update time, per update day.
SELECT strftime(try_strptime(updated_date, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS day,
       CAST(count(DISTINCT id) AS DOUBLE) AS customers
FROM customer_feed
WHERE id IS NOT NULL
  AND regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
