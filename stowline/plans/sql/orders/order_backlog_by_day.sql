-- Orders in each status at the end of every day of 2023.
WITH t AS (SELECT id, timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) AS u, lower(trim(status, ' ')) AS status FROM order_feed WHERE id IS NOT NULL),
days AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS day),
last AS (
  SELECT id, CAST(timezone('UTC', u) AS DATE) AS day, status FROM t WHERE u IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, CAST(timezone('UTC', u) AS DATE) ORDER BY u DESC, status DESC NULLS LAST) = 1),
spans AS (SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS until FROM last)
SELECT strftime(d.day, '%Y%m%d') AS day, s.status, count(*) AS orders
FROM days d JOIN spans s ON s.day <= d.day AND (s.until IS NULL OR s.until > d.day) GROUP BY ALL
