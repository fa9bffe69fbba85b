-- A type 2 order dimension built from every order delivery, in arrival order.
WITH typed AS (
  SELECT f.batch_id, id, customer_id, status, total, timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date, d.delivered_at AS t
  FROM order_feed f JOIN deliveries d ON f.batch_id = d.batch_id AND d.entity = 'orders'
  WHERE f.id IS NOT NULL AND timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
cand AS (
  SELECT id, customer_id, status, total, created_date, updated_date, t FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY updated_date DESC, customer_id DESC NULLS LAST, status DESC NULLS LAST, total DESC NULLS LAST, created_date DESC NULLS LAST) AS rn FROM typed) WHERE rn = 1),
seq AS (
  SELECT *, row_number() OVER w AS k, lag(customer_id) OVER w AS p_customer_id, lag(status) OVER w AS p_status, lag(total) OVER w AS p_total, lag(created_date) OVER w AS p_created_date, lag(updated_date) OVER w AS p_updated_date
  FROM cand WINDOW w AS (PARTITION BY id ORDER BY t)),
dim AS (SELECT CAST(NULL AS BIGINT) AS id, CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS total, CAST(NULL AS TIMESTAMPTZ) AS created_date, CAST(NULL AS TIMESTAMPTZ) AS updated_date, CAST(NULL AS BOOLEAN) AS is_active, CAST(NULL AS TIMESTAMPTZ) AS effective_start_date, CAST(NULL AS TIMESTAMPTZ) AS effective_end_date, CAST(NULL AS VARCHAR) AS date, CAST(NULL AS TIMESTAMPTZ) AS w_create_ts WHERE false),
active AS (SELECT * FROM dim WHERE is_active),
first_opens AS (
  SELECT s.id, bool_or(a.id IS NULL OR (a.customer_id IS DISTINCT FROM s.customer_id OR a.status IS DISTINCT FROM s.status OR a.total IS DISTINCT FROM s.total OR a.created_date IS DISTINCT FROM s.created_date OR a.updated_date IS DISTINCT FROM s.updated_date)) AS opens
  FROM seq s LEFT JOIN active a ON a.id = s.id WHERE s.k = 1 GROUP BY s.id),
opened AS (
  SELECT s.* FROM seq s LEFT JOIN first_opens o ON o.id = s.id
  WHERE (s.k = 1 AND o.opens) OR (s.k > 1 AND (s.customer_id IS DISTINCT FROM s.p_customer_id OR s.status IS DISTINCT FROM s.p_status OR s.total IS DISTINCT FROM s.p_total OR s.created_date IS DISTINCT FROM s.p_created_date OR s.updated_date IS DISTINCT FROM s.p_updated_date))),
versions AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS closed_at FROM opened),
closing AS (
  SELECT a.id, a.effective_start_date, min(s.t) AS closed_at
  FROM active a JOIN seq s ON s.id = a.id AND (a.customer_id IS DISTINCT FROM s.customer_id OR a.status IS DISTINCT FROM s.status OR a.total IS DISTINCT FROM s.total OR a.created_date IS DISTINCT FROM s.created_date OR a.updated_date IS DISTINCT FROM s.updated_date)
  GROUP BY a.id, a.effective_start_date)
SELECT d.id, d.customer_id, d.status, d.total, d.created_date, d.updated_date, CASE WHEN c.closed_at IS NULL THEN d.is_active ELSE false END AS is_active,
       d.effective_start_date, coalesce(c.closed_at, d.effective_end_date) AS effective_end_date, d.date,
       coalesce(c.closed_at, d.w_create_ts) AS w_create_ts
FROM dim d LEFT JOIN closing c ON c.id = d.id AND c.effective_start_date = d.effective_start_date
UNION ALL
SELECT id, customer_id, status, total, created_date, updated_date, closed_at IS NULL, t, coalesce(closed_at, TIMESTAMPTZ '2999-12-31 23:59:59+00'),
       strftime(timezone('UTC', updated_date), '%Y%m%d'), coalesce(closed_at, t)
FROM versions
