-- Active versions the latest full extract no longer matches (multiset difference).
WITH full_day AS (
  SELECT max(CAST(timezone('UTC', delivered_at) AS DATE)) AS day FROM deliveries WHERE entity = 'customers' AND kind = 'full'),
chosen AS (
  SELECT batch_id, delivered_at FROM deliveries
  WHERE entity = 'customers' AND kind = 'full' AND CAST(timezone('UTC', delivered_at) AS DATE) = (SELECT day FROM full_day)),
load AS (SELECT max(delivered_at) AS t FROM chosen),
ext AS (SELECT id, name, email, gender, timezone('UTC', CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) AS updated_date
        FROM customer_feed WHERE batch_id IN (SELECT batch_id FROM chosen)),
st AS (SELECT id, name, email, gender, created_date, updated_date, effective_start_date,
              row_number() OVER (PARTITION BY id, name, email, gender, created_date, updated_date ORDER BY effective_start_date) AS n
       FROM customer_dim WHERE is_active),
ec AS (SELECT id, name, email, gender, created_date, updated_date, count(*) AS have FROM ext GROUP BY ALL)
SELECT st.id, st.name, st.email, st.gender, st.created_date, st.updated_date, st.effective_start_date
FROM st LEFT JOIN ec ON st.id IS NOT DISTINCT FROM ec.id AND st.name IS NOT DISTINCT FROM ec.name
  AND st.email IS NOT DISTINCT FROM ec.email AND st.gender IS NOT DISTINCT FROM ec.gender
  AND st.created_date IS NOT DISTINCT FROM ec.created_date AND st.updated_date IS NOT DISTINCT FROM ec.updated_date
WHERE ec.have IS NULL OR st.n > ec.have
