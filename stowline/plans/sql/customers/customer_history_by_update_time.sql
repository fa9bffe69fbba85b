-- Versions of each customer by update time.
WITH typed AS (SELECT id, name, email, gender, timezone('UTC', CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END) AS created_date, timezone('UTC', CASE WHEN regexp_full_match(updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_date, '%Y-%m-%d %H:%M:%S') END) AS t FROM customer_feed WHERE id IS NOT NULL),
one AS (
  SELECT *, row(name, email, gender, created_date) AS state FROM (
    SELECT *, row_number() OVER (PARTITION BY id, t ORDER BY name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, created_date DESC NULLS LAST) AS rn
    FROM typed WHERE t IS NOT NULL) WHERE rn = 1),
marked AS (SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS opens FROM one WINDOW w AS (PARTITION BY id ORDER BY t)),
versions AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS following FROM marked WHERE opens)
SELECT id, name, email, gender, created_date, following IS NULL AS is_active, t AS effective_start_date,
       coalesce(following, TIMESTAMPTZ '2999-12-31 23:59:59+00') AS effective_end_date
FROM versions
