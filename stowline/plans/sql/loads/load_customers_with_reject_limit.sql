-- Rows, rejects and fate of each customer delivery, and the table's size after it.
WITH t AS (
  SELECT f.*, timezone('UTC', CASE WHEN regexp_full_match(f.created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.created_date, '%Y-%m-%d %H:%M:%S') END) AS c, timezone('UTC', CASE WHEN regexp_full_match(f.updated_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f.updated_date, '%Y-%m-%d %H:%M:%S') END) AS u FROM customer_feed f),
d AS (
  SELECT d.batch_id, d.delivered_at, count(t.batch_id) AS rows, count(t.batch_id) FILTER (t.id IS NULL OR t.u IS NULL) AS rejected
  FROM deliveries d LEFT JOIN t ON t.batch_id = d.batch_id WHERE d.entity = 'customers' GROUP BY ALL),
o AS (SELECT *, rejected * 1000 <= rows * 5 AS loaded, row_number() OVER (ORDER BY delivered_at, batch_id) AS turn FROM d),
born AS (
  SELECT id, strftime(timezone('UTC', c), '%Y%m%d') AS date, min(turn) AS turn
  FROM t JOIN o USING (batch_id) WHERE loaded AND id IS NOT NULL AND u IS NOT NULL GROUP BY ALL)
SELECT batch_id, rows, rejected, loaded, (SELECT count(*) FROM born WHERE born.turn <= o.turn) AS table_rows FROM o
