-- What each commit added to and removed from the customers of each gender, from the states before and after it.
WITH commits AS (SELECT c, row_number() OVER (ORDER BY c) AS n FROM (SELECT DISTINCT _commit_time AS c FROM customer_store)),
log AS (SELECT *, row_number() OVER () AS r FROM customer_store),
ends AS (
  SELECT l.r, min(x._commit_time) AS gone FROM log l
  JOIN customer_store x ON x.id = l.id AND x.date IS NOT DISTINCT FROM l.date AND x._op IN ('upsert', 'delete') AND x._commit_time > l._commit_time GROUP BY l.r),
life AS (SELECT l.gender, l._commit_time AS came, e.gone FROM log l LEFT JOIN ends e USING (r) WHERE l._op <> 'delete'),
state AS (
  SELECT k.c, life.gender, count(*) FILTER (came = k.c) AS added, count(*) FILTER (gone = k.c) AS removed,
         count(*) FILTER (came <= k.c AND (gone IS NULL OR gone > k.c)) AS rows
  FROM commits k CROSS JOIN life GROUP BY ALL)
SELECT c AS _commit_time, gender, added, removed, rows FROM state WHERE added > 0 OR removed > 0
