-- Rows and distinct ids as of every commit (one snapshot per commit).
WITH commits AS (SELECT DISTINCT _commit_time AS c FROM customer_store),
log AS (SELECT k.c, l.* FROM commits k JOIN customer_store l ON l._commit_time <= k.c),
cut AS (SELECT c, id, date, max(_commit_time) AS cut FROM log WHERE _op IN ('upsert', 'delete') GROUP BY c, id, date),
snap AS (
  SELECT l.c, l.id FROM log l LEFT JOIN cut x ON l.c = x.c AND l.id = x.id AND l.date IS NOT DISTINCT FROM x.date
  WHERE l._op <> 'delete' AND (x.cut IS NULL OR l._commit_time >= x.cut))
SELECT k.c AS _commit_time, count(s.id) AS rows, count(DISTINCT s.id) AS distinct_ids
FROM commits k LEFT JOIN snap s ON s.c = k.c GROUP BY k.c
