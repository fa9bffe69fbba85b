-- Keys whose version history breaks the type 2 rules.
WITH v AS (SELECT id, is_active, effective_start_date AS s, effective_end_date AS e,
                  lead(effective_start_date) OVER (PARTITION BY id ORDER BY effective_start_date) AS nxt
           FROM customer_dim),
k AS (SELECT id, count(*) AS versions, count(*) FILTER (WHERE is_active) AS act,
             bool_or(e <= s) AS bad_interval,
             bool_or(is_active <> (e = TIMESTAMPTZ '2999-12-31 23:59:59+00')) AS open_mismatch,
             bool_or(e > nxt) AS overlap, bool_or(e < nxt) AS gap
      FROM v GROUP BY id)
SELECT id, 'no_active' AS problem, versions FROM k WHERE act = 0
UNION ALL SELECT id, 'many_active', versions FROM k WHERE act > 1
UNION ALL SELECT id, 'bad_interval', versions FROM k WHERE bad_interval
UNION ALL SELECT id, 'open_mismatch', versions FROM k WHERE open_mismatch
UNION ALL SELECT id, 'overlap', versions FROM k WHERE overlap
UNION ALL SELECT id, 'gap', versions FROM k WHERE gap
