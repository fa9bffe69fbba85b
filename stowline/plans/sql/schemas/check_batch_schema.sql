-- What the table shop.customers can take of the columns of two batch tables.
WITH c AS (SELECT DISTINCT table_schema || '.' || table_name AS t, column_name AS col, data_type AS type FROM catalog_columns),
target AS (SELECT * FROM c WHERE t = 'shop.customers'),
pairs AS (
  SELECT b.batch, coalesce(n.col, o.col) AS col, n.type AS batch_type, o.type AS target_type
  FROM (VALUES ('staging.customers'), ('shop.customer_dim')) b(batch),
       LATERAL (SELECT col FROM c WHERE t = b.batch UNION SELECT col FROM target) k
  LEFT JOIN c n ON n.t = b.batch AND n.col = k.col LEFT JOIN target o ON o.col = k.col),
r AS (
  SELECT *, list_position(['tinyint', 'smallint', 'int', 'bigint'], lower(batch_type)) AS b1, list_position(['tinyint', 'smallint', 'int', 'bigint'], lower(target_type)) AS t1,
         list_position(['char', 'varchar', 'text', 'longtext'], lower(batch_type)) AS b2, list_position(['char', 'varchar', 'text', 'longtext'], lower(target_type)) AS t2 FROM pairs)
SELECT batch, col AS "column", batch_type, target_type,
       CASE WHEN batch_type IS NULL THEN 'absent'
            WHEN target_type IS NULL THEN CASE WHEN lower(col) IN (SELECT lower(col) FROM target) THEN 'refused' ELSE 'added' END
            WHEN lower(batch_type) = lower(target_type) THEN 'same'
            WHEN t1 > 0 AND b1 > t1 OR t2 > 0 AND b2 > t2 THEN 'widened' ELSE 'refused' END AS verdict
FROM r
