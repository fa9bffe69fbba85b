-- The snapshot after replacing the whole table with the patch rows.
WITH batch AS (
  SELECT id, strftime(timezone('UTC', updated_date), '%Y%m%d') AS date, name, email, gender, created_date, updated_date,
         TIMESTAMPTZ '2023-01-01 00:00:00+00' AS w_create_ts FROM customer_patches)
SELECT '20230101000000000' AS _commit_time, * FROM batch
