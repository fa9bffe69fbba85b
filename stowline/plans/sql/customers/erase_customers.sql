-- Every stored row of customers that no request names.
SELECT _commit_time, _op, id, date, name, email, gender, created_date, updated_date, w_create_ts
FROM customer_store WHERE id NOT IN (SELECT id FROM customer_patches)
