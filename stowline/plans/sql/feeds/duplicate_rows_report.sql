-- Lines repeated verbatim inside one delivered customer file.
SELECT batch_id, id, name, email, gender, created_date, updated_date, count(*) AS copies
FROM customer_feed GROUP BY ALL HAVING count(*) > 1
