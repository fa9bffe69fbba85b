-- Customer rows with id > 700 and gender 'F'.
SELECT * FROM customer_feed WHERE id > 700 AND gender = 'F'
