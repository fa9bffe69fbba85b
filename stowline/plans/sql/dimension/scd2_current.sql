-- Active versions of the customer dimension.
SELECT * EXCLUDE (is_active) FROM customer_dim WHERE is_active
