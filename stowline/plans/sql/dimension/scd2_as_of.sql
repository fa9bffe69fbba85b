-- Versions valid at 2022-12-01 00:00:00 UTC.
SELECT * FROM customer_dim WHERE effective_start_date <= TIMESTAMPTZ '2022-12-01 00:00:00+00' AND effective_end_date > TIMESTAMPTZ '2022-12-01 00:00:00+00'
