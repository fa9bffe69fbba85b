-- What each save mode leaves after a customers write and an orders write.
SELECT 'append' AS mode, * FROM deliveries
UNION ALL SELECT 'overwrite', * FROM deliveries WHERE entity = 'orders'
UNION ALL SELECT 'ignore', * FROM deliveries WHERE entity = 'customers'
UNION ALL SELECT 'errorifexists', * FROM deliveries WHERE entity = 'customers'
