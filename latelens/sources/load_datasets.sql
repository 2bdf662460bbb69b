SELECT 'shop_orders' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_orders
UNION ALL SELECT 'warehouses', CAST(count(*) AS BIGINT) FROM warehouses
UNION ALL SELECT 'inventory', CAST(count(*) AS BIGINT) FROM inventory
UNION ALL SELECT 'couriers', CAST(count(*) AS BIGINT) FROM couriers
UNION ALL SELECT 'delivery_history', CAST(count(*) AS BIGINT) FROM delivery_history
