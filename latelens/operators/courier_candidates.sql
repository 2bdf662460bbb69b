SELECT o.order_id, o.customer_region, c.courier_id, c.region AS courier_region
FROM shop_orders o JOIN couriers c ON c.region = o.customer_region OR c.region = 'National'
UNION ALL
SELECT o.order_id, o.customer_region, c.courier_id, c.region
FROM shop_orders o, couriers c
WHERE NOT EXISTS (SELECT 1 FROM couriers c2 WHERE c2.region = o.customer_region OR c2.region = 'National')
