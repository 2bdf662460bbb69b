SELECT order_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (order_id, customer_id, customer_location, customer_region, product_sku, product_name,
                            quantity, order_value, customer_tier, order_date, promised_delivery_date)) AS BIGINT) AS distinct_versions,
       count(DISTINCT (order_id, customer_id, customer_location, customer_region, product_sku, product_name,
                       quantity, order_value, customer_tier, order_date, promised_delivery_date)) = 1 AS exact_repeat,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM shop_orders GROUP BY order_id HAVING count(*) >= 2
