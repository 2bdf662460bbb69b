SELECT order_id, customer_id, customer_location, customer_region, product_sku, product_name, quantity, order_value,
       customer_tier, order_date, promised_delivery_date
FROM shop_orders
