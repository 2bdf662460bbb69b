SELECT o.order_id, o.product_sku, o.quantity, i.warehouse_id, i.available_quantity, i.safety_stock_level,
       i.reorder_point, w.warehouse_name, w.city, w.region, w.max_daily_capacity, w.current_daily_load,
       w.utilization_rate
FROM shop_orders o JOIN inventory i ON i.product_sku = o.product_sku AND i.available_quantity >= o.quantity
LEFT JOIN warehouses w ON w.warehouse_id = i.warehouse_id
