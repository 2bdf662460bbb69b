SELECT o.order_id, o.product_sku, o.quantity, i.warehouse_id, i.available_quantity, i.safety_stock_level,
       i.reorder_point
FROM shop_orders o JOIN inventory i ON i.product_sku = o.product_sku AND i.available_quantity >= o.quantity
