SELECT warehouse_id, product_sku, product_name, available_quantity, safety_stock_level, reorder_point,
       CASE WHEN available_quantity <= safety_stock_level THEN 'Critical' WHEN available_quantity <= reorder_point THEN 'High'
            WHEN available_quantity <= 1.25 * reorder_point THEN 'Medium' ELSE 'Low' END AS stockout_risk,
       CASE WHEN available_quantity <= safety_stock_level THEN 'Critical Replenishment Needed'
            WHEN available_quantity <= reorder_point THEN 'Reorder Needed'
            WHEN available_quantity <= 1.25 * reorder_point THEN 'Monitor Closely' ELSE 'Healthy' END AS replenishment_status
FROM inventory
