-- over: inventory_risk_report
SELECT * FROM inventory_risk_report
ORDER BY CASE stockout_risk WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 99 END,
         available_quantity, warehouse_id, product_sku
LIMIT 10
