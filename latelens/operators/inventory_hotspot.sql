-- over: inventory_risk_report
WITH hot AS (SELECT * FROM inventory_risk_report WHERE stockout_risk IN ('High', 'Critical')),
site AS (SELECT warehouse_id, count(*) AS n FROM hot GROUP BY warehouse_id ORDER BY n DESC, warehouse_id LIMIT 1),
urgent AS (SELECT * FROM hot ORDER BY CASE stockout_risk WHEN 'Critical' THEN 1 ELSE 2 END, available_quantity,
                                       warehouse_id, product_sku LIMIT 1)
SELECT (SELECT count(*) FROM hot) = 0 AS all_clear,
       (SELECT warehouse_id FROM site) AS hotspot_warehouse_id,
       CAST(coalesce((SELECT n FROM site), 0) AS BIGINT) AS hotspot_count,
       (SELECT warehouse_id FROM urgent) AS urgent_warehouse_id,
       (SELECT product_sku FROM urgent) AS urgent_product_sku,
       (SELECT product_name FROM urgent) AS urgent_product_name,
       (SELECT stockout_risk FROM urgent) AS urgent_stockout_risk,
       (SELECT available_quantity FROM urgent) AS urgent_available_quantity
