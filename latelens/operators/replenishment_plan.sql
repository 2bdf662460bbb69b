-- over: exception_report
WITH pos AS (
  SELECT * FROM inventory
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_sku
                             ORDER BY available_quantity DESC, safety_stock_level, reorder_point) = 1
), routed AS (
  SELECT recommended_warehouse_id AS warehouse_id, product_sku, sum(quantity) AS units
  FROM exception_report GROUP BY 1, 2
), stock AS (
  SELECT pos.*, CAST(coalesce(units, 0) AS BIGINT) AS routed_units,
         CAST(available_quantity - coalesce(units, 0) AS BIGINT) AS projected_stock
  FROM pos LEFT JOIN routed USING (warehouse_id, product_sku)
)
SELECT warehouse_id, product_sku, available_quantity, routed_units, projected_stock,
       CASE WHEN projected_stock <= safety_stock_level THEN 'Critical Replenishment Needed'
            ELSE 'Reorder Needed' END AS replenishment_status,
       CAST(greatest(safety_stock_level, reorder_point, floor(reorder_point * 1.25)) AS BIGINT) + 1 - projected_stock
         AS units_to_order
FROM stock WHERE projected_stock <= safety_stock_level OR projected_stock <= reorder_point
