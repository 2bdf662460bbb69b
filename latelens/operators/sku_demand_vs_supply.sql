WITH s AS (SELECT product_sku, sum(available_quantity) AS total_available, count(DISTINCT warehouse_id) AS sites,
                  max(available_quantity) AS max_pos
           FROM inventory GROUP BY product_sku)
SELECT o.product_sku, CAST(count(*) AS BIGINT) AS order_rows, CAST(sum(o.quantity) AS BIGINT) AS ordered_units,
       CAST(coalesce(max(s.total_available), 0) AS BIGINT) AS total_available,
       CAST(coalesce(max(s.sites), 0) AS BIGINT) AS sites_holding,
       CAST(count(*) FILTER (WHERE s.max_pos IS NULL OR o.quantity > s.max_pos) AS BIGINT) AS unfillable_rows,
       CAST(greatest(sum(o.quantity) - coalesce(max(s.total_available), 0), 0) AS BIGINT) AS shortfall
FROM shop_orders o LEFT JOIN s ON s.product_sku = o.product_sku GROUP BY o.product_sku
