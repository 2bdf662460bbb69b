WITH o AS (SELECT order_id, count(*) AS order_rows FROM shop_orders GROUP BY order_id),
d AS (SELECT order_id, count(DISTINCT delivery_id) AS delivery_count FROM delivery_history GROUP BY order_id)
SELECT coalesce(o.order_id, d.order_id) AS order_id, CAST(coalesce(o.order_rows, 0) AS BIGINT) AS order_rows,
       CAST(coalesce(d.delivery_count, 0) AS BIGINT) AS delivery_count,
       CASE WHEN coalesce(o.order_rows, 0) > 0 AND coalesce(d.delivery_count, 0) = 0 THEN 'undelivered'
            WHEN coalesce(o.order_rows, 0) = 0 THEN 'orphan_delivery'
            WHEN d.delivery_count > 1 THEN 'multiple_deliveries' ELSE 'delivered' END AS match_status
FROM o FULL OUTER JOIN d ON d.order_id = o.order_id
