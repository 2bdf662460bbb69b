WITH placed AS (SELECT order_id, min(order_date) AS order_date FROM shop_orders GROUP BY order_id),
weekly AS (
  SELECT courier_id, CAST(date_trunc('week', order_date + CAST(actual_delivery_days AS INTEGER)) AS DATE) AS delivery_week,
         count(*) AS deliveries, count(*) FILTER (WHERE actual_delivery_days > promised_delivery_days) AS late_deliveries
  FROM (SELECT DISTINCT * FROM delivery_history) LEFT JOIN placed USING (order_id) GROUP BY 1, 2
)
SELECT *, late_deliveries * 100.0 / deliveries AS late_rate,
       CASE WHEN delivery_week IS NOT NULL THEN late_deliveries * 100.0 / deliveries
         - lag(late_deliveries * 100.0 / deliveries) OVER (PARTITION BY courier_id, delivery_week IS NULL ORDER BY delivery_week)
       END AS late_rate_change
FROM weekly
