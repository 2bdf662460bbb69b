-- over: exception_report
WITH pred AS (
  SELECT recommended_courier_id AS courier_id, max(recommended_courier_name) AS courier_name,
         count(*) AS orders_assigned,
         count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical')) AS risk
  FROM exception_report WHERE recommended_courier_id IS NOT NULL GROUP BY 1
), seen AS (
  SELECT courier_id, count(*) AS deliveries,
         count(*) FILTER (WHERE actual_delivery_days > promised_delivery_days) AS late
  FROM (SELECT DISTINCT * FROM delivery_history) GROUP BY courier_id
)
SELECT coalesce(pred.courier_id, seen.courier_id) AS courier_id, pred.courier_name,
       CAST(coalesce(pred.orders_assigned, 0) AS BIGINT) AS orders_assigned,
       pred.risk * 100.0 / pred.orders_assigned AS predicted_at_risk_rate,
       CAST(coalesce(seen.deliveries, 0) AS BIGINT) AS deliveries,
       seen.late * 100.0 / seen.deliveries AS observed_late_rate,
       pred.risk * 100.0 / pred.orders_assigned - seen.late * 100.0 / seen.deliveries AS calibration_gap
FROM pred FULL OUTER JOIN seen ON seen.courier_id = pred.courier_id
