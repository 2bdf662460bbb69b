-- over: exception_report
WITH s AS (
  SELECT count(*) AS orders_assigned,
         round_even(avg(courier_delay_rate) * 100, 0) / 100 AS average_delay_rate,
         round_even(avg(delay_risk_score) * 100, 0) / 100 AS average_delay_risk_score,
         count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical')) AS high_risk_orders
  FROM exception_report GROUP BY recommended_courier_id, recommended_courier_name, recommended_courier_region
)
SELECT CAST(coalesce(sum(orders_assigned), 0) AS BIGINT) AS total_orders_assigned,
       CAST(coalesce(sum(high_risk_orders), 0) AS BIGINT) AS total_high_risk_orders,
       avg(average_delay_rate) AS average_delay_rate, avg(average_delay_risk_score) AS average_delay_risk_score
FROM s
