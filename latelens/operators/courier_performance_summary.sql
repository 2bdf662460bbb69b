-- over: exception_report
SELECT recommended_courier_id, recommended_courier_name, recommended_courier_region,
       CAST(count(*) AS BIGINT) AS orders_assigned,
       round_even(avg(courier_on_time_rate) * 100, 0) / 100 AS average_on_time_rate,
       round_even(avg(courier_delay_rate) * 100, 0) / 100 AS average_delay_rate,
       round_even(avg(delay_risk_score) * 100, 0) / 100 AS average_delay_risk_score,
       CAST(count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical')) AS BIGINT) AS high_risk_orders,
       CAST(coalesce(sum(CAST(order_value AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue_total
FROM exception_report GROUP BY ALL
ORDER BY high_risk_orders DESC, recommended_courier_id NULLS LAST
