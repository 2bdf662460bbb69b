-- over: exception_report
SELECT recommended_warehouse_id, recommended_warehouse_name, recommended_warehouse_region,
       CAST(count(*) AS BIGINT) AS orders_routed,
       round_even(avg(warehouse_utilization_rate) * 100, 0) / 100 AS average_warehouse_utilization,
       round_even(avg(delay_risk_score) * 100, 0) / 100 AS average_delay_risk_score,
       CAST(count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical')) AS BIGINT) AS high_risk_orders,
       CAST(coalesce(sum(CAST(order_value AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue_total
FROM exception_report GROUP BY ALL
ORDER BY high_risk_orders DESC, recommended_warehouse_id NULLS LAST
