-- over: exception_report
SELECT customer_region, customer_tier, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical')) AS BIGINT) AS at_risk_orders,
       CAST(count(*) FILTER (WHERE escalation_required) AS BIGINT) AS escalations,
       CAST(coalesce(sum(CAST(order_value AS DECIMAL(38, 2))) FILTER (WHERE delay_risk_category IN ('High', 'Critical')), 0) AS DOUBLE) AS revenue_at_risk,
       CAST(printf('%.2f', count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical')) * 100.0 / count(*)) AS DOUBLE) AS at_risk_rate
FROM exception_report GROUP BY customer_region, customer_tier
