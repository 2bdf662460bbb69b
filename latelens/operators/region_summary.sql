-- over: exception_report
SELECT customer_region, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE is_exception) AS BIGINT) AS active_exceptions,
       CAST(count(*) FILTER (WHERE escalation_required) AS BIGINT) AS escalations,
       round_even(avg(delay_risk_score) * 100, 0) / 100 AS average_delay_risk_score,
       CAST(coalesce(sum(CAST(order_value AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue_total,
       CAST(printf('%.2f', count(*) FILTER (WHERE is_exception) / count(*) * 100) AS DOUBLE) AS active_exception_rate
FROM exception_report WHERE customer_region IS NOT NULL GROUP BY customer_region
ORDER BY active_exceptions DESC, customer_region
