-- over: exception_report
SELECT exception_type, CAST(count(*) AS BIGINT) AS order_count,
       CAST(coalesce(sum(CAST(order_value AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue_total,
       round_even(avg(delay_risk_score) * 100, 0) / 100 AS average_delay_risk_score
FROM exception_report GROUP BY exception_type ORDER BY order_count DESC, exception_type
