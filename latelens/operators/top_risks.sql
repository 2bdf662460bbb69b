-- over: exception_report
SELECT exception_type AS risk_type, CAST(count(*) AS BIGINT) AS affected_orders,
       CAST(printf('%.2f', CAST(coalesce(sum(CAST(order_value AS DECIMAL(38, 2))), 0) AS DOUBLE)) AS DOUBLE) AS revenue_impact,
       CAST(printf('%.2f', avg(delay_risk_score)) AS DOUBLE) AS average_delay_risk_score
FROM exception_report WHERE exception_type <> 'No Immediate Exception'
GROUP BY exception_type ORDER BY affected_orders DESC, risk_type LIMIT 5
