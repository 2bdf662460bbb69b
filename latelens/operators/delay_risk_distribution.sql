-- over: exception_report
SELECT l.delay_risk_category, CAST(count(r.delay_risk_category) AS BIGINT) AS order_count
FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Critical')) AS l(k, delay_risk_category)
LEFT JOIN exception_report r ON r.delay_risk_category = l.delay_risk_category
GROUP BY l.k, l.delay_risk_category ORDER BY l.k
