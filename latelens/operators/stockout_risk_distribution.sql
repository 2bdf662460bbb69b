-- over: inventory_risk_report
SELECT l.stockout_risk, CAST(count(r.stockout_risk) AS BIGINT) AS position_count
FROM (VALUES (1, 'Critical'), (2, 'High'), (3, 'Medium'), (4, 'Low')) AS l(k, stockout_risk)
LEFT JOIN inventory_risk_report r ON r.stockout_risk = l.stockout_risk
GROUP BY l.k, l.stockout_risk ORDER BY l.k
