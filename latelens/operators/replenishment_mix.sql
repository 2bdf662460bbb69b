-- over: inventory_risk_report
SELECT l.replenishment_status, CAST(count(r.replenishment_status) AS BIGINT) AS position_count
FROM (VALUES (1, 'Critical Replenishment Needed'), (2, 'Reorder Needed'), (3, 'Monitor Closely'), (4, 'Healthy'))
  AS l(k, replenishment_status)
LEFT JOIN inventory_risk_report r ON r.replenishment_status = l.replenishment_status
GROUP BY l.k, l.replenishment_status ORDER BY l.k
