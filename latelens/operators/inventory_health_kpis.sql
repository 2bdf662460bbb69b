-- over: inventory_risk_report
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE stockout_risk IN ('High', 'Critical')) AS BIGINT) AS high_critical_count,
       CAST(count(*) FILTER (WHERE replenishment_status = 'Critical Replenishment Needed') AS BIGINT) AS critical_replenishment_count,
       CAST(count(*) FILTER (WHERE replenishment_status = 'Reorder Needed') AS BIGINT) AS reorder_needed_count,
       CAST(count(*) FILTER (WHERE replenishment_status = 'Healthy') AS BIGINT) AS healthy_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE replenishment_status = 'Healthy') * 100.0 / count(*) END AS healthy_pct,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE stockout_risk IN ('High', 'Critical')) * 100.0 / count(*) END AS high_critical_pct
FROM inventory_risk_report
