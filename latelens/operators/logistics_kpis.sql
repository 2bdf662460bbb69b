-- over: exception_report
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE is_exception) AS n_exc,
         count(*) FILTER (WHERE exception_priority = 'P1') AS p1, count(*) FILTER (WHERE exception_priority = 'P2') AS p2,
         count(*) FILTER (WHERE exception_priority = 'P3') AS p3, count(*) FILTER (WHERE exception_priority = 'P4') AS p4,
         count(*) FILTER (WHERE delay_risk_category = 'High') AS hi, count(*) FILTER (WHERE delay_risk_category = 'Critical') AS cr,
         count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical')) AS risk,
         avg(delay_risk_score) AS avg_score,
         coalesce(sum(CAST(order_value AS DECIMAL(38, 2))) FILTER (WHERE delay_risk_category IN ('High', 'Critical')), 0) AS rev_risk,
         coalesce(sum(CAST(order_value AS DECIMAL(38, 2))) FILTER (WHERE exception_priority IN ('P1', 'P2')), 0) AS rev_p12,
         count(*) FILTER (WHERE NOT is_exception) AS clean,
         count(*) FILTER (WHERE delay_risk_category IN ('Low', 'Medium')) AS otif,
         count(*) FILTER (WHERE escalation_required) AS esc,
         count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical') AND customer_tier = 'Platinum') AS plat,
         count(*) FILTER (WHERE delay_risk_category IN ('High', 'Critical') AND customer_tier = 'Gold') AS gold,
         count(*) FILTER (WHERE exception_type IN ('Stockout Risk', 'Inventory Shortage')) AS stockout,
         count(*) FILTER (WHERE exception_type = 'Warehouse Congestion') AS congestion,
         count(*) FILTER (WHERE exception_type = 'Courier Delay') AS courier,
         count(*) FILTER (WHERE exception_type = 'Manual Review Required') AS review,
         coalesce(bool_or(delay_risk_category = 'Critical' OR exception_priority = 'P1'), FALSE) AS red,
         coalesce(bool_or(delay_risk_category = 'High' OR exception_priority = 'P2'), FALSE) AS amber
  FROM exception_report
)
SELECT CAST(n AS BIGINT) AS total_orders,
       CASE WHEN red THEN 'At Risk' WHEN amber THEN 'Watch' ELSE 'Healthy' END AS overall_status,
       CAST(n_exc AS BIGINT) AS active_exceptions,
       CAST(printf('%.2f', CASE WHEN n = 0 THEN 0.0 ELSE n_exc / n * 100 END) AS DOUBLE) AS active_exception_rate,
       CAST(p1 AS BIGINT) AS p1_exceptions, CAST(p2 AS BIGINT) AS p2_exceptions,
       CAST(p3 AS BIGINT) AS p3_exceptions, CAST(p4 AS BIGINT) AS p4_exceptions,
       CAST(p1 + p2 AS BIGINT) AS p1_p2_priority_exceptions,
       CAST(printf('%.2f', CASE WHEN n = 0 THEN 0.0 ELSE (p1 + p2) / n * 100 END) AS DOUBLE) AS priority_exception_rate,
       CAST(hi AS BIGINT) AS high_risk_orders, CAST(cr AS BIGINT) AS critical_risk_orders,
       CAST(printf('%.2f', CASE WHEN n = 0 THEN 0.0 ELSE risk / n * 100 END) AS DOUBLE) AS predicted_delay_rate,
       CASE WHEN avg_score IS NULL THEN NULL ELSE CAST(printf('%.2f', avg_score) AS DOUBLE) END AS average_delay_risk_score,
       CAST(printf('%.2f', CAST(rev_risk AS DOUBLE)) AS DOUBLE) AS revenue_at_risk,
       CAST(printf('%.2f', CAST(rev_p12 AS DOUBLE)) AS DOUBLE) AS p1_p2_revenue_at_risk,
       CAST(printf('%.2f', CASE WHEN n = 0 THEN 0.0 ELSE clean / n * 100 END) AS DOUBLE) AS perfect_order_rate_estimate,
       100.0 AS fill_rate_estimate,
       CAST(printf('%.2f', CASE WHEN n = 0 THEN 0.0 ELSE otif / n * 100 END) AS DOUBLE) AS otif_estimate,
       CAST(esc AS BIGINT) AS escalation_required_count,
       CAST(printf('%.2f', CASE WHEN n = 0 THEN 0.0 ELSE esc / n * 100 END) AS DOUBLE) AS escalation_rate,
       CAST(plat AS BIGINT) AS platinum_orders_at_risk, CAST(gold AS BIGINT) AS gold_orders_at_risk,
       CAST(stockout AS BIGINT) AS stockout_risk_count, CAST(congestion AS BIGINT) AS warehouse_congestion_count,
       CAST(courier AS BIGINT) AS courier_delay_count, CAST(review AS BIGINT) AS manual_review_count
FROM c
