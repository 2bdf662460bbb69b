-- over: exception_report
WITH f AS (
  SELECT coalesce(bool_or(exception_type = 'Courier Delay'), FALSE) AS a1,
         coalesce(bool_or(exception_type = 'Stockout Risk'), FALSE) AS a2,
         coalesce(bool_or(exception_type = 'Warehouse Congestion'), FALSE) AS a3,
         coalesce(bool_or(exception_priority = 'P1'), FALSE) AS a4
  FROM exception_report
), a AS (
  SELECT 1 AS k, 'review_couriers' AS action_kind, 'Review courier allocation and performance on delayed lanes.' AS action_text FROM f WHERE a1
  UNION ALL SELECT 2, 'replenish_stock', 'Replenish stock at sites with high stockout risk.' FROM f WHERE a2
  UNION ALL SELECT 3, 'rebalance_warehouses', 'Rebalance order volume away from congested sites.' FROM f WHERE a3
  UNION ALL SELECT 4, 'escalate_p1', 'Escalate P1 exceptions to the control tower today.' FROM f WHERE a4
  UNION ALL SELECT 5, 'protect_premium', 'Protect premium and high-value orders with proactive updates.'
)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS position, action_kind, action_text FROM a ORDER BY k
