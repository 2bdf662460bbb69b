-- over: exception_report
SELECT order_id, customer_region, customer_tier, product_name, quantity, order_value, delay_risk_score,
       delay_risk_category, exception_type, exception_priority, owning_team, recommended_warehouse_name,
       recommended_courier_name, recommended_action
FROM exception_report
WHERE delay_risk_category IS NOT NULL AND exception_priority IS NOT NULL AND customer_region IS NOT NULL
  AND customer_tier IS NOT NULL
ORDER BY exception_priority, delay_risk_score DESC, order_id
