-- over: exception_report
SELECT order_id, customer_region, customer_tier, order_value, delay_risk_score, delay_risk_category,
       exception_type, exception_priority, owning_team, recommended_action
FROM exception_report WHERE exception_priority IN ('P1', 'P2')
ORDER BY exception_priority, delay_risk_score DESC, order_id, order_value DESC LIMIT 10
