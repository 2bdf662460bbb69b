-- over: exception_report
SELECT order_id, delay_risk_category, customer_tier, recommended_action FROM exception_report
