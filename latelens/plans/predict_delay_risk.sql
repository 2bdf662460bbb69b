-- over: exception_report
SELECT order_id, promised_delivery_window_days, delay_risk_score, delay_risk_category, delay_risk_explanation
FROM exception_report
