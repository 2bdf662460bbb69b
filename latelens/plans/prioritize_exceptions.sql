-- over: exception_report
SELECT order_id, exception_type, delay_risk_category, exception_priority FROM exception_report
