-- over: exception_report
SELECT order_id, exception_type, exception_reason, owning_team, escalation_required, is_exception
FROM exception_report
