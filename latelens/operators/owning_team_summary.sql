-- over: exception_report
SELECT owning_team, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE escalation_required) AS BIGINT) AS escalations,
       CAST(coalesce(sum(CAST(order_value AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue_total,
       round_even(avg(delay_risk_score) * 100, 0) / 100 AS average_delay_risk_score
FROM exception_report GROUP BY owning_team ORDER BY order_count DESC, owning_team
