-- over: exception_report
SELECT facet, value FROM (
  SELECT DISTINCT 1 AS i, 'delay_risk_category' AS facet, delay_risk_category AS value FROM exception_report
  UNION SELECT DISTINCT 2, 'exception_priority', exception_priority FROM exception_report
  UNION SELECT DISTINCT 3, 'customer_region', customer_region FROM exception_report
  UNION SELECT DISTINCT 4, 'customer_tier', customer_tier FROM exception_report
) WHERE value IS NOT NULL ORDER BY i, value
