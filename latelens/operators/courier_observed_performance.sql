WITH d AS (SELECT DISTINCT * FROM delivery_history),
per AS (SELECT courier_id, count(*) AS deliveries,
               count(*) FILTER (WHERE actual_delivery_days > promised_delivery_days) AS late,
               avg(actual_delivery_days) AS average_actual_days
        FROM d GROUP BY courier_id)
SELECT coalesce(per.courier_id, c.courier_id) AS courier_id, c.courier_name,
       CAST(coalesce(per.deliveries, 0) AS BIGINT) AS deliveries, CAST(coalesce(per.late, 0) AS BIGINT) AS late_deliveries,
       per.late * 100.0 / per.deliveries AS observed_delay_rate, c.delay_rate AS declared_delay_rate,
       per.late * 100.0 / per.deliveries - c.delay_rate AS rate_gap, per.average_actual_days
FROM per FULL OUTER JOIN couriers c ON c.courier_id = per.courier_id
