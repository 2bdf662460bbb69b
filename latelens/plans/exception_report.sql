-- The order risk report, restated with plain joins, CASE rules and row_number.
WITH o AS MATERIALIZED (
  SELECT *, row_number() OVER () AS rid,
         greatest(CAST(promised_delivery_date - order_date AS BIGINT), 1) AS w
  FROM shop_orders
), pos AS (
  SELECT i.warehouse_id, i.product_sku, i.available_quantity, i.safety_stock_level, i.reorder_point,
         wh.warehouse_name, wh.city, wh.region AS site_region, wh.max_daily_capacity,
         wh.current_daily_load, wh.utilization_rate,
         CASE WHEN i.available_quantity <= i.safety_stock_level THEN 'Critical'
              WHEN i.available_quantity <= i.reorder_point THEN 'High'
              WHEN i.available_quantity * 4 <= i.reorder_point * 5 THEN 'Medium' ELSE 'Low' END AS stock_risk
  FROM inventory i LEFT JOIN warehouses wh ON wh.warehouse_id = i.warehouse_id
), site_pairs AS (
  SELECT o.rid, p.*, o.quantity, o.customer_region,
         CASE WHEN p.site_region = o.customer_region THEN 40 WHEN p.site_region = 'National' THEN 20 ELSE -10 END AS f1,
         CASE WHEN p.available_quantity - o.quantity > p.safety_stock_level THEN 30
              WHEN p.available_quantity - o.quantity = p.safety_stock_level THEN 10 ELSE -20 END AS f2,
         CASE WHEN p.utilization_rate < 85 THEN 20 WHEN p.utilization_rate <= 90 THEN 5 ELSE -30 END AS f3,
         CASE WHEN p.max_daily_capacity <> 0 AND p.current_daily_load / p.max_daily_capacity < 0.8 THEN 10
              WHEN p.max_daily_capacity <> 0 AND p.current_daily_load / p.max_daily_capacity <= 0.9 THEN 0
              ELSE -10 END AS f4,
         CASE p.stock_risk WHEN 'Low' THEN 10 WHEN 'Medium' THEN 0 WHEN 'High' THEN -10 ELSE -20 END AS f5,
         concat_ws('; ',
           CASE WHEN p.site_region = o.customer_region THEN 'site serves the customer''s region'
                WHEN p.site_region = 'National' THEN 'national site' ELSE 'site is outside the customer''s region' END,
           CASE WHEN p.available_quantity - o.quantity > p.safety_stock_level THEN 'stock stays above safety level after the order'
                WHEN p.available_quantity - o.quantity = p.safety_stock_level THEN 'stock falls exactly to safety level'
                ELSE 'order takes stock below safety level' END,
           CASE WHEN p.utilization_rate < 85 THEN 'site utilisation below 85%'
                WHEN p.utilization_rate <= 90 THEN 'site utilisation between 85% and 90%'
                ELSE 'site utilisation above 90% or unknown' END,
           CASE WHEN p.max_daily_capacity <> 0 AND p.current_daily_load / p.max_daily_capacity < 0.8 THEN 'daily load below 80% of capacity'
                WHEN p.max_daily_capacity <> 0 AND p.current_daily_load / p.max_daily_capacity <= 0.9 THEN 'daily load between 80% and 90% of capacity'
                ELSE 'daily load above 90% of capacity or capacity unknown' END,
           CASE p.stock_risk WHEN 'Low' THEN 'low stockout risk' WHEN 'Medium' THEN 'medium stockout risk'
                WHEN 'High' THEN 'high stockout risk' ELSE 'critical stockout risk' END) AS reason
  FROM o JOIN pos p ON p.product_sku = o.product_sku AND p.available_quantity >= o.quantity
), site_best AS (
  SELECT * FROM (
    SELECT *, greatest(0, least(100, f1 + f2 + f3 + f4 + f5)) AS score,
           row_number() OVER (PARTITION BY rid ORDER BY greatest(0, least(100, f1 + f2 + f3 + f4 + f5)) DESC,
                              warehouse_id, available_quantity DESC, safety_stock_level, reorder_point) AS rn
    FROM site_pairs) WHERE rn = 1
), courier_pairs AS (
  SELECT o.rid, c.* FROM o JOIN couriers c ON c.region = o.customer_region OR c.region = 'National'
  UNION ALL
  SELECT o.rid, c.* FROM o, couriers c
  WHERE NOT EXISTS (SELECT 1 FROM couriers c2 WHERE c2.region = o.customer_region OR c2.region = 'National')
), courier_scored AS (
  SELECT cp.*, o.w,
         greatest(0, least(100,
           (CASE WHEN cp.region = o.customer_region THEN 40 WHEN cp.region = 'National' THEN 25 ELSE -20 END)
         + (CASE WHEN cp.on_time_rate >= 95 THEN 25 WHEN cp.on_time_rate >= 90 THEN 20 WHEN cp.on_time_rate >= 85 THEN 10
                 WHEN cp.on_time_rate >= 80 THEN 5 ELSE -15 END)
         + (CASE WHEN cp.delay_rate <= 8 THEN 20 WHEN cp.delay_rate <= 15 THEN 10 WHEN cp.delay_rate <= 20 THEN 0 ELSE -20 END)
         + (CASE WHEN cp.average_delivery_days <= o.w THEN 15 ELSE -15 END)
         + (CASE WHEN cp.cost_per_km <= 18 THEN 8 WHEN cp.cost_per_km <= 25 THEN 4 ELSE -3 END)
         + (CASE WHEN o.w <= 1 THEN (CASE WHEN cp.average_delivery_days <= 1 THEN 10 ELSE -20 END) ELSE 0 END))) AS score,
         concat_ws('; ',
           CASE WHEN cp.region = o.customer_region THEN 'courier serves the customer''s region'
                WHEN cp.region = 'National' THEN 'national courier' ELSE 'courier is outside the customer''s region' END,
           CASE WHEN cp.on_time_rate >= 95 THEN 'on-time rate 95% or more' WHEN cp.on_time_rate >= 90 THEN 'on-time rate 90% to 95%'
                WHEN cp.on_time_rate >= 85 THEN 'on-time rate 85% to 90%' WHEN cp.on_time_rate >= 80 THEN 'on-time rate 80% to 85%'
                ELSE 'on-time rate below 80%' END,
           CASE WHEN cp.delay_rate <= 8 THEN 'delay rate 8% or less' WHEN cp.delay_rate <= 15 THEN 'delay rate 8% to 15%'
                WHEN cp.delay_rate <= 20 THEN 'delay rate 15% to 20%' ELSE 'delay rate above 20%' END,
           CASE WHEN cp.average_delivery_days <= o.w THEN 'average delivery fits the promised window'
                ELSE 'average delivery exceeds the promised window' END,
           CASE WHEN cp.cost_per_km <= 18 THEN 'low cost per km' WHEN cp.cost_per_km <= 25 THEN 'moderate cost per km'
                ELSE 'high or unknown cost per km' END,
           CASE WHEN o.w <= 1 THEN (CASE WHEN cp.average_delivery_days <= 1 THEN 'can deliver a one-day promise'
                                          ELSE 'too slow for a one-day promise' END) END) AS reason
  FROM courier_pairs cp JOIN o ON o.rid = cp.rid
), courier_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, courier_id) AS rn
                 FROM courier_scored) WHERE rn = 1
), routed AS (
  SELECT o.*,
         s.warehouse_id AS site_id, s.warehouse_name AS site_name, s.site_region, s.utilization_rate AS site_util,
         coalesce(s.score, 0) AS site_score,
         CASE WHEN s.rid IS NULL THEN 'Critical' WHEN s.score >= 80 THEN 'Low' WHEN s.score >= 60 THEN 'Medium'
              WHEN s.score >= 40 THEN 'High' ELSE 'Critical' END AS site_level,
         coalesce(s.stock_risk, 'Critical') AS stock_risk,
         s.available_quantity - o.quantity AS remaining,
         CASE WHEN s.rid IS NOT NULL THEN s.reason
              WHEN o.product_sku IN (SELECT product_sku FROM inventory)
                THEN 'No site holds enough stock of this SKU for the ordered quantity'
              ELSE 'No stock position holds this SKU' END AS site_reason,
         c.courier_id, c.courier_name, c.region AS courier_region, c.score AS courier_score,
         CASE WHEN c.score >= 80 THEN 'Low' WHEN c.score >= 60 THEN 'Medium' WHEN c.score >= 40 THEN 'High'
              ELSE 'Critical' END AS courier_level,
         c.on_time_rate AS courier_on_time, c.delay_rate AS courier_delay, c.average_delivery_days AS courier_days,
         c.reason AS courier_reason
  FROM o LEFT JOIN site_best s ON s.rid = o.rid LEFT JOIN courier_best c ON c.rid = o.rid
), delay AS (
  SELECT *,
    greatest(0, least(100,
      (CASE WHEN coalesce(site_util, 0) > 90 THEN 25 WHEN coalesce(site_util, 0) >= 85 THEN 15 ELSE 0 END)
    + (CASE WHEN courier_delay > 20 THEN 25 WHEN courier_delay >= 15 THEN 15 WHEN courier_delay >= 10 THEN 8 ELSE 0 END)
    + (CASE WHEN w <= 1 THEN 20 WHEN w <= 2 THEN 10 ELSE 0 END)
    + (CASE WHEN courier_days > w THEN 15 ELSE 0 END)
    + (CASE WHEN site_region = 'National' THEN 8 WHEN coalesce(site_region <> customer_region, TRUE) THEN 15 ELSE 0 END)
    + (CASE stock_risk WHEN 'Critical' THEN 20 WHEN 'High' THEN 15 WHEN 'Medium' THEN 8 ELSE 0 END)
    + (CASE site_level WHEN 'Critical' THEN 15 WHEN 'High' THEN 10 WHEN 'Medium' THEN 5 ELSE 0 END)
    + (CASE courier_level WHEN 'Critical' THEN 15 WHEN 'High' THEN 10 WHEN 'Medium' THEN 5 ELSE 0 END)
    + (CASE WHEN customer_tier = 'Platinum' THEN 20 WHEN customer_tier = 'Gold' THEN 10 ELSE 0 END))) AS dscore,
    concat_ws('; ',
      CASE WHEN coalesce(site_util, 0) > 90 THEN 'fulfilment site above 90% utilisation'
           WHEN coalesce(site_util, 0) >= 85 THEN 'fulfilment site at 85% to 90% utilisation'
           ELSE 'fulfilment site utilisation normal' END,
      CASE WHEN courier_delay > 20 THEN 'courier delay rate above 20%' WHEN courier_delay >= 15 THEN 'courier delay rate 15% to 20%'
           WHEN courier_delay >= 10 THEN 'courier delay rate 10% to 15%' ELSE 'courier delay rate low' END,
      CASE WHEN w <= 1 THEN 'one-day promise' WHEN w <= 2 THEN 'two-day promise' ELSE 'promise window comfortable' END,
      CASE WHEN courier_days > w THEN 'courier average exceeds the promise window'
           ELSE 'courier average fits the promise window' END,
      CASE WHEN site_region = 'National' THEN 'shipped from a national site'
           WHEN coalesce(site_region <> customer_region, TRUE) THEN 'shipped from outside the customer''s region'
           ELSE 'shipped from the customer''s region' END,
      CASE stock_risk WHEN 'Critical' THEN 'critical stockout risk' WHEN 'High' THEN 'high stockout risk'
           WHEN 'Medium' THEN 'medium stockout risk' ELSE 'low stockout risk' END,
      CASE site_level WHEN 'Critical' THEN 'critical site selection risk' WHEN 'High' THEN 'high site selection risk'
           WHEN 'Medium' THEN 'medium site selection risk' ELSE 'low site selection risk' END,
      CASE courier_level WHEN 'Critical' THEN 'critical courier risk' WHEN 'High' THEN 'high courier risk'
           WHEN 'Medium' THEN 'medium courier risk' ELSE 'low courier risk' END,
      CASE WHEN customer_tier = 'Platinum' THEN 'platinum customer' WHEN customer_tier = 'Gold' THEN 'gold customer'
           ELSE 'standard customer tier' END) AS dexpl
  FROM routed
), cat AS (
  SELECT *, CASE WHEN dscore <= 30 THEN 'Low' WHEN dscore <= 60 THEN 'Medium' WHEN dscore <= 80 THEN 'High'
                 ELSE 'Critical' END AS dcat,
         coalesce(customer_tier IN ('Platinum', 'Gold'), FALSE) AS premium
  FROM delay
), ex AS (
  SELECT *, dcat IN ('High', 'Critical') AS at_risk,
    CASE WHEN stock_risk = 'Critical' THEN 2 WHEN stock_risk = 'High' THEN 3
         WHEN site_util >= 90 OR site_level = 'Critical' THEN 4 WHEN site_util >= 85 OR site_level = 'High' THEN 5
         WHEN courier_delay >= 20 OR courier_level = 'Critical' THEN 6 WHEN courier_delay >= 15 OR courier_level = 'High' THEN 7
         WHEN w <= 1 AND dcat IN ('High', 'Critical') THEN 8 WHEN dscore >= 75 THEN 9
         WHEN premium AND dcat IN ('High', 'Critical') THEN 10
         WHEN order_value >= 50000 AND dcat IN ('High', 'Critical') THEN 11
         WHEN dcat = 'Medium' THEN 12 ELSE 13 END AS rule_no
  FROM cat
)
SELECT order_id, customer_id, customer_location, customer_region, customer_tier, product_sku, product_name,
       quantity, order_value, order_date, promised_delivery_date,
       site_id AS recommended_warehouse_id, site_name AS recommended_warehouse_name,
       site_region AS recommended_warehouse_region, site_util AS warehouse_utilization_rate,
       CAST(site_score AS BIGINT) AS selection_score, site_level AS selection_risk_level, stock_risk AS stockout_risk,
       CAST(remaining AS BIGINT) AS remaining_stock_after_order, site_reason AS warehouse_selection_reason,
       courier_id AS recommended_courier_id, courier_name AS recommended_courier_name,
       courier_region AS recommended_courier_region, CAST(courier_score AS BIGINT) AS courier_score,
       courier_level AS courier_risk_level, courier_on_time AS courier_on_time_rate, courier_delay AS courier_delay_rate,
       courier_days AS average_delivery_days, courier_reason AS courier_selection_reason,
       CAST(dscore AS BIGINT) AS delay_risk_score, dcat AS delay_risk_category, CAST(w AS BIGINT) AS promised_delivery_window_days,
       dexpl AS delay_risk_explanation,
       CASE WHEN dcat = 'Critical' AND premium THEN 'Escalate now: critical delay risk for a premium customer'
            WHEN dcat = 'Critical' THEN 'Operations review now: critical delay risk'
            WHEN dcat = 'High' AND premium THEN 'Prioritise handling for this premium customer'
            WHEN dcat = 'High' THEN 'Watch closely and prepare fallback routing'
            WHEN dcat = 'Medium' THEN 'Proceed and monitor' ELSE 'Proceed as standard' END AS recommended_action,
       CASE WHEN rule_no IN (2, 3) THEN 'Stockout Risk' WHEN rule_no IN (4, 5) THEN 'Warehouse Congestion'
            WHEN rule_no IN (6, 7) THEN 'Courier Delay' WHEN rule_no IN (8, 9) THEN 'SLA Breach Risk'
            WHEN rule_no IN (10, 11) THEN 'High Value Customer Risk' WHEN rule_no = 12 THEN 'Manual Review Required'
            ELSE 'No Immediate Exception' END AS exception_type,
       CASE rule_no WHEN 2 THEN 'Chosen site is at or below safety stock'
            WHEN 3 THEN 'Chosen site is at or below its reorder point'
            WHEN 4 THEN 'Chosen site is congested or a critical choice'
            WHEN 5 THEN 'Chosen site is near capacity or a high-risk choice'
            WHEN 6 THEN 'Courier is often late or a critical choice'
            WHEN 7 THEN 'Courier delay rate is elevated or a high-risk choice'
            WHEN 8 THEN 'One-day promise with high delay risk' WHEN 9 THEN 'Delay score puts the promise in danger'
            WHEN 10 THEN 'Premium customer with high delay risk' WHEN 11 THEN 'High-value order with high delay risk'
            WHEN 12 THEN 'Medium delay risk needs an analyst''s review' ELSE 'No exception rule applies' END AS exception_reason,
       CASE WHEN dcat = 'Critical' THEN 'P1'
            WHEN rule_no IN (8, 9, 10, 11) THEN CASE WHEN dcat = 'High' THEN 'P1' ELSE 'P2' END
            WHEN rule_no BETWEEN 2 AND 7 THEN CASE WHEN dcat = 'High' THEN 'P2' ELSE 'P3' END
            WHEN rule_no = 12 THEN 'P3' ELSE 'P4' END AS exception_priority,
       CASE WHEN rule_no IN (2, 3) THEN 'Inventory Planning' WHEN rule_no IN (4, 5) THEN 'Warehouse Operations'
            WHEN rule_no IN (6, 7) THEN 'Transport Management' WHEN rule_no IN (8, 9) THEN 'SLA Control Tower'
            WHEN rule_no IN (10, 11) THEN 'Customer Experience' WHEN rule_no = 12 THEN 'Operations Analyst'
            ELSE 'Standard Operations' END AS owning_team,
       CASE WHEN rule_no IN (2, 8, 9, 10, 11) THEN TRUE WHEN rule_no IN (3, 4, 6) THEN at_risk
            WHEN rule_no IN (5, 7) THEN dcat = 'Critical' ELSE FALSE END AS escalation_required,
       rule_no <> 13 AS is_exception
FROM ex
