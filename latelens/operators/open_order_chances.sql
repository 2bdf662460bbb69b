WITH placed AS (SELECT order_id, min(order_date) AS order_date, min(customer_region) AS customer_region FROM shop_orders GROUP BY 1),
took AS (SELECT order_id, greatest(min(actual_delivery_days), 0) AS took FROM delivery_history GROUP BY 1),
each AS (SELECT * FROM placed LEFT JOIN took USING (order_id)),
known AS (
  SELECT customer_region, took IS NOT NULL AS arrived,
         coalesce(took, (SELECT max(order_date + CAST(coalesce(took, 0) AS INTEGER)) FROM each) - order_date) AS days
  FROM each
),
steps AS (
  SELECT d.customer_region, d.days, count(*) AS open_orders, count(*) FILTER (WHERE k.arrived AND k.days = d.days) AS delivered
  FROM (SELECT DISTINCT customer_region, days FROM known WHERE arrived) d
  JOIN known k ON k.customer_region IS NOT DISTINCT FROM d.customer_region AND k.days >= d.days GROUP BY 1, 2
),
curve AS (
  SELECT a.customer_region, a.days, a.open_orders, a.delivered, product(1 - b.delivered / b.open_orders) AS open_share
  FROM steps a JOIN steps b ON a.customer_region IS NOT DISTINCT FROM b.customer_region AND b.days <= a.days GROUP BY 1, 2, 3, 4
)
SELECT a.*, 1 - (SELECT min(open_share) FROM curve b WHERE a.customer_region IS NOT DISTINCT FROM b.customer_region
                 AND b.days BETWEEN a.days AND a.days + 7) / nullif(a.open_share, 0) AS arrives_within_week
FROM curve a
