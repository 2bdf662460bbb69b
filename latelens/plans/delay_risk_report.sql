-- over: exception_report
SELECT order_id, customer_id, customer_location, customer_region, customer_tier, product_sku, product_name,
       quantity, order_value, order_date, promised_delivery_date, recommended_warehouse_id,
       recommended_warehouse_name, recommended_warehouse_region, warehouse_utilization_rate, selection_score,
       selection_risk_level, stockout_risk, remaining_stock_after_order, warehouse_selection_reason,
       recommended_courier_id, recommended_courier_name, recommended_courier_region, courier_score,
       courier_risk_level, courier_on_time_rate, courier_delay_rate, average_delivery_days,
       courier_selection_reason, delay_risk_score, delay_risk_category, promised_delivery_window_days,
       delay_risk_explanation, recommended_action
FROM exception_report
