"""Declared schemas of the logistics tables and of the order risk report."""

from pyspark.sql import types as T

S, L, D, DT, B, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.DateType(),
                      T.BooleanType(), T.TimestampType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_FIELDS = (
    ("order_id", S), ("customer_id", S), ("customer_location", S), ("customer_region", S),
    ("product_sku", S), ("product_name", S), ("quantity", L), ("order_value", D),
    ("customer_tier", S), ("order_date", DT), ("promised_delivery_date", DT),
)

TABLE_SCHEMAS = {
    "shop_orders": _struct(*ORDER_FIELDS),
    "warehouses": _struct(
        ("warehouse_id", S), ("warehouse_name", S), ("city", S), ("region", S),
        ("max_daily_capacity", D), ("current_daily_load", D), ("utilization_rate", D)),
    "inventory": _struct(
        ("warehouse_id", S), ("product_sku", S), ("product_name", S),
        ("available_quantity", L), ("safety_stock_level", L), ("reorder_point", L)),
    "couriers": _struct(
        ("courier_id", S), ("courier_name", S), ("region", S), ("average_delivery_days", D),
        ("on_time_rate", D), ("delay_rate", D), ("cost_per_km", D)),
    "delivery_history": _struct(
        ("delivery_id", S), ("order_id", S), ("warehouse_id", S), ("courier_id", S),
        ("actual_delivery_days", L), ("promised_delivery_days", L), ("status", S),
        ("return_flag", S), ("damage_flag", S)),
    "incoming_orders": _struct(
        ("event_id", L), ("received_at", TS), ("source", S), ("payload", S)),
}

# The five tables every batch job reads; incoming_orders is the live feed.
LOGISTICS_TABLES = ("shop_orders", "warehouses", "inventory", "couriers", "delivery_history")

# Order columns in the order the risk report shows them.
REPORT_ORDER_COLUMNS = [
    "order_id", "customer_id", "customer_location", "customer_region", "customer_tier",
    "product_sku", "product_name", "quantity", "order_value", "order_date",
    "promised_delivery_date",
]

REPORT_FIELDS = (
    ("order_id", S), ("customer_id", S), ("customer_location", S), ("customer_region", S),
    ("customer_tier", S), ("product_sku", S), ("product_name", S), ("quantity", L),
    ("order_value", D), ("order_date", DT), ("promised_delivery_date", DT),
    ("recommended_warehouse_id", S), ("recommended_warehouse_name", S),
    ("recommended_warehouse_region", S), ("warehouse_utilization_rate", D),
    ("selection_score", L), ("selection_risk_level", S), ("stockout_risk", S),
    ("remaining_stock_after_order", L), ("warehouse_selection_reason", S),
    ("recommended_courier_id", S), ("recommended_courier_name", S),
    ("recommended_courier_region", S), ("courier_score", L), ("courier_risk_level", S),
    ("courier_on_time_rate", D), ("courier_delay_rate", D), ("average_delivery_days", D),
    ("courier_selection_reason", S), ("delay_risk_score", L), ("delay_risk_category", S),
    ("promised_delivery_window_days", L), ("delay_risk_explanation", S),
    ("recommended_action", S), ("exception_type", S), ("exception_reason", S),
    ("exception_priority", S), ("owning_team", S), ("escalation_required", B),
    ("is_exception", B),
)
REPORT_SCHEMA = _struct(*REPORT_FIELDS)
REPORT_COLUMNS = [n for n, _ in REPORT_FIELDS]
DELAY_REPORT_COLUMNS = REPORT_COLUMNS[:34]
