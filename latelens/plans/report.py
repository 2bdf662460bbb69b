"""The order risk report: route, delay-score, classify and prioritise every order.

One lazy plan serves the batch report, the single-order analysis and the order
stream.  It keeps one output row per input row (repeated order ids included),
never needs a unique order key, and needs no state, because orders do not use
up stock.

The two winners (site and courier) leave the higher-order search through a
generator (``inline``), so later filters on the report cannot be pushed below
it and copy the candidate search into their conditions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.functions.barrier import emit
from latelens.functions.risk import (delay_factors, exception_cascade, exception_priority,
                                     recommended_action)
from latelens.functions.scoring import category_from_delay, clamp100, col, promised_window, reasons, total
from latelens.operators.couriers import (COURIER_KEY, best_courier, with_courier_candidates,
                                         with_courier_result, with_courier_winners)
from latelens.operators.warehouses import (SITE_KEY, best_site, with_site_choice, with_site_result,
                                           with_site_winners)
from latelens.schemas import DELAY_REPORT_COLUMNS, ORDER_FIELDS, REPORT_COLUMNS
from latelens.session import materialize

ORDER_COLUMN_NAMES = [n for n, _ in ORDER_FIELDS]


def route_orders(orders: DataFrame, warehouses: DataFrame, inventory: DataFrame,
                 couriers: DataFrame) -> DataFrame:
    """Orders plus `_w` (promise window), `_wh` (chosen site) and `_cr` (chosen courier).

    A batch chooses once per distinct routing key and joins the winners back;
    a stream has no finite key set, so it chooses inside each row against the
    per-SKU and per-region candidate arrays.  Both use the same scoring rules.
    """
    o = orders.withColumn("_w", col(promised_window()))
    if not orders.isStreaming:
        # One pass over the orders yields both key tables; it is checkpointed once, so
        # the two lookup computations read the small key table instead of the orders.
        keys = materialize(o.select(*SITE_KEY, "_w").distinct())
        o = with_site_winners(o, inventory, warehouses, keys.select(*SITE_KEY).distinct())
        return with_courier_winners(o, couriers, keys.select(*COURIER_KEY).distinct())
    o = with_site_choice(o, inventory, warehouses)
    o = with_courier_candidates(o, couriers)
    o = emit(o, ["_positions", "_couriers"], _best_site=best_site(),
             _sku_known=F.col("_positions").isNotNull(), _best_c=best_courier())
    o = with_site_result(o, "_best_site", "_sku_known")
    return with_courier_result(o, "_best_c").drop("_best_site", "_sku_known", "_best_c")


def score_delay(routed: DataFrame) -> DataFrame:
    """Add `_dl`: delay score, category, explanation and recommended action."""
    fs = delay_factors("_wh.utilization_rate", "_cr.delay_rate", "_w", "_cr.average_delivery_days",
                       "_wh.region", "customer_region", "_wh.stockout_risk", "_wh.level", "_cr.level",
                       "customer_tier")
    d = routed.withColumns({"_dscore": col(clamp100(total(fs))), "_dexpl": col(reasons(fs))})
    d = d.withColumn("_dcat", col(category_from_delay("_dscore")))
    d = d.withColumn("_dl", col(
        "named_struct('score', _dscore, 'category', _dcat, 'explanation', _dexpl, "
        f"'action', {recommended_action('_dcat', 'customer_tier')})"))
    return d.drop("_dscore", "_dexpl", "_dcat")


def classify(scored: DataFrame, shortage_aware: bool) -> DataFrame:
    """Add `_ex` (exception struct) and `_prio`.

    The batch report takes every order as fillable (an unfillable order shows up
    as a stockout); the single-order analysis and the stream are shortage aware
    and report it as an Inventory Shortage.
    """
    can_fulfill = "_wh.can_fulfill" if shortage_aware else "true"
    c = scored.withColumn("_ex", col(exception_cascade(
        can_fulfill, "_wh.stockout_risk", "_wh.utilization_rate", "_wh.level", "_cr.delay_rate",
        "_cr.level", "_w", "_dl.category", "_dl.score", "customer_tier", "order_value")))
    return c.withColumn("_prio", col(exception_priority("_ex.exception_type", "_dl.category")))


def _report_columns() -> list[Column]:
    wh, cr, dl, ex = F.col("_wh"), F.col("_cr"), F.col("_dl"), F.col("_ex")
    mapping = {
        "recommended_warehouse_id": wh["warehouse_id"],
        "recommended_warehouse_name": wh["warehouse_name"],
        "recommended_warehouse_region": wh["region"],
        "warehouse_utilization_rate": wh["utilization_rate"],
        "selection_score": wh["score"],
        "selection_risk_level": wh["level"],
        "stockout_risk": wh["stockout_risk"],
        "remaining_stock_after_order": wh["remaining"],
        "warehouse_selection_reason": wh["reason"],
        "recommended_courier_id": cr["courier_id"],
        "recommended_courier_name": cr["courier_name"],
        "recommended_courier_region": cr["region"],
        "courier_score": cr["score"],
        "courier_risk_level": cr["level"],
        "courier_on_time_rate": cr["on_time_rate"],
        "courier_delay_rate": cr["delay_rate"],
        "average_delivery_days": cr["average_delivery_days"],
        "courier_selection_reason": cr["reason"],
        "delay_risk_score": dl["score"],
        "delay_risk_category": dl["category"],
        "promised_delivery_window_days": F.col("_w"),
        "delay_risk_explanation": dl["explanation"],
        "recommended_action": dl["action"],
        "exception_type": ex["exception_type"],
        "exception_reason": ex["exception_reason"],
        "exception_priority": F.col("_prio"),
        "owning_team": ex["owning_team"],
        "escalation_required": ex["escalation_required"],
        "is_exception": ex["exception_type"] != F.lit("No Immediate Exception"),
    }
    return [F.col(n) if n in ORDER_COLUMN_NAMES else mapping[n].alias(n) for n in REPORT_COLUMNS]


def delay_risk_report(orders: DataFrame, warehouses: DataFrame, inventory: DataFrame,
                      couriers: DataFrame) -> DataFrame:
    """Routed and delay-scored orders: the first 34 report columns."""
    scored = score_delay(route_orders(orders, warehouses, inventory, couriers))
    cols = _report_columns()[:len(DELAY_REPORT_COLUMNS)]
    return scored.select(*cols)


def exception_report(orders: DataFrame, warehouses: DataFrame, inventory: DataFrame,
                     couriers: DataFrame) -> DataFrame:
    """The 40-column order risk report that every order-level summary reads."""
    scored = score_delay(route_orders(orders, warehouses, inventory, couriers))
    return classify(scored, shortage_aware=False).select(*_report_columns())


def analyze_orders(orders: DataFrame, warehouses: DataFrame, inventory: DataFrame,
                   couriers: DataFrame) -> DataFrame:
    """The report plus can_fulfill and any extra input columns, shortage aware.

    An order no site can fill is an Inventory Shortage here.  Input columns
    beyond the eleven order fields are carried through after can_fulfill.
    """
    extras = [c for c in orders.columns if c not in ORDER_COLUMN_NAMES]
    scored = score_delay(route_orders(orders, warehouses, inventory, couriers))
    return classify(scored, shortage_aware=True).select(
        *_report_columns(), F.col("_wh")["can_fulfill"].alias("can_fulfill"), *extras)
