"""The scoring rules, as Spark SQL expression text.

Every function takes SQL fragments for its inputs (a column name such as
``quantity``, a struct field such as ``site.region`` or a lambda variable such
as ``p.available_quantity``) and returns SQL text, so one rule serves tables,
structs, higher-order functions and streams alike.  A null input fails every
comparison and falls through to the last branch.
"""

from __future__ import annotations

from latelens import rules as R
from latelens.functions.scoring import Factor, case, factor, q


# ---------------------------------------------------------------- stock positions

def stockout_risk(available: str, safety: str, reorder: str) -> str:
    """Stockout risk of a position from the stock on hand before any order.

    The Medium band is a <= 1.25 * r, compared exactly in integers.
    """
    return case([(f"{available} <= {safety}", q(R.CRITICAL)), (f"{available} <= {reorder}", q(R.HIGH)),
                 (f"{available} * 4 <= {reorder} * 5", q(R.MEDIUM))], q(R.LOW))


def replenishment_status(available: str, safety: str, reorder: str) -> str:
    return case([(f"{available} <= {safety}", q(R.CRITICAL_REPLENISHMENT)),
                 (f"{available} <= {reorder}", q(R.REORDER_NEEDED)),
                 (f"{available} * 4 <= {reorder} * 5", q(R.MONITOR_CLOSELY))], q(R.HEALTHY))


# ---------------------------------------------------------------- fulfilment site

def warehouse_factors(site_region: str, customer_region: str, remaining: str, safety: str,
                      utilization: str, load: str, capacity: str, stock_risk: str) -> list[Factor]:
    """Five site-selection factors; higher points are better."""
    ratio = f"try_divide({load}, {capacity})"
    return [
        factor([(f"{site_region} = {customer_region}", 40, "site serves the customer's region"),
                (f"{site_region} = {q(R.NATIONAL)}", 20, "national site")],
               (-10, "site is outside the customer's region")),
        factor([(f"{remaining} > {safety}", 30, "stock stays above safety level after the order"),
                (f"{remaining} = {safety}", 10, "stock falls exactly to safety level")],
               (-20, "order takes stock below safety level")),
        factor([(f"{utilization} < 85", 20, "site utilisation below 85%"),
                (f"{utilization} <= 90", 5, "site utilisation between 85% and 90%")],
               (-30, "site utilisation above 90% or unknown")),
        factor([(f"{ratio} < CAST(0.8 AS DOUBLE)", 10, "daily load below 80% of capacity"),
                (f"{ratio} <= CAST(0.9 AS DOUBLE)", 0, "daily load between 80% and 90% of capacity")],
               (-10, "daily load above 90% of capacity or capacity unknown")),
        factor([(f"{stock_risk} = {q(R.LOW)}", 10, "low stockout risk"),
                (f"{stock_risk} = {q(R.MEDIUM)}", 0, "medium stockout risk"),
                (f"{stock_risk} = {q(R.HIGH)}", -10, "high stockout risk")],
               (-20, "critical stockout risk")),
    ]


# ---------------------------------------------------------------- courier

def courier_factors(courier_region: str, customer_region: str, on_time: str, delay_rate: str,
                    days: str, cost: str, window: str) -> list[Factor]:
    """Six courier factors; the sixth only scores one-day promises."""
    one_day = f"{window} <= 1"
    return [
        factor([(f"{courier_region} = {customer_region}", 40, "courier serves the customer's region"),
                (f"{courier_region} = {q(R.NATIONAL)}", 25, "national courier")],
               (-20, "courier is outside the customer's region")),
        factor([(f"{on_time} >= 95", 25, "on-time rate 95% or more"),
                (f"{on_time} >= 90", 20, "on-time rate 90% to 95%"),
                (f"{on_time} >= 85", 10, "on-time rate 85% to 90%"),
                (f"{on_time} >= 80", 5, "on-time rate 80% to 85%")],
               (-15, "on-time rate below 80%")),
        factor([(f"{delay_rate} <= 8", 20, "delay rate 8% or less"),
                (f"{delay_rate} <= 15", 10, "delay rate 8% to 15%"),
                (f"{delay_rate} <= 20", 0, "delay rate 15% to 20%")],
               (-20, "delay rate above 20%")),
        factor([(f"{days} <= {window}", 15, "average delivery fits the promised window")],
               (-15, "average delivery exceeds the promised window")),
        factor([(f"{cost} <= 18", 8, "low cost per km"),
                (f"{cost} <= 25", 4, "moderate cost per km")],
               (-3, "high or unknown cost per km")),
        Factor(case([(one_day, case([(f"{days} <= 1", "10")], "-20"))], "0"),
               case([(one_day, case([(f"{days} <= 1", q("can deliver a one-day promise"))],
                                    q("too slow for a one-day promise")))], "NULL")),
    ]


# ---------------------------------------------------------------- delay risk

def delay_factors(utilization: str, courier_delay_rate: str, window: str, courier_days: str,
                  site_region: str, customer_region: str, stock_risk: str, selection_risk: str,
                  courier_risk: str, tier: str) -> list[Factor]:
    """Nine delay factors; higher points mean a later delivery is more likely."""
    util = f"coalesce({utilization}, CAST(0 AS DOUBLE))"
    return [
        factor([(f"{util} > 90", 25, "fulfilment site above 90% utilisation"),
                (f"{util} >= 85", 15, "fulfilment site at 85% to 90% utilisation")],
               (0, "fulfilment site utilisation normal")),
        factor([(f"{courier_delay_rate} > 20", 25, "courier delay rate above 20%"),
                (f"{courier_delay_rate} >= 15", 15, "courier delay rate 15% to 20%"),
                (f"{courier_delay_rate} >= 10", 8, "courier delay rate 10% to 15%")],
               (0, "courier delay rate low")),
        factor([(f"{window} <= 1", 20, "one-day promise"), (f"{window} <= 2", 10, "two-day promise")],
               (0, "promise window comfortable")),
        factor([(f"{courier_days} > {window}", 15, "courier average exceeds the promise window")],
               (0, "courier average fits the promise window")),
        factor([(f"{site_region} = {q(R.NATIONAL)}", 8, "shipped from a national site"),
                (f"coalesce({site_region} <> {customer_region}, true)", 15,
                 "shipped from outside the customer's region")],
               (0, "shipped from the customer's region")),
        factor([(f"{stock_risk} = {q(R.CRITICAL)}", 20, "critical stockout risk"),
                (f"{stock_risk} = {q(R.HIGH)}", 15, "high stockout risk"),
                (f"{stock_risk} = {q(R.MEDIUM)}", 8, "medium stockout risk")],
               (0, "low stockout risk")),
        factor([(f"{selection_risk} = {q(R.CRITICAL)}", 15, "critical site selection risk"),
                (f"{selection_risk} = {q(R.HIGH)}", 10, "high site selection risk"),
                (f"{selection_risk} = {q(R.MEDIUM)}", 5, "medium site selection risk")],
               (0, "low site selection risk")),
        factor([(f"{courier_risk} = {q(R.CRITICAL)}", 15, "critical courier risk"),
                (f"{courier_risk} = {q(R.HIGH)}", 10, "high courier risk"),
                (f"{courier_risk} = {q(R.MEDIUM)}", 5, "medium courier risk")],
               (0, "low courier risk")),
        factor([(f"{tier} = {q(R.PLATINUM)}", 20, "platinum customer"),
                (f"{tier} = {q(R.GOLD)}", 10, "gold customer")],
               (0, "standard customer tier")),
    ]


def is_premium(tier: str) -> str:
    return f"coalesce({tier} IN ({q(R.PLATINUM)}, {q(R.GOLD)}), false)"


def is_at_risk(category: str) -> str:
    return f"coalesce({category} IN ({q(R.HIGH)}, {q(R.CRITICAL)}), false)"


# Operational action per delay branch; one fixed text each.
ACTION_TEXTS = {
    "escalate": "Escalate now: critical delay risk for a premium customer",
    "review": "Operations review now: critical delay risk",
    "prioritise": "Prioritise handling for this premium customer",
    "watch": "Watch closely and prepare fallback routing",
    "monitor": "Proceed and monitor",
    "standard": "Proceed as standard",
}


def recommended_action(category: str, tier: str) -> str:
    premium = is_premium(tier)
    return case([
        (f"{category} = {q(R.CRITICAL)} AND {premium}", q(ACTION_TEXTS["escalate"])),
        (f"{category} = {q(R.CRITICAL)}", q(ACTION_TEXTS["review"])),
        (f"{category} = {q(R.HIGH)} AND {premium}", q(ACTION_TEXTS["prioritise"])),
        (f"{category} = {q(R.HIGH)}", q(ACTION_TEXTS["watch"])),
        (f"{category} = {q(R.MEDIUM)}", q(ACTION_TEXTS["monitor"])),
    ], q(ACTION_TEXTS["standard"]))


# ---------------------------------------------------------------- exceptions

# The exception cascade, first matching row wins: condition (over the named
# inputs), type, reason, owning team and when to escalate.
CASCADE = [
    ("NOT coalesce({can_fulfill}, true)", R.INVENTORY_SHORTAGE,
     "No site holds enough stock for this order", R.INVENTORY_PLANNING, "always"),
    ("{stock_risk} = 'Critical'", R.STOCKOUT_RISK,
     "Chosen site is at or below safety stock", R.INVENTORY_PLANNING, "always"),
    ("{stock_risk} = 'High'", R.STOCKOUT_RISK,
     "Chosen site is at or below its reorder point", R.INVENTORY_PLANNING, "at_risk"),
    ("{utilization} >= 90 OR {selection_risk} = 'Critical'", R.WAREHOUSE_CONGESTION,
     "Chosen site is congested or a critical choice", R.WAREHOUSE_OPERATIONS, "at_risk"),
    ("{utilization} >= 85 OR {selection_risk} = 'High'", R.WAREHOUSE_CONGESTION,
     "Chosen site is near capacity or a high-risk choice", R.WAREHOUSE_OPERATIONS, "critical"),
    ("{courier_delay_rate} >= 20 OR {courier_risk} = 'Critical'", R.COURIER_DELAY,
     "Courier is often late or a critical choice", R.TRANSPORT_MANAGEMENT, "at_risk"),
    ("{courier_delay_rate} >= 15 OR {courier_risk} = 'High'", R.COURIER_DELAY,
     "Courier delay rate is elevated or a high-risk choice", R.TRANSPORT_MANAGEMENT, "critical"),
    ("{window} <= 1 AND {at_risk}", R.SLA_BREACH_RISK,
     "One-day promise with high delay risk", R.SLA_CONTROL_TOWER, "always"),
    ("{delay_score} >= 75", R.SLA_BREACH_RISK,
     "Delay score puts the promise in danger", R.SLA_CONTROL_TOWER, "always"),
    ("{premium} AND {at_risk}", R.HIGH_VALUE_CUSTOMER_RISK,
     "Premium customer with high delay risk", R.CUSTOMER_EXPERIENCE, "always"),
    ("{order_value} >= 50000 AND {at_risk}", R.HIGH_VALUE_CUSTOMER_RISK,
     "High-value order with high delay risk", R.CUSTOMER_EXPERIENCE, "always"),
    ("{category} = 'Medium'", R.MANUAL_REVIEW_REQUIRED,
     "Medium delay risk needs an analyst's review", R.OPERATIONS_ANALYST, "never"),
]
NO_EXCEPTION = (R.NO_IMMEDIATE_EXCEPTION, "No exception rule applies", R.STANDARD_OPERATIONS, "never")


def exception_cascade(can_fulfill: str, stock_risk: str, utilization: str, selection_risk: str,
                      courier_delay_rate: str, courier_risk: str, window: str, category: str,
                      delay_score: str, tier: str, order_value: str) -> str:
    """First matching rule gives a struct of type, reason, team and escalation."""
    names = dict(can_fulfill=can_fulfill, stock_risk=stock_risk, utilization=utilization,
                 selection_risk=selection_risk, courier_delay_rate=courier_delay_rate,
                 courier_risk=courier_risk, window=window, category=category, delay_score=delay_score,
                 order_value=order_value, at_risk=is_at_risk(category), premium=is_premium(tier))
    escalate = {"always": "true", "never": "false", "at_risk": names["at_risk"],
                "critical": f"coalesce({category} = {q(R.CRITICAL)}, false)"}

    def out(kind, reason, team, esc):
        return (f"named_struct('exception_type', {q(kind)}, 'exception_reason', {q(reason)}, "
                f"'owning_team', {q(team)}, 'escalation_required', {escalate[esc]})")

    return case([(cond.format(**names), out(*rest)) for cond, *rest in CASCADE], out(*NO_EXCEPTION))


def exception_priority(exception_type: str, category: str) -> str:
    high = f"{category} = {q(R.HIGH)}"
    return case([
        (f"{category} = {q(R.CRITICAL)}", "'P1'"),
        (f"{exception_type} IN ({q(R.INVENTORY_SHORTAGE)}, {q(R.SLA_BREACH_RISK)}, "
         f"{q(R.HIGH_VALUE_CUSTOMER_RISK)})", case([(high, "'P1'")], "'P2'")),
        (f"{exception_type} IN ({q(R.WAREHOUSE_CONGESTION)}, {q(R.COURIER_DELAY)}, {q(R.STOCKOUT_RISK)})",
         case([(high, "'P2'")], "'P3'")),
        (f"{exception_type} = {q(R.MANUAL_REVIEW_REQUIRED)}", "'P3'"),
    ], "'P4'")
