"""Logistics KPIs and per-dimension summaries of the order risk report.

Every summary is a single hash aggregation: partial aggregates are combined on
each executor before the shuffle, so only one small row per group and task
crosses the network, however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens import rules as R
from latelens.functions.rounding import money_sum, round2_exact, round2_half_even_scaled, safe_pct

def CAT() -> Column:
    return F.col("delay_risk_category")


def PRIO() -> Column:
    return F.col("exception_priority")


def ETYPE() -> Column:
    return F.col("exception_type")


def _at_risk() -> Column:
    return CAT().isin(R.HIGH, R.CRITICAL)


def _cnt(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


KPI_COLUMNS = [
    "total_orders", "overall_status", "active_exceptions", "active_exception_rate",
    "p1_exceptions", "p2_exceptions", "p3_exceptions", "p4_exceptions",
    "p1_p2_priority_exceptions", "priority_exception_rate", "high_risk_orders",
    "critical_risk_orders", "predicted_delay_rate", "average_delay_risk_score", "revenue_at_risk",
    "p1_p2_revenue_at_risk", "perfect_order_rate_estimate", "fill_rate_estimate", "otif_estimate",
    "escalation_required_count", "escalation_rate", "platinum_orders_at_risk",
    "gold_orders_at_risk", "stockout_risk_count", "warehouse_congestion_count",
    "courier_delay_count", "manual_review_count",
]


def kpi_counts(report: DataFrame, with_fill_rate: bool = False) -> DataFrame:
    """The raw counts and sums behind the KPIs, one global aggregation.

    Works on a batch report and, as a running aggregation, on a stream.
    """
    at_risk = _at_risk()
    aggs = [
        F.count(F.lit(1)).alias("n"),
        _cnt(F.col("is_exception")).alias("n_exc"),
        _cnt(PRIO() == "P1").alias("n_p1"), _cnt(PRIO() == "P2").alias("n_p2"),
        _cnt(PRIO() == "P3").alias("n_p3"), _cnt(PRIO() == "P4").alias("n_p4"),
        _cnt(CAT() == R.HIGH).alias("n_high"), _cnt(CAT() == R.CRITICAL).alias("n_crit"),
        _cnt(at_risk).alias("n_risk"),
        F.avg("delay_risk_score").alias("avg_score"),
        money_sum(F.when(at_risk, F.col("order_value"))).alias("rev_risk"),
        money_sum(F.when(PRIO().isin("P1", "P2"), F.col("order_value"))).alias("rev_p12"),
        _cnt(~F.col("is_exception")).alias("n_clean"),
        _cnt(CAT().isin(R.LOW, R.MEDIUM)).alias("n_otif"),
        _cnt(F.col("escalation_required")).alias("n_esc"),
        _cnt(at_risk & (F.col("customer_tier") == R.PLATINUM)).alias("n_plat"),
        _cnt(at_risk & (F.col("customer_tier") == R.GOLD)).alias("n_gold"),
        _cnt(ETYPE().isin(R.STOCKOUT_RISK, R.INVENTORY_SHORTAGE)).alias("n_stockout"),
        _cnt(ETYPE() == R.WAREHOUSE_CONGESTION).alias("n_congestion"),
        _cnt(ETYPE() == R.COURIER_DELAY).alias("n_courier"),
        _cnt(ETYPE() == R.MANUAL_REVIEW_REQUIRED).alias("n_review"),
        F.coalesce(F.bool_or((CAT() == R.CRITICAL) | (PRIO() == "P1")), F.lit(False)).alias("any_red"),
        F.coalesce(F.bool_or((CAT() == R.HIGH) | (PRIO() == "P2")), F.lit(False)).alias("any_amber"),
    ]
    if with_fill_rate:
        aggs.append(_cnt(F.col("can_fulfill")).alias("n_fill"))
    return report.agg(*aggs)


def kpis_from_counts(counts: DataFrame, with_fill_rate: bool = False) -> DataFrame:
    n = F.col("n")

    def rate(c):
        return round2_exact(safe_pct(F.col(c), n))

    fill = rate("n_fill") if with_fill_rate else F.lit(100.0)
    return counts.select(
        n.alias("total_orders"),
        F.when(F.col("any_red"), R.AT_RISK).when(F.col("any_amber"), R.WATCH)
         .otherwise(R.ALL_HEALTHY).alias("overall_status"),
        F.col("n_exc").alias("active_exceptions"), rate("n_exc").alias("active_exception_rate"),
        F.col("n_p1").alias("p1_exceptions"), F.col("n_p2").alias("p2_exceptions"),
        F.col("n_p3").alias("p3_exceptions"), F.col("n_p4").alias("p4_exceptions"),
        (F.col("n_p1") + F.col("n_p2")).alias("p1_p2_priority_exceptions"),
        round2_exact(safe_pct(F.col("n_p1") + F.col("n_p2"), n)).alias("priority_exception_rate"),
        F.col("n_high").alias("high_risk_orders"), F.col("n_crit").alias("critical_risk_orders"),
        rate("n_risk").alias("predicted_delay_rate"),
        round2_exact(F.col("avg_score")).alias("average_delay_risk_score"),
        round2_exact(F.col("rev_risk")).alias("revenue_at_risk"),
        round2_exact(F.col("rev_p12")).alias("p1_p2_revenue_at_risk"),
        rate("n_clean").alias("perfect_order_rate_estimate"),
        fill.alias("fill_rate_estimate"),
        rate("n_otif").alias("otif_estimate"),
        F.col("n_esc").alias("escalation_required_count"), rate("n_esc").alias("escalation_rate"),
        F.col("n_plat").alias("platinum_orders_at_risk"), F.col("n_gold").alias("gold_orders_at_risk"),
        F.col("n_stockout").alias("stockout_risk_count"),
        F.col("n_congestion").alias("warehouse_congestion_count"),
        F.col("n_courier").alias("courier_delay_count"),
        F.col("n_review").alias("manual_review_count"),
    )


def logistics_kpis(report: DataFrame, with_fill_rate: bool = False) -> DataFrame:
    """One row of 27 KPIs.  The batch report has no can_fulfill, so its fill rate is 100."""
    return kpis_from_counts(kpi_counts(report, with_fill_rate), with_fill_rate)


def _mean2(c: str) -> Column:
    return round2_half_even_scaled(F.avg(c))


def exception_type_summary(report: DataFrame) -> DataFrame:
    return (report.groupBy("exception_type")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 money_sum(F.col("order_value")).alias("revenue_total"),
                 _mean2("delay_risk_score").alias("average_delay_risk_score"))
            .orderBy(F.desc("order_count"), F.asc("exception_type")))


def owning_team_summary(report: DataFrame) -> DataFrame:
    return (report.groupBy("owning_team")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 _cnt(F.col("escalation_required")).alias("escalations"),
                 money_sum(F.col("order_value")).alias("revenue_total"),
                 _mean2("delay_risk_score").alias("average_delay_risk_score"))
            .orderBy(F.desc("order_count"), F.asc("owning_team")))


def warehouse_performance_summary(report: DataFrame) -> DataFrame:
    """Per recommended site; orders with no site form one all-null group."""
    return (report.groupBy("recommended_warehouse_id", "recommended_warehouse_name",
                           "recommended_warehouse_region")
            .agg(F.count(F.lit(1)).alias("orders_routed"),
                 _mean2("warehouse_utilization_rate").alias("average_warehouse_utilization"),
                 _mean2("delay_risk_score").alias("average_delay_risk_score"),
                 _cnt(_at_risk()).alias("high_risk_orders"),
                 money_sum(F.col("order_value")).alias("revenue_total"))
            .orderBy(F.desc("high_risk_orders"), F.asc_nulls_last("recommended_warehouse_id"),
                     F.asc_nulls_last("recommended_warehouse_name"),
                     F.asc_nulls_last("recommended_warehouse_region")))


def courier_performance_summary(report: DataFrame) -> DataFrame:
    return (report.groupBy("recommended_courier_id", "recommended_courier_name",
                           "recommended_courier_region")
            .agg(F.count(F.lit(1)).alias("orders_assigned"),
                 _mean2("courier_on_time_rate").alias("average_on_time_rate"),
                 _mean2("courier_delay_rate").alias("average_delay_rate"),
                 _mean2("delay_risk_score").alias("average_delay_risk_score"),
                 _cnt(_at_risk()).alias("high_risk_orders"),
                 money_sum(F.col("order_value")).alias("revenue_total"))
            .orderBy(F.desc("high_risk_orders"), F.asc_nulls_last("recommended_courier_id"),
                     F.asc_nulls_last("recommended_courier_name"),
                     F.asc_nulls_last("recommended_courier_region")))


def region_summary(report: DataFrame) -> DataFrame:
    """Per customer region as written (case and spaces count); null regions left out."""
    return (report.where(F.col("customer_region").isNotNull())
            .groupBy("customer_region")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 _cnt(F.col("is_exception")).alias("active_exceptions"),
                 _cnt(F.col("escalation_required")).alias("escalations"),
                 _mean2("delay_risk_score").alias("average_delay_risk_score"),
                 money_sum(F.col("order_value")).alias("revenue_total"))
            .withColumn("active_exception_rate",
                        round2_exact(safe_pct(F.col("active_exceptions"), F.col("total_orders"))))
            .orderBy(F.desc("active_exceptions"), F.asc("customer_region")))


# Management actions, in the order they are listed; one fixed text per kind.
ACTIONS = [
    ("review_couriers", "Review courier allocation and performance on delayed lanes."),
    ("replenish_stock", "Replenish stock at sites with high stockout risk."),
    ("rebalance_warehouses", "Rebalance order volume away from congested sites."),
    ("escalate_p1", "Escalate P1 exceptions to the control tower today."),
    ("protect_premium", "Protect premium and high-value orders with proactive updates."),
]


def recommended_actions(report: DataFrame) -> DataFrame:
    """One to five management actions that follow from the exceptions present."""
    flags = report.agg(
        F.coalesce(F.bool_or(ETYPE() == R.COURIER_DELAY), F.lit(False)).alias("review_couriers"),
        F.coalesce(F.bool_or(ETYPE() == R.STOCKOUT_RISK), F.lit(False)).alias("replenish_stock"),
        F.coalesce(F.bool_or(ETYPE() == R.WAREHOUSE_CONGESTION), F.lit(False)).alias("rebalance_warehouses"),
        F.coalesce(F.bool_or(PRIO() == "P1"), F.lit(False)).alias("escalate_p1"),
        F.lit(True).alias("protect_premium"))
    items = F.array(*[F.struct(F.col(k).alias("on"), F.lit(k).alias("action_kind"),
                               F.lit(t).alias("action_text")) for k, t in ACTIONS])
    present = F.filter(items, lambda a: a["on"])
    return (flags.select(F.posexplode(present).alias("pos", "a"))
            .select((F.col("pos") + 1).cast("bigint").alias("position"),
                    F.col("a.action_kind").alias("action_kind"),
                    F.col("a.action_text").alias("action_text")))


def courier_network_kpis(courier_summary: DataFrame) -> DataFrame:
    """Network totals and plain (unweighted) means over the courier summary rows."""
    return courier_summary.agg(
        F.coalesce(F.sum("orders_assigned"), F.lit(0)).cast("bigint").alias("total_orders_assigned"),
        F.coalesce(F.sum("high_risk_orders"), F.lit(0)).cast("bigint").alias("total_high_risk_orders"),
        F.avg("average_delay_rate").alias("average_delay_rate"),
        F.avg("average_delay_risk_score").alias("average_delay_risk_score"))
