"""Report views behind the dashboards: distributions, facets, filters, top-k and leaders.

Leaders are "largest metric, ties to the smaller key, nulls last".  They are
computed as a min over an ordering struct on small summary tables, and one-row
results are combined through uncorrelated scalar subqueries rather than joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens import rules as R
from latelens.functions.rounding import money_sum, round2_exact
from latelens.operators.inventory import labelled_counts


def delay_risk_distribution(report: DataFrame) -> DataFrame:
    return labelled_counts(report, "delay_risk_category", (R.LOW, R.MEDIUM, R.HIGH, R.CRITICAL),
                           "delay_risk_category", "order_count")


MONITOR_FILTERS = ("delay_risk_category", "exception_priority", "customer_region", "customer_tier")
MONITOR_COLUMNS = ["order_id", "customer_region", "customer_tier", "product_name", "quantity",
                   "order_value", "delay_risk_score", "delay_risk_category", "exception_type",
                   "exception_priority", "owning_team", "recommended_warehouse_name",
                   "recommended_courier_name", "recommended_action"]


def monitor_facets(report: DataFrame) -> DataFrame:
    """Distinct non-null values of the four monitor filters, as stored."""
    pairs = report.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(c).alias("facet"), F.col(c).alias("value"))
        for i, c in enumerate(MONITOR_FILTERS)])).alias("p")).select("p.*")
    return (pairs.where(F.col("value").isNotNull()).distinct()
            .orderBy("i", "value").select("facet", "value"))


def order_risk_monitor(report: DataFrame, categories: Sequence[str] | None = None,
                       priorities: Sequence[str] | None = None, regions: Sequence[str] | None = None,
                       tiers: Sequence[str] | None = None) -> DataFrame:
    """Filter the report by four value lists, most urgent first.

    A list left out keeps every non-null value; an empty list keeps nothing.
    """
    cond = F.lit(True)
    for col, values in zip(MONITOR_FILTERS, (categories, priorities, regions, tiers)):
        c = F.col(col)
        cond = cond & (c.isNotNull() if values is None else
                       (c.isin(*values) if values else F.lit(False)))
    return (report.where(cond).select(*MONITOR_COLUMNS)
            .orderBy(F.asc("exception_priority"), F.desc("delay_risk_score"), F.asc("order_id")))


def top_risks(report: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent real exception types."""
    return (report.where(F.col("exception_type") != R.NO_IMMEDIATE_EXCEPTION)
            .groupBy(F.col("exception_type").alias("risk_type"))
            .agg(F.count(F.lit(1)).alias("affected_orders"),
                 round2_exact(money_sum(F.col("order_value"))).alias("revenue_impact"),
                 round2_exact(F.avg("delay_risk_score")).alias("average_delay_risk_score"))
            .orderBy(F.desc("affected_orders"), F.asc("risk_type")).limit(k))


TOP_PRIORITY_COLUMNS = ["order_id", "customer_region", "customer_tier", "order_value",
                        "delay_risk_score", "delay_risk_category", "exception_type",
                        "exception_priority", "owning_team", "recommended_action"]


def top_priority_orders(report: DataFrame, k: int = 10) -> DataFrame:
    """The k most urgent P1/P2 rows (planned as a single take-ordered step)."""
    return (report.where(F.col("exception_priority").isin("P1", "P2"))
            .orderBy(F.asc("exception_priority"), F.desc("delay_risk_score"), F.asc("order_id"),
                     F.desc("order_value"))
            .select(*TOP_PRIORITY_COLUMNS).limit(k))


def leader(df: DataFrame, metric: str, key: str, *carry: str) -> Column:
    """Scalar struct of the row with the largest metric (ties: smaller key; nulls last)."""
    m = F.col(metric)
    order = F.struct(m.isNull().alias("_null"), (-m).alias("_neg"), F.col(key).isNull().alias("_knull"),
                     F.col(key).alias("_key"),
                     *[F.col(c).alias(c) for c in dict.fromkeys((metric, key, *carry))])
    return df.select(F.min(order).alias("l")).scalar()


def management_insight(kpis: DataFrame, type_summary: DataFrame, regions: DataFrame) -> DataFrame:
    """Headline insight over the KPIs, the exception-type and the region summaries."""
    real = type_summary.where(F.col("exception_type") != R.NO_IMMEDIATE_EXCEPTION)
    top_type = leader(real, "order_count", "exception_type", "revenue_total")
    by_volume = leader(regions, "active_exceptions", "customer_region")
    by_rate = leader(regions, "active_exception_rate", "customer_region")
    all_clear = top_type.isNull()
    keep = lambda c: F.when(~all_clear, c)
    return kpis.select(
        "overall_status", "revenue_at_risk", "p1_p2_priority_exceptions",
        all_clear.alias("all_clear"),
        top_type["exception_type"].alias("top_exception_type"),
        top_type["order_count"].alias("top_exception_orders"),
        top_type["revenue_total"].alias("top_exception_revenue"),
        keep(by_volume["customer_region"]).alias("top_region_by_volume"),
        keep(by_volume["active_exceptions"]).alias("top_region_active_exceptions"),
        keep(by_rate["customer_region"]).alias("top_region_by_rate"),
        keep(by_rate["active_exception_rate"]).alias("top_region_exception_rate"))


def warehouse_insights(summary: DataFrame) -> DataFrame:
    vol = leader(summary, "orders_routed", "recommended_warehouse_id", "recommended_warehouse_name")
    risk = leader(summary, "high_risk_orders", "recommended_warehouse_id", "recommended_warehouse_name",
                  "average_delay_risk_score")
    util = leader(summary, "average_warehouse_utilization", "recommended_warehouse_id",
                  "recommended_warehouse_name")
    totals = summary.agg(F.sum("orders_routed").alias("t_orders"), F.sum("high_risk_orders").alias("t_risk"))
    share = lambda n, t: F.coalesce(F.try_divide(n * F.lit(100.0), F.col(t)), F.lit(0.0))
    return totals.select(
        vol["recommended_warehouse_id"].alias("top_volume_warehouse_id"),
        vol["recommended_warehouse_name"].alias("top_volume_warehouse_name"),
        vol["orders_routed"].alias("top_volume_orders"),
        F.when(vol.isNotNull(), share(vol["orders_routed"], "t_orders")).alias("top_volume_share"),
        risk["recommended_warehouse_id"].alias("top_risk_warehouse_id"),
        risk["recommended_warehouse_name"].alias("top_risk_warehouse_name"),
        risk["high_risk_orders"].alias("top_risk_high_risk_orders"),
        share(risk["high_risk_orders"], "t_risk").alias("top_risk_share"),
        risk["average_delay_risk_score"].alias("top_risk_average_delay_risk_score"),
        util["recommended_warehouse_id"].alias("top_utilization_warehouse_id"),
        util["recommended_warehouse_name"].alias("top_utilization_warehouse_name"),
        util["average_warehouse_utilization"].alias("top_utilization_rate"))


def courier_insights(summary: DataFrame, network: DataFrame) -> DataFrame:
    risk = leader(summary, "high_risk_orders", "recommended_courier_id", "recommended_courier_name")
    delay = leader(summary, "average_delay_rate", "recommended_courier_id", "recommended_courier_name")
    score = leader(summary, "average_delay_risk_score", "recommended_courier_id",
                   "recommended_courier_name")
    net_rate = network.select("average_delay_rate").scalar()
    totals = summary.agg(F.sum("high_risk_orders").alias("t_risk"))
    return totals.select(
        risk["recommended_courier_id"].alias("top_risk_courier_id"),
        risk["recommended_courier_name"].alias("top_risk_courier_name"),
        risk["high_risk_orders"].alias("top_risk_high_risk_orders"),
        F.coalesce(F.try_divide(risk["high_risk_orders"] * F.lit(100.0), F.col("t_risk")),
                   F.lit(0.0)).alias("top_risk_share"),
        delay["recommended_courier_id"].alias("top_delay_courier_id"),
        delay["recommended_courier_name"].alias("top_delay_courier_name"),
        delay["average_delay_rate"].alias("top_delay_rate"),
        (delay["average_delay_rate"] - net_rate).alias("delay_rate_gap"),
        score["recommended_courier_id"].alias("top_score_courier_id"),
        score["recommended_courier_name"].alias("top_score_courier_name"),
        score["average_delay_risk_score"].alias("top_score"))


def executive_brief(kpis: DataFrame, insight: DataFrame, teams: DataFrame, couriers: DataFrame,
                    warehouses: DataFrame, risks: DataFrame) -> DataFrame:
    """The brief's facts in one row."""
    ins = insight.select(F.struct("top_exception_type", "top_region_by_rate",
                                  "top_region_by_volume")).scalar()
    team_orders = leader(teams, "order_count", "owning_team")
    team_esc = leader(teams, "escalations", "owning_team")
    courier = leader(couriers, "high_risk_orders", "recommended_courier_id")
    site = leader(warehouses, "high_risk_orders", "recommended_warehouse_id")
    # first three risks in rank order: sort the (rank, type) pairs and keep the types
    ranked = risks.select(F.struct((-F.col("affected_orders")).alias("k0"),
                                   F.col("risk_type").alias("k1")).alias("r"))
    first3 = ranked.select(F.slice(F.transform(F.array_sort(F.collect_list("r")),
                                               lambda r: r["k1"]), 1, 3)).scalar()
    return kpis.select(
        "overall_status", "total_orders", "active_exceptions", "active_exception_rate",
        "revenue_at_risk", "p1_p2_priority_exceptions", "otif_estimate", "escalation_required_count",
        ins["top_exception_type"].alias("top_exception_type"),
        team_orders["owning_team"].alias("top_team_by_orders"),
        team_esc["owning_team"].alias("top_team_by_escalations"),
        ins["top_region_by_rate"].alias("top_region_by_rate"),
        ins["top_region_by_volume"].alias("top_region_by_volume"),
        courier["recommended_courier_id"].alias("top_courier_by_risk"),
        site["recommended_warehouse_id"].alias("top_warehouse_by_risk"),
        F.coalesce(first3, F.array().cast("array<string>")).alias("top_three_risks"))


def region_tier_risk_matrix(report: DataFrame) -> DataFrame:
    """Delay exposure per (customer region, tier), nulls forming their own groups."""
    at_risk = F.col("delay_risk_category").isin(R.HIGH, R.CRITICAL)
    return (report.groupBy("customer_region", "customer_tier")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.coalesce(at_risk, F.lit(False))).alias("at_risk_orders"),
                 F.count_if(F.coalesce(F.col("escalation_required"), F.lit(False))).alias("escalations"),
                 money_sum(F.when(at_risk, F.col("order_value"))).alias("revenue_at_risk"))
            .withColumn("at_risk_rate", round2_exact(F.col("at_risk_orders") * F.lit(100.0) / F.col("orders"))))
