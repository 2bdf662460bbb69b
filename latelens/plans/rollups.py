"""Every order-level summary from one pass over the report.

The KPIs and the five summaries group the same report by different keys.  The
report is read once and added up by all keys together; grouping sets over these
few cells then give all summaries, so no order is expanded once per summary.
The result is small (one row per group), so it is materialised once and then
sliced into each summary, and leaders are taken from the slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens.functions.rounding import money_parts, money_total, round2_exact, round2_half_even_scaled, safe_pct
from latelens.operators import kpis as K

KEYS = ["exception_type", "owning_team",
        "recommended_warehouse_id", "recommended_warehouse_name", "recommended_warehouse_region",
        "recommended_courier_id", "recommended_courier_name", "recommended_courier_region",
        "customer_region"]
SETS = {
    "all": [],
    "exception_type": ["exception_type"],
    "owning_team": ["owning_team"],
    "warehouse": ["recommended_warehouse_id", "recommended_warehouse_name", "recommended_warehouse_region"],
    "courier": ["recommended_courier_id", "recommended_courier_name", "recommended_courier_region"],
    "region": ["customer_region"],
}


def _gid(cols: list[str]) -> int:
    """grouping_id() of a set: bit i (from the left) is set when key i is rolled up."""
    n = len(KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(KEYS) if k not in cols)


def report_rollups(report: DataFrame) -> DataFrame:
    """One row per group of each of the SETS."""
    at_risk, order_value = K._at_risk(), F.col("order_value")
    counts = {
        "n": F.lit(True), "n_exc": F.col("is_exception"),
        "n_p1": K.PRIO() == "P1", "n_p2": K.PRIO() == "P2", "n_p3": K.PRIO() == "P3", "n_p4": K.PRIO() == "P4",
        "n_high": K.CAT() == "High", "n_crit": K.CAT() == "Critical", "n_risk": at_risk,
        "n_clean": ~F.col("is_exception"), "n_otif": K.CAT().isin("Low", "Medium"), "n_esc": F.col("escalation_required"),
        "n_plat": at_risk & (F.col("customer_tier") == "Platinum"), "n_gold": at_risk & (F.col("customer_tier") == "Gold"),
        "n_stockout": K.ETYPE().isin("Stockout Risk", "Inventory Shortage"),
        "n_congestion": K.ETYPE() == "Warehouse Congestion", "n_courier": K.ETYPE() == "Courier Delay",
        "n_review": K.ETYPE() == "Manual Review Required",
    }
    means = {"avg_score": "delay_risk_score", "avg_util": "warehouse_utilization_rate",
             "avg_on_time": "courier_on_time_rate", "avg_delay_rate": "courier_delay_rate"}
    money = {"rev_risk": F.when(at_risk, order_value), "rev_p12": F.when(K.PRIO().isin("P1", "P2"), order_value),
             "revenue_total": order_value}
    flags = {"any_red": (K.CAT() == "Critical") | (K.PRIO() == "P1"), "any_amber": (K.CAT() == "High") | (K.PRIO() == "P2")}

    cells = report.groupBy(*KEYS).agg(
        *[K._cnt(c).alias(n) for n, c in counts.items()],
        *[f.alias(n) for n, c in means.items() for n, f in ((f"{n}_sum", F.sum(F.col(c).cast("double"))), (f"{n}_of", F.count(c)))],
        *[F.sum(part).alias(f"{n}_{kind}") for n, c in money.items() for kind, part in zip(("usual", "huge"), money_parts(c), strict=True)],
        *[F.bool_or(c).alias(n) for n, c in flags.items()])
    return cells.groupingSets([[F.col(c) for c in s] for s in SETS.values()], *KEYS).agg(
        *[F.sum(n).alias(n) for n in counts],
        *[F.try_divide(F.sum(f"{n}_sum"), F.sum(f"{n}_of")).alias(n) for n in means],
        *[money_total(F.col(f"{n}_usual"), F.col(f"{n}_huge")).alias(n) for n in money],
        *[F.coalesce(F.bool_or(n), F.lit(False)).alias(n) for n in flags],
        F.grouping_id().alias("_gid"))


def _slice(rollups: DataFrame, name: str) -> DataFrame:
    return rollups.where(F.col("_gid") == _gid(SETS[name]))


def kpis(rollups: DataFrame) -> DataFrame:
    return K.kpis_from_counts(_slice(rollups, "all"))


def exception_type_summary(rollups: DataFrame) -> DataFrame:
    return (_slice(rollups, "exception_type")
            .select("exception_type", F.col("n").alias("order_count"), "revenue_total",
                    round2_half_even_scaled(F.col("avg_score")).alias("average_delay_risk_score"))
            .orderBy(F.desc("order_count"), F.asc("exception_type")))


def owning_team_summary(rollups: DataFrame) -> DataFrame:
    return (_slice(rollups, "owning_team")
            .select("owning_team", F.col("n").alias("order_count"), F.col("n_esc").alias("escalations"),
                    "revenue_total",
                    round2_half_even_scaled(F.col("avg_score")).alias("average_delay_risk_score"))
            .orderBy(F.desc("order_count"), F.asc("owning_team")))


def warehouse_performance_summary(rollups: DataFrame) -> DataFrame:
    return (_slice(rollups, "warehouse")
            .select("recommended_warehouse_id", "recommended_warehouse_name", "recommended_warehouse_region",
                    F.col("n").alias("orders_routed"),
                    round2_half_even_scaled(F.col("avg_util")).alias("average_warehouse_utilization"),
                    round2_half_even_scaled(F.col("avg_score")).alias("average_delay_risk_score"),
                    F.col("n_risk").alias("high_risk_orders"), "revenue_total")
            .orderBy(F.desc("high_risk_orders"), F.asc_nulls_last("recommended_warehouse_id"),
                     F.asc_nulls_last("recommended_warehouse_name"),
                     F.asc_nulls_last("recommended_warehouse_region")))


def courier_performance_summary(rollups: DataFrame) -> DataFrame:
    return (_slice(rollups, "courier")
            .select("recommended_courier_id", "recommended_courier_name", "recommended_courier_region",
                    F.col("n").alias("orders_assigned"),
                    round2_half_even_scaled(F.col("avg_on_time")).alias("average_on_time_rate"),
                    round2_half_even_scaled(F.col("avg_delay_rate")).alias("average_delay_rate"),
                    round2_half_even_scaled(F.col("avg_score")).alias("average_delay_risk_score"),
                    F.col("n_risk").alias("high_risk_orders"), "revenue_total")
            .orderBy(F.desc("high_risk_orders"), F.asc_nulls_last("recommended_courier_id"),
                     F.asc_nulls_last("recommended_courier_name"),
                     F.asc_nulls_last("recommended_courier_region")))


def region_summary(rollups: DataFrame) -> DataFrame:
    return (_slice(rollups, "region").where(F.col("customer_region").isNotNull())
            .select("customer_region", F.col("n").alias("total_orders"),
                    F.col("n_exc").alias("active_exceptions"), F.col("n_esc").alias("escalations"),
                    round2_half_even_scaled(F.col("avg_score")).alias("average_delay_risk_score"),
                    "revenue_total",
                    round2_exact(safe_pct(F.col("n_exc"), F.col("n"))).alias("active_exception_rate"))
            .orderBy(F.desc("active_exceptions"), F.asc("customer_region")))


def top_risks(rollups: DataFrame, k: int = 5) -> DataFrame:
    return (_slice(rollups, "exception_type").where(F.col("exception_type") != "No Immediate Exception")
            .select(F.col("exception_type").alias("risk_type"), F.col("n").alias("affected_orders"),
                    round2_exact(F.col("revenue_total")).alias("revenue_impact"),
                    round2_exact(F.col("avg_score")).alias("average_delay_risk_score"))
            .orderBy(F.desc("affected_orders"), F.asc("risk_type")).limit(k))
