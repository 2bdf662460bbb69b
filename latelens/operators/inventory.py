"""Stock-position risk: rating, distributions, health KPIs and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens import rules as R
from latelens.functions.risk import replenishment_status, stockout_risk
from latelens.functions.scoring import col, risk_rank


def inventory_risk_report(inventory: DataFrame) -> DataFrame:
    """Every stock position with its stockout risk and replenishment status."""
    a, s, r = "available_quantity", "safety_stock_level", "reorder_point"
    return inventory.select("warehouse_id", "product_sku", "product_name", "available_quantity",
                            "safety_stock_level", "reorder_point",
                            col(stockout_risk(a, s, r)).alias("stockout_risk"),
                            col(replenishment_status(a, s, r)).alias("replenishment_status"))


def labelled_counts(df: DataFrame, column: str, labels, label_name: str, count_name: str) -> DataFrame:
    """Count rows per label in one aggregation; every label gets a row, in the given order."""
    agg = df.agg(*[F.count_if(F.col(column) == lab).alias(f"_c{i}") for i, lab in enumerate(labels)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(lab).alias(label_name), F.col(f"_c{i}").cast("bigint").alias(count_name))
        for i, lab in enumerate(labels)])))


def stockout_risk_distribution(inv_risk: DataFrame) -> DataFrame:
    return labelled_counts(inv_risk, "stockout_risk", (R.CRITICAL, R.HIGH, R.MEDIUM, R.LOW),
                           "stockout_risk", "position_count")


def replenishment_mix(inv_risk: DataFrame) -> DataFrame:
    return labelled_counts(inv_risk, "replenishment_status", R.REPLENISHMENT_STATUSES,
                           "replenishment_status", "position_count")


def inventory_health_kpis(inv_risk: DataFrame) -> DataFrame:
    risk, status = F.col("stockout_risk"), F.col("replenishment_status")
    agg = inv_risk.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(risk.isin(R.HIGH, R.CRITICAL)).alias("high_critical_count"),
        F.count_if(status == R.CRITICAL_REPLENISHMENT).alias("critical_replenishment_count"),
        F.count_if(status == R.REORDER_NEEDED).alias("reorder_needed_count"),
        F.count_if(status == R.HEALTHY).alias("healthy_count"))
    pct = lambda c: F.coalesce(F.try_divide(F.col(c) * F.lit(100.0), F.col("total_records")), F.lit(0.0))
    return agg.select("*", pct("healthy_count").alias("healthy_pct"),
                      pct("high_critical_count").alias("high_critical_pct"))


def top_at_risk_inventory(inv_risk: DataFrame, k: int = 10) -> DataFrame:
    """The k most urgent positions: worst risk, then least stock, then site and SKU."""
    return (inv_risk.orderBy(col(risk_rank("stockout_risk")), F.asc_nulls_last("available_quantity"),
                             F.asc_nulls_last("warehouse_id"), F.asc_nulls_last("product_sku"))
            .limit(k))


def inventory_hotspot(inv_risk: DataFrame) -> DataFrame:
    """The site with most High/Critical positions and the single most urgent position.

    Site counts are one partial-then-final aggregation; the leaders are picked
    by min over ordering structs on the tiny per-site result.
    """
    hot = inv_risk.where(F.col("stockout_risk").isin(R.HIGH, R.CRITICAL))
    per_site = hot.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("n"))
    site = per_site.select(F.min(F.struct((-F.col("n")).alias("k0"), F.col("warehouse_id").alias("k1"),
                                          F.col("n").alias("n"))).alias("s")).scalar()
    urgent = hot.select(F.min(F.struct(
        col(risk_rank("stockout_risk")).alias("k0"), F.col("available_quantity").alias("k1"),
        F.col("warehouse_id").alias("k2"), F.col("product_sku").alias("k3"),
        F.col("product_name").alias("product_name"), F.col("stockout_risk").alias("stockout_risk"))
    ).alias("u")).scalar()
    counts = hot.agg(F.count(F.lit(1)).alias("n_hot"))
    u = urgent
    return counts.select(
        (F.col("n_hot") == 0).alias("all_clear"),
        site["k1"].alias("hotspot_warehouse_id"),
        F.coalesce(site["n"], F.lit(0)).cast("bigint").alias("hotspot_count"),
        u["k2"].alias("urgent_warehouse_id"), u["k3"].alias("urgent_product_sku"),
        u["product_name"].alias("urgent_product_name"), u["stockout_risk"].alias("urgent_stockout_risk"),
        u["k1"].alias("urgent_available_quantity"))
