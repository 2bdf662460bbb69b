"""Approximate per-region statistics with bounded error and bounded memory.

Both use mergeable sketches (a quantile summary and HyperLogLog++), so partial
results combine across tasks and no region's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens import rules as R


def delay_score_percentiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay score per region.

    With accuracy 10000 the rank error is at most n/10000, well inside 1% of n.
    """
    q = F.percentile_approx("delay_risk_score", [0.5, 0.9, 0.99], accuracy)
    return (report.where(F.col("customer_region").isNotNull())
            .groupBy("customer_region")
            .agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
            .select("customer_region", "order_count", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99")))


def approx_at_risk_customers(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with an at-risk order per region (HLL++, ~1% error)."""
    at_risk = F.col("delay_risk_category").isin(R.HIGH, R.CRITICAL)
    agg = (report.where(F.col("customer_region").isNotNull())
           .groupBy("customer_region")
           .agg(F.count_if(F.coalesce(at_risk, F.lit(False))).alias("at_risk_orders"),
                F.approx_count_distinct(F.when(at_risk, F.col("customer_id")), rsd).alias("_est")))
    return agg.select("customer_region", "at_risk_orders",
                      F.least(F.col("_est"), F.col("at_risk_orders")).cast("bigint").alias("at_risk_customers"))
