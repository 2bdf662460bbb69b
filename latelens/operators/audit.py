"""Data-quality views of the order feed: repeats, reconciliation and demand versus stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens.schemas import ORDER_FIELDS


def duplicate_order_audit(orders: DataFrame) -> DataFrame:
    """Order ids on two or more rows: verbatim re-sends versus amended versions.

    Distinct versions are counted by hashing whole rows into a null-safe struct,
    grouped per (order id, version) first so the partial aggregation collapses
    verbatim repeats before any shuffle.
    """
    cols = [n for n, _ in ORDER_FIELDS]
    versions = (orders.groupBy("order_id", F.struct(*cols).alias("_row"))
                .agg(F.count(F.lit(1)).alias("_n"), F.min("quantity").alias("_qmin"),
                     F.max("quantity").alias("_qmax")))
    return (versions.groupBy("order_id")
            .agg(F.sum("_n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_versions"),
                 F.min("_qmin").alias("min_quantity"), F.max("_qmax").alias("max_quantity"))
            .where(F.col("row_count") >= 2)
            .select("order_id", "row_count", "distinct_versions",
                    (F.col("distinct_versions") == 1).alias("exact_repeat"),
                    "min_quantity", "max_quantity"))


def order_delivery_reconciliation(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Match order ids to delivery records: undelivered, orphan and multiple deliveries."""
    o = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
    d = history.groupBy("order_id").agg(F.count_distinct("delivery_id").alias("delivery_count"))
    j = o.join(d, "order_id", "full_outer")
    rows = F.coalesce(F.col("order_rows"), F.lit(0)).cast("bigint")
    dc = F.coalesce(F.col("delivery_count"), F.lit(0)).cast("bigint")
    status = (F.when((rows > 0) & (dc == 0), "undelivered").when(rows == 0, "orphan_delivery")
              .when(dc > 1, "multiple_deliveries").otherwise("delivered"))
    return j.select("order_id", rows.alias("order_rows"), dc.alias("delivery_count"),
                    status.alias("match_status"))


def sku_demand_vs_supply(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Ordered units per SKU against stock on hand, which orders never use up.

    Orders are first reduced to (SKU, quantity) counts, so a best-selling SKU
    becomes a handful of rows before it meets the per-SKU stock figures.
    """
    stock = inventory.groupBy("product_sku").agg(
        F.sum("available_quantity").alias("total_available"),
        F.count_distinct("warehouse_id").alias("sites_holding"),
        F.max("available_quantity").alias("_max_position"))
    per_qty = orders.groupBy("product_sku", "quantity").agg(F.count(F.lit(1)).alias("_n"))
    j = per_qty.join(stock, "product_sku", "left")
    unfillable = F.when(F.col("_max_position").isNull() | (F.col("quantity") > F.col("_max_position")),
                        F.col("_n")).otherwise(F.lit(0))
    out = j.groupBy("product_sku").agg(
        F.sum("_n").cast("bigint").alias("order_rows"),
        F.sum(F.col("quantity") * F.col("_n")).cast("bigint").alias("ordered_units"),
        F.coalesce(F.first("total_available"), F.lit(0)).cast("bigint").alias("total_available"),
        F.coalesce(F.first("sites_holding"), F.lit(0)).cast("bigint").alias("sites_holding"),
        F.sum(unfillable).cast("bigint").alias("unfillable_rows"))
    return out.withColumn("shortfall", F.greatest(F.col("ordered_units") - F.col("total_available"),
                                                  F.lit(0)).cast("bigint"))
