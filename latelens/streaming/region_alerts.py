"""Alerts on customer regions whose share of at-risk orders in the live feed stays high.

The stream keeps one small row of state for every region and hour: how many orders arrived and how
many were at risk.  Whenever that state grows, all alerts are worked out anew from it and stored.  So
alerts depend on the orders alone, not on how they were cut into batches or when the stream was
restarted, and a region's alert ends even if it gets no more orders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latelens import rules as R
from latelens.streaming import order_stream as OS

# Hours that a share covers, orders it takes at least, the share that counts as high, and high hours in a row.
SHARE_HOURS = 24
LEAST_ORDERS = 20
HIGH_SHARE = 0.25
HOURS_TO_ALERT = 6

ALERT_SCHEMA = ("customer_region string, started_at timestamp, raised_at timestamp, ended_at timestamp, "
                "peak_share double")


def _hour(time: Column) -> Column:
    """Number of the hour since 1970, which starts with full UTC hours in every time zone."""
    return F.floor(F.unix_seconds(time) / 3600).cast("bigint")


def hourly_counts(analysed: DataFrame, feed: DataFrame) -> DataFrame:
    """Orders and at-risk orders per region and hour, and under `is_clock` the latest arrival of any posting."""
    at_risk = F.coalesce(F.col("delay_risk_category").isin(R.HIGH, R.CRITICAL), F.lit(False))
    orders = analysed.select(F.lit(False).alias("is_clock"), "customer_region", _hour(F.col("received_at")).alias("hour"),
                             at_risk.cast("long").alias("at_risk"), F.lit(None).cast("timestamp").alias("latest"))
    clock = feed.select(F.lit(True).alias("is_clock"), F.lit(None).cast("string").alias("customer_region"),
                        F.lit(0).cast("bigint").alias("hour"), F.lit(0).cast("long").alias("at_risk"),
                        F.col("received_at").alias("latest"))
    return orders.union(clock).groupBy("is_clock", "customer_region", "hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("at_risk").alias("at_risk"), F.max("latest").alias("latest"))


def region_alerts(counts: DataFrame) -> DataFrame:
    """Alerts that follow from hourly_counts(), checked at every full hour up to the latest arrival.

    An hour is high if enough orders arrived in the SHARE_HOURS before it and enough of them are at
    risk.  HOURS_TO_ALERT high hours in a row raise an alert, and the first hour that isn't high ends it.
    """
    now = counts.where("is_clock").agg(F.max(_hour(F.col("latest")))).first()[0]
    hours = counts.where("NOT is_clock").select(
        "customer_region", "orders", "at_risk",
        F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + SHARE_HOURS)).alias("hour"))
    shares = (hours.where(F.col("hour") <= F.lit(now)).groupBy("customer_region", "hour")
              .agg(F.sum("orders").alias("orders"), (F.sum("at_risk") / F.sum("orders")).alias("share")))
    high = shares.where((F.col("orders") >= LEAST_ORDERS) & (F.col("share") >= HIGH_SHARE))
    # Hours in a row are equally far ahead of their numbers.
    nth = F.row_number().over(Window.partitionBy("customer_region").orderBy("hour"))
    runs = high.withColumn("run", F.col("hour") - nth).groupBy("customer_region", "run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.max("share").alias("peak_share"))
    at = lambda hour: F.timestamp_seconds(hour * 3600)
    return runs.where(F.col("last") - F.col("first") + 1 >= HOURS_TO_ALERT).select(
        "customer_region", at(F.col("first")).alias("started_at"), at(F.col("first") + HOURS_TO_ALERT - 1).alias("raised_at"),
        F.when(F.col("last") < F.lit(now), at(F.col("last") + 1)).alias("ended_at"), "peak_share")


def start_alerts(counts: DataFrame, layout: OS.StreamLayout, available_now: bool = True):
    """Store the alerts anew with every batch; readers take the newest complete ones."""
    def store(batch: DataFrame, batch_id: int) -> None:
        path = f"{layout.sink('region_alerts')}/batch={batch_id:012d}/attempt={uuid.uuid4().hex[:12]}"
        batch.persist()
        region_alerts(batch).write.mode("errorifexists").parquet(path)
        batch.unpersist()

    writer = (counts.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", layout.checkpoint("region_alerts")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def run_region_alerts(spark: SparkSession, feed_source: str, warehouses: DataFrame, inventory: DataFrame,
                      couriers: DataFrame, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Analyse what is new in the feed, each posting once, and return the alerts up to its latest arrival.

    To watch a feed for good, run the analysis and start_alerts() side by side with `available_now=False`.
    """
    layout = OS.run_deduplicated(spark, feed_source, warehouses, inventory, couriers, root, max_files_per_trigger)
    stored = OS.read_deduplicated(spark, layout).schema
    analysed = spark.readStream.schema(stored).parquet(layout.sink("deduplicated") + "/*")
    counts = hourly_counts(analysed, OS.read_feed(spark, feed_source, max_files_per_trigger))
    OS.run_until_caught_up(start_alerts(counts, layout))
    return OS.latest_snapshot(spark, layout.sink("region_alerts"), ALERT_SCHEMA)
