"""The order feed as a stream: equal to the batch analysis, exactly once across restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from latelens.operators.warehouses import with_site_choice
from tests.fixtures import frames, order_rows

# Invented postings for the test: good ones, a redelivery, and broken bodies.
BASE = dt.datetime(2026, 7, 3, 23, 59, 0)
SCHEMA = "event_id bigint, received_at timestamp, source string, payload string"


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _keyed(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_orders_of_one_sku_are_dealt_over_slots(spark):
    orders, wh, inv, _ = frames(spark, orders=order_rows([(f"H-{i}", "North", "A", 1, 10.0, "Gold", 3) for i in range(400)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = (with_site_choice(orders, inv, wh).groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in spread) == 400
    assert max(r["count"] for r in spread) < 400
