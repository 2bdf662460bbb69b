"""Approximate per-region statistics stay within their stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from latelens.operators.approx import approx_at_risk_customers, delay_score_percentiles
from latelens.plans.report import exception_report
from latelens.sources.tables import load_datasets


@pytest.fixture(scope="module")
def report(spark, data_root):
    t = load_datasets(spark, os.path.join(data_root, "sf0.01"))
    return exception_report(t["shop_orders"], t["warehouses"], t["inventory"], t["couriers"]).cache()


def test_percentiles_within_one_percent_of_rank(report):
    scores = {}
    for r in report.where(F.col("customer_region").isNotNull()).select(
            "customer_region", "delay_risk_score").collect():
        scores.setdefault(r[0], []).append(r[1])
    for row in delay_score_percentiles(report).collect():
        s = scores[row.customer_region]
        n = len(s)
        assert row.order_count == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in s if x < v)
            at_or_below = sum(1 for x in s if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_distinct_customers_within_five_percent(report):
    risky = report.where(F.col("delay_risk_category").isin("High", "Critical"))
    exact = {r[0]: (r[1], r[2]) for r in risky.where(F.col("customer_region").isNotNull())
             .groupBy("customer_region").agg(F.count(F.lit(1)), F.count_distinct("customer_id")).collect()}
    for row in approx_at_risk_customers(report).collect():
        orders, customers = exact.get(row.customer_region, (0, 0))
        assert row.at_risk_orders == orders
        assert row.at_risk_customers <= row.at_risk_orders
        tol = 2 if customers < 40 else 0.05 * customers
        assert abs(row.at_risk_customers - customers) <= tol
