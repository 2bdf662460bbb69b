"""Leader rows (largest metric, ties to the smaller key, nulls last) against a brute-force pick."""

import pytest

from latelens.operators import insights as I
from latelens.operators import kpis as K
from latelens.plans.report import exception_report
from latelens.sources.tables import load_datasets


@pytest.fixture(scope="module")
def report(spark, small_dir):
    t = load_datasets(spark, small_dir)
    return exception_report(t["shop_orders"], t["warehouses"], t["inventory"], t["couriers"]).cache()


def pick(rows, metric, key):
    """Largest metric first, nulls last; ties to the smaller key, null keys last."""
    def order(r):
        m, k = r[metric], r[key]
        return (m is None, -(m or 0), k is None, k or "")
    return min(rows, key=order) if rows else None


def test_management_insight(report):
    types = [r.asDict() for r in K.exception_type_summary(report).collect()
             if r.exception_type != "No Immediate Exception"]
    regions = [r.asDict() for r in K.region_summary(report).collect()]
    got = I.management_insight(K.logistics_kpis(report), K.exception_type_summary(report),
                               K.region_summary(report)).collect()[0]
    top = pick(types, "order_count", "exception_type")
    assert got.top_exception_type == top["exception_type"]
    assert got.top_exception_orders == top["order_count"]
    assert got.top_region_by_volume == pick(regions, "active_exceptions", "customer_region")["customer_region"]
    assert got.top_region_by_rate == pick(regions, "active_exception_rate", "customer_region")["customer_region"]
    assert got.all_clear is False


def test_warehouse_and_courier_insights(report):
    ws = [r.asDict() for r in K.warehouse_performance_summary(report).collect()]
    w = I.warehouse_insights(K.warehouse_performance_summary(report)).collect()[0]
    vol = pick(ws, "orders_routed", "recommended_warehouse_id")
    assert w.top_volume_warehouse_id == vol["recommended_warehouse_id"]
    assert w.top_volume_share == pytest.approx(100.0 * vol["orders_routed"] / sum(r["orders_routed"] for r in ws))
    util = pick(ws, "average_warehouse_utilization", "recommended_warehouse_id")
    assert w.top_utilization_warehouse_id == util["recommended_warehouse_id"]
    cs_df = K.courier_performance_summary(report)
    cs = [r.asDict() for r in cs_df.collect()]
    c = I.courier_insights(cs_df, K.courier_network_kpis(cs_df)).collect()[0]
    delay = pick(cs, "average_delay_rate", "recommended_courier_id")
    assert c.top_delay_courier_id == delay["recommended_courier_id"]
    mean = sum(r["average_delay_rate"] for r in cs) / len(cs)
    assert c.delay_rate_gap == pytest.approx(delay["average_delay_rate"] - mean)
    assert c.top_risk_courier_id == pick(cs, "high_risk_orders", "recommended_courier_id")["recommended_courier_id"]
