"""Lists and counts of the hand-built world, with every expected row worked out by hand."""

import pytest

from latelens import jobs
from tests.fixtures import INVENTORY, frames

# A site that the warehouses table doesn't know, holding the SKU that no other site has.
STOCK = [*INVENTORY, ("WH-9", "Z", None, 0, 10, 20)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("world"))
    names = ("shop_orders", "warehouses", "inventory", "couriers")
    for name, table in zip(names, frames(spark, inventory=STOCK), strict=True):
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def ids(df):
    return [r.order_id for r in df.collect()]


def test_exceptions_and_urgent_ones(spark, folder):
    assert sorted(ids(jobs.active_exceptions(spark, folder))) == [f"O-{i:02}" for i in range(2, 16)]
    assert sorted(ids(jobs.priority_exceptions(spark, folder))) == ["O-06", "O-07", "O-09", "O-10", "O-11", "O-14"]


def test_monitor_order_and_filters(spark, folder):
    assert ids(jobs.order_risk_monitor(spark, folder)) == [
        "O-07", "O-10", "O-11", "O-09", "O-14", "O-06", "O-12", "O-13", "O-05", "O-15", "O-02", "O-08", "O-04", "O-03", "O-01"]
    some = jobs.order_risk_monitor(spark, folder, categories=["High", "Critical"], regions=["North", "East"])
    assert [tuple(r)[:8] for r in some.collect()] == [
        ("O-07", "East", "Platinum", "Item A", 1, 7000.0, 100, "Critical"),
        ("O-09", "North", "Platinum", "Item C", 1, 9000.0, 61, "High"),
        ("O-14", "North", "Platinum", "Item A", 500, 14000.0, 70, "High")]
    assert ids(jobs.order_risk_monitor(spark, folder, tiers=[])) == []


def test_most_urgent_orders(spark, folder):
    got = jobs.top_priority_orders(spark, folder, k=5).collect()
    assert [(r.order_id, r.exception_priority, r.delay_risk_score, r.exception_type, r.order_value) for r in got] == [
        ("O-07", "P1", 100, "Courier Delay", 7000.0), ("O-10", "P1", 79, "SLA Breach Risk", 10000.0),
        ("O-11", "P1", 69, "High Value Customer Risk", 11000.0), ("O-09", "P1", 61, "SLA Breach Risk", 9000.0),
        ("O-14", "P2", 70, "Stockout Risk", 14000.0)]


def test_monitor_facets(spark, folder):
    assert [tuple(r) for r in jobs.monitor_facets(spark, folder).collect()] == [
        *(("delay_risk_category", v) for v in ("Critical", "High", "Low", "Medium")),
        *(("exception_priority", v) for v in ("P1", "P2", "P3", "P4")),
        *(("customer_region", v) for v in ("East", "North", "South", "West")),
        *(("customer_tier", v) for v in ("Bronze", "Gold", "Platinum", "Silver"))]


SITES_OF = {"O-01": "123", "O-02": "123", "O-03": "13", "O-04": "1", "O-05": "123", "O-06": "1", "O-07": "123", "O-08": "13",
            "O-09": "4", "O-10": "4", "O-11": "4", "O-12": "4", "O-15": "123"}


def test_sites_with_enough_stock(spark, folder):
    got = jobs.available_warehouses(spark, folder).collect()
    assert sorted((r.order_id, r.warehouse_id) for r in got) == [(o, f"WH-{s}") for o, some in SITES_OF.items() for s in some]
    assert next(tuple(r) for r in got if (r.order_id, r.warehouse_id) == ("O-03", "WH-1")) == (
        "O-03", "B", 4, "WH-1", 14, 10, 20)


def test_candidates_carry_their_site_and_unknown_sites_stay(spark, tmp_path):
    stock = [*INVENTORY, ("WH-9", "Z", None, 7, 10, 20)]
    for name, table in zip(("shop_orders", "warehouses", "inventory"), frames(spark, inventory=stock)[:3], strict=True):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.order_id, r.warehouse_id): tuple(r) for r in jobs.warehouse_candidates(spark, str(tmp_path)).collect()}
    assert len(got) == sum(map(len, SITES_OF.values())) + 1
    assert got["O-08", "WH-3"] == ("O-08", "B", 1, "WH-3", 100, 10, 20, "West Hub", "Westfield", "West", 1000.0, 500.0, 50.0)
    assert got["O-13", "WH-9"] == ("O-13", "Z", 1, "WH-9", 7, 10, 20, None, None, None, None, None, None)


def test_stock_by_urgency(spark, folder):
    assert [tuple(r) for r in jobs.replenishment_mix(spark, folder).collect()] == [
        ("Critical Replenishment Needed", 2), ("Reorder Needed", 1), ("Monitor Closely", 1), ("Healthy", 5)]
    got = jobs.top_at_risk_inventory(spark, folder, k=7).collect()
    assert [(r.warehouse_id, r.product_sku, r.available_quantity, r.stockout_risk) for r in got] == [
        ("WH-9", "Z", 0, "Critical"), ("WH-1", "D", 10, "Critical"), ("WH-1", "B", 14, "High"), ("WH-4", "C", 25, "Medium"),
        ("WH-1", "A", 100, "Low"), ("WH-1", "E", 100, "Low"), ("WH-2", "A", 100, "Low")]
