"""Stock checks, recommendation reports and the executive brief against values worked out by hand."""

from datetime import date

import pytest

from latelens.operators import couriers as CR
from latelens.operators import insights as I
from latelens.operators import kpis as K
from latelens.operators import warehouses as WH
from latelens.plans import rollups as RU
from latelens.plans.report import exception_report
from latelens.schemas import TABLE_SCHEMAS
from tests.fixtures import COURIERS, EXPECTED, ORDER_SPECS, WAREHOUSES, frames


@pytest.fixture(scope="module")
def report(spark):
    return exception_report(*frames(spark)).cache()


def test_check_inventory(spark):
    orders, _, inventory, _ = frames(spark)
    got = {r.order_id: r for r in WH.check_inventory(orders, inventory).collect()}
    # order: (sites with enough stock, lowest-risk site, its stock, its stockout risk)
    expected = {
        "O-01": (3, "WH-1", 100, "Low"), "O-03": (2, "WH-3", 100, "Low"), "O-04": (1, "WH-1", 10, "Critical"),
        "O-06": (1, "WH-1", 100, "Low"), "O-09": (1, "WH-4", 25, "Medium"),
        "O-13": (0, None, None, "Critical"), "O-14": (0, None, None, "Critical"),
    }
    assert len(got) == len(ORDER_SPECS)
    for order, (sites, best, stock, risk) in expected.items():
        r = got[order]
        assert (r.available_warehouse_count, r.best_inventory_warehouse_id,
                r.best_inventory_available_quantity, r.lowest_stockout_risk) == (sites, best, stock, risk)
        assert r.inventory_available is (sites > 0)
    assert len({got[o].message for o in ("O-01", "O-13", "O-14")}) == 3
    assert got["O-14"].requested_quantity == 500


def test_score_courier_candidates(spark):
    orders, _, _, couriers = frames(spark)
    got = {(r.order_id, r.courier_id): r for r in CR.score_courier_candidates(orders, couriers).collect()}
    # Region, on-time rate, delay rate, days against the promise, cost and one-day promise, in this order.
    expected = {
        ("O-01", "CR-1"): 40 + 25 + 20 + 15 - 3, ("O-01", "CR-5"): 25 + 5 + 0 + 15 - 3,
        ("O-05", "CR-2"): 40 + 10 + 10 + 15 + 4, ("O-05", "CR-5"): 25 + 5 + 0 - 15 - 3,
        ("O-10", "CR-3"): 40 + 20 + 10 - 15 + 8, ("O-10", "CR-5"): 25 + 5 + 0 - 15 - 3,
        ("O-07", "CR-4"): 0, ("O-07", "CR-5"): 0,  # both below zero
        ("O-02", "CR-1"): 100,  # 107 before the upper bound
    }
    assert {k: got[k].courier_score for k in expected} == expected
    # Every order has its region's courier and the national one.
    assert len(got) == 2 * len(ORDER_SPECS)
    assert got["O-07", "CR-4"].promised_delivery_window_days == 1


def test_recommendation_reports(spark):
    orders, warehouses, inventory, couriers = frames(spark)
    sites = {r.order_id: r for r in WH.warehouse_recommendation_report(orders, inventory, warehouses).collect()}
    carriers = {r.order_id: r for r in CR.courier_recommendation_report(orders, couriers).collect()}
    assert len(sites) == len(carriers) == len(EXPECTED)
    site_names = {w[0]: w[1] for w in WAREHOUSES}
    courier_names = {c[0]: c[1] for c in COURIERS}
    specs = {s[0]: s for s in ORDER_SPECS}
    for order, site, site_score, courier, courier_score, *_ in EXPECTED:
        _, region, sku, quantity, value, tier, window = specs[order]
        s, c = sites[order], carriers[order]
        assert (len(s), len(c)) == (21, 22)
        for r in (s, c):
            assert (r.customer_region, r.product_sku, r.quantity, r.order_value, r.customer_tier) == (
                region, sku, quantity, value, tier)
        assert (s.recommended_warehouse_id, s.recommended_warehouse_name, s.selection_score, s.can_fulfill) == (
            site, site_names.get(site), site_score, site is not None)
        if site:
            assert s.remaining_stock_after_order == s.available_quantity - quantity
        assert (c.recommended_courier_id, c.recommended_courier_name, c.courier_score,
                c.promised_delivery_window_days) == (courier, courier_names[courier], courier_score, window)


def test_executive_brief(report):
    roll = RU.report_rollups(report).cache()
    kpis, types, regions = RU.kpis(roll), RU.exception_type_summary(roll), RU.region_summary(roll)
    brief = I.executive_brief(kpis, I.management_insight(kpis, types, regions), RU.owning_team_summary(roll),
                              RU.courier_performance_summary(roll), RU.warehouse_performance_summary(roll),
                              RU.top_risks(roll)).collect()
    assert [r.asDict() for r in brief] == [{
        "overall_status": "At Risk", "total_orders": 15, "active_exceptions": 14, "active_exception_rate": 93.33,
        "revenue_at_risk": 57000.0, "p1_p2_priority_exceptions": 6, "otif_estimate": 60.0,
        "escalation_required_count": 7, "top_exception_type": "Stockout Risk",
        "top_team_by_orders": "Inventory Planning", "top_team_by_escalations": "Inventory Planning",
        "top_region_by_rate": "East",  # East, South and West are all at 100 %
        "top_region_by_volume": "North",
        "top_courier_by_risk": "CR-1",  # two high-risk orders, like CR-3
        "top_warehouse_by_risk": "WH-4",
        "top_three_risks": ["Stockout Risk", "Courier Delay", "Manual Review Required"],
    }]


@pytest.mark.parametrize("name", ["exception_type_summary", "owning_team_summary", "warehouse_performance_summary",
                                  "courier_performance_summary", "region_summary"])
def test_shared_pass_equals_single_summaries(report, name):
    single = getattr(K, name)(report)
    shared = getattr(RU, name)(RU.report_rollups(report))
    assert shared.columns == single.columns
    assert shared.collect() == single.collect()


def test_shared_pass_equals_kpis_and_top_risks(report):
    roll = RU.report_rollups(report)
    assert RU.kpis(roll).collect() == K.logistics_kpis(report).collect()
    assert RU.top_risks(roll).collect() == I.top_risks(report).collect()


def test_orders_are_added_up_before_they_are_grouped_for_each_summary(report):
    plan = RU.report_rollups(report)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Expand"):]


def test_only_numbers_are_looked_up_for_each_kind_of_order(spark, monkeypatch):
    orders, wh, inv, _ = frames(spark)
    join, lookups = WH.join_lookup, []
    monkeypatch.setattr(WH, "join_lookup", lambda big, lookup, keys: lookups.append((keys, lookup)) or join(big, lookup, keys))
    WH.routed_sites(orders, inv, wh)
    [found] = [lookup for keys, lookup in lookups if keys == WH.SITE_KEY]
    assert {t for name, t in found.dtypes if name not in WH.SITE_KEY} == {"bigint", "boolean"}


def test_orders_with_too_many_keys_to_broadcast_choose_among_positions_without_a_shuffle(spark):
    day = date(2026, 3, 1)
    orders = spark.createDataFrame(
        [(f"O{i}", "C", None, ["North", "South", None][i % 3], ["S", "T", "gone"][i % 7 % 3], None, i % 70, 10.0, "Gold", day, day)
         for i in range(300)], TABLE_SCHEMAS["shop_orders"])
    sites = spark.createDataFrame([("A", "a", "x", "North", 50.0, 5.0, 50.0), ("B", "b", "x", "South", 50.0, 45.0, 88.0),
                                   ("D", "d", "x", "National", 50.0, 45.0, None)], TABLE_SCHEMAS["warehouses"])
    stock = spark.createDataFrame([(s, k, None, n, 5, 10) for s, k, n in [
        ("A", "S", 40), ("A", "S", 60), ("B", "S", 40), ("D", "T", 30), ("B", "T", 30), ("unknown", "T", 65)]],
        TABLE_SCHEMAS["inventory"])
    usual = WH.recommend_warehouse(orders, stock, sites).collect()
    settings = {"latelens.broadcast.maxBytes": "4000", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = WH.recommend_warehouse(orders, stock, sites)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(found.collect(), key=str) == sorted(usual, key=str)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
