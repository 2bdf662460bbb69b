"""Boundaries and odd inputs of the routing and scoring rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from latelens.functions.risk import exception_cascade, exception_priority, stockout_risk
from latelens.functions.scoring import col
from latelens.operators import couriers as CR
from latelens.operators import inventory as INV
from latelens.operators import kpis as K
from latelens.operators import warehouses as WH
from latelens.plans.report import exception_report
from latelens.schemas import TABLE_SCHEMAS
from tests.fixtures import COURIERS, DAY, INVENTORY, WAREHOUSES, frames, order_rows


def test_stockout_boundaries(spark):
    rows = [(a, 10, 20) for a in (10, 11, 20, 21, 25, 26)] + [(None, 10, 20)]
    df = spark.createDataFrame(rows, "a bigint, s bigint, r bigint")
    got = [r[0] for r in df.select(col(stockout_risk("a", "s", "r"))).collect()]
    assert got == ["Critical", "High", "High", "Medium", "Medium", "Low", "Low"]


def test_quantity_equal_to_stock_is_a_candidate(spark):
    o = order_rows([("Q-1", "North", "E", 100, 10.0, "Bronze", 3)])
    r = WH.recommend_warehouse(*[frames(spark, orders=o)[i] for i in (0, 2, 1)]).collect()[0]
    assert r.recommended_warehouse_id == "WH-1" and r.remaining_stock_after_order == 0
    assert r.can_fulfill is True


def test_all_couriers_fallback(spark):
    o = order_rows([("I-1", "Islands", "A", 1, 10.0, "Bronze", 3)])
    couriers = [c for c in COURIERS if c[0] != "CR-5"]
    orders, _, _, cr = frames(spark, orders=o, couriers=couriers)
    cands = CR.courier_candidates(orders, cr).collect()
    assert sorted(r.courier_id for r in cands) == ["CR-1", "CR-2", "CR-3", "CR-4"]
    best = CR.recommend_courier(orders, cr).collect()[0]
    assert (best.recommended_courier_id, best.courier_score) == ("CR-1", 37)


def test_null_region_gets_only_national(spark):
    o = order_rows([("N-1", None, "A", 1, 10.0, "Bronze", 3)])
    orders, _, _, cr = frames(spark, orders=o)
    assert [r.courier_id for r in CR.courier_candidates(orders, cr).collect()] == ["CR-5"]


def test_no_couriers_is_an_error(spark):
    orders, _, _, _ = frames(spark)
    empty = spark.createDataFrame([], TABLE_SCHEMAS["couriers"])
    with pytest.raises(Exception, match="no courier is left"):
        CR.recommend_courier(orders, empty).collect()


def test_unknown_site_is_chosen_with_null_attributes(spark):
    inv = INVENTORY + [("WH-9", "U", "Item U", 100, 10, 20)]
    o = order_rows([("U-1", "North", "U", 1, 10.0, "Bronze", 3)])
    orders, wh, inv_df, _ = frames(spark, orders=o, inventory=inv)
    r = WH.recommend_warehouse(orders, inv_df, wh).collect()[0]
    assert r.recommended_warehouse_id == "WH-9" and r.recommended_warehouse_name is None
    assert r.selection_score == 0 and r.can_fulfill is True


def test_zero_capacity_scores_as_overloaded(spark):
    wh = [("WH-1", "North Hub", "Northton", "North", 0.0, 800.0, 80.0)]
    inv = [("WH-1", "A", "Item A", 100, 10, 20)]
    o = order_rows([("Z-1", "North", "A", 1, 10.0, "Bronze", 3)])
    orders, w, i, _ = frames(spark, orders=o, warehouses=wh, inventory=inv)
    r = WH.score_warehouse_candidates(orders, i, w).collect()[0]
    assert r.selection_score == 40 + 30 + 20 - 10 + 10


def test_promise_on_or_before_order_day_is_one_day(spark):
    rows = order_rows([("P-1", "North", "A", 1, 10.0, "Bronze", 3)])
    rows = [r[:10] + (DAY - dt.timedelta(days=2),) for r in rows]
    orders, w, i, c = frames(spark, orders=rows)
    assert exception_report(orders, w, i, c).collect()[0].promised_delivery_window_days == 1


def test_repeated_order_ids_keep_their_rows(spark):
    rows = order_rows([("R-1", "North", "A", 1, 10.0, "Bronze", 3)] * 2
                      + [("R-1", "North", "A", 2, 20.0, "Bronze", 3)])
    assert exception_report(*frames(spark, orders=rows)).count() == 3


def test_null_region_counts_in_kpis_not_in_region_summary(spark):
    rows = order_rows([("X-1", None, "A", 1, 10.0, "Bronze", 3), ("X-2", "North", "A", 1, 10.0, "Bronze", 3)])
    rep = exception_report(*frames(spark, orders=rows))
    assert K.logistics_kpis(rep).collect()[0].total_orders == 2
    assert [r.customer_region for r in K.region_summary(rep).collect()] == ["North"]


def test_single_clean_order(spark):
    rows = order_rows([("O-01", "North", "A", 1, 1000.0, "Bronze", 3)])
    rep = exception_report(*frames(spark, orders=rows))
    from latelens.operators import insights as I
    assert K.logistics_kpis(rep).collect()[0].overall_status == "Healthy"
    assert I.top_risks(rep).count() == 0
    assert [r.action_kind for r in K.recommended_actions(rep).collect()] == ["protect_premium"]
    assert [r.order_count for r in I.delay_risk_distribution(rep).collect()] == [1, 0, 0, 0]


def test_no_orders(spark):
    orders = spark.createDataFrame([], TABLE_SCHEMAS["shop_orders"])
    rep = exception_report(orders, *frames(spark)[1:])
    k = K.logistics_kpis(rep).collect()[0]
    assert k.total_orders == 0 and k.active_exception_rate == 0.0
    assert k.average_delay_risk_score is None and k.overall_status == "Healthy"


def test_rule_eleven_directly(spark):
    df = spark.createDataFrame([(True, "Low", 50.0, "Low", 5.0, "Low", 3, "High", 65, "Bronze", 50000.0)],
                               "cf boolean, sr string, u double, sel string, dr double, cr string, w int, "
                               "cat string, score int, tier string, v double")
    ex = col(exception_cascade(*df.columns))
    r = df.select(ex.alias("e")).select("e.*", col(exception_priority("e.exception_type",
                                                                      "'High'")).alias("p")).collect()[0]
    assert r.exception_type == "High Value Customer Risk" and r.p == "P1"


def test_priority_table(spark):
    types = ["Inventory Shortage", "SLA Breach Risk", "High Value Customer Risk", "Warehouse Congestion",
             "Courier Delay", "Stockout Risk", "Manual Review Required", "No Immediate Exception"]
    expected = {"Critical": ["P1"] * 8, "High": ["P1", "P1", "P1", "P2", "P2", "P2", "P3", "P4"],
                "Medium": ["P2", "P2", "P2", "P3", "P3", "P3", "P3", "P4"],
                "Low": ["P2", "P2", "P2", "P3", "P3", "P3", "P3", "P4"]}
    rows = [(t, c) for c in expected for t in types]
    df = spark.createDataFrame(rows, "t string, c string")
    got = [r[0] for r in df.select(col(exception_priority("t", "c"))).collect()]
    assert got == [p for c in expected for p in expected[c]]


def test_inventory_views_zero_fill(spark):
    inv = spark.createDataFrame([("WH-1", "A", None, 100, 10, 20)], TABLE_SCHEMAS["inventory"])
    rr = INV.inventory_risk_report(inv)
    assert [tuple(r) for r in INV.stockout_risk_distribution(rr).collect()] == [
        ("Critical", 0), ("High", 0), ("Medium", 0), ("Low", 1)]
    assert INV.inventory_hotspot(rr).collect()[0].all_clear is True
    k = INV.inventory_health_kpis(rr.limit(0)).collect()[0]
    assert k.total_records == 0 and k.healthy_pct == 0.0
