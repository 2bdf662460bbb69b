"""The order risk report on a hand-built world with hand-derived expectations."""

import pytest

from latelens.operators import kpis as K
from latelens.plans.report import analyze_orders, delay_risk_report, exception_report
from latelens.schemas import DELAY_REPORT_COLUMNS, REPORT_COLUMNS
from tests.fixtures import EXPECTED, frames


@pytest.fixture(scope="module")
def report(spark):
    return exception_report(*frames(spark)).cache()


def test_columns_and_row_count(report):
    assert report.columns == REPORT_COLUMNS
    assert report.count() == len(EXPECTED)


@pytest.mark.parametrize("exp", EXPECTED, ids=[e[0] for e in EXPECTED])
def test_hand_derived_rows(report, exp):
    oid, site, s_score, courier, c_score, d_score, cat, etype, prio, esc = exp
    r = report.where(f"order_id = '{oid}'").collect()[0]
    assert r.recommended_warehouse_id == site
    assert r.selection_score == s_score
    assert r.recommended_courier_id == courier
    assert r.courier_score == c_score
    assert r.delay_risk_score == d_score
    assert r.delay_risk_category == cat
    assert r.exception_type == etype
    assert r.exception_priority == prio
    assert r.escalation_required is esc
    assert r.is_exception is (etype != "No Immediate Exception")
    assert len(r.delay_risk_explanation.split("; ")) == 9
    assert len(r.warehouse_selection_reason.split("; ")) == (5 if site else 1)


def test_no_site_rows(report):
    for r in report.where("recommended_warehouse_id IS NULL").collect():
        assert r.selection_score == 0 and r.selection_risk_level == "Critical"
        assert r.stockout_risk == "Critical" and r.remaining_stock_after_order is None
    msgs = {r.order_id: r.warehouse_selection_reason for r in
            report.where("recommended_warehouse_id IS NULL").collect()}
    assert msgs["O-13"] != msgs["O-14"]  # unknown SKU versus too little stock


def test_delay_report_is_prefix(spark, report):
    d = delay_risk_report(*frames(spark))
    assert d.columns == DELAY_REPORT_COLUMNS
    a = sorted(map(tuple, d.collect()))
    b = sorted(map(tuple, report.select(*DELAY_REPORT_COLUMNS).collect()))
    assert a == b


def test_shortage_aware_analysis(spark, report):
    a = {r.order_id: r for r in analyze_orders(*frames(spark)).collect()}
    assert a["O-13"].exception_type == "Inventory Shortage" and a["O-13"].exception_priority == "P2"
    assert a["O-14"].exception_type == "Inventory Shortage" and a["O-14"].exception_priority == "P1"
    assert a["O-13"].can_fulfill is False and a["O-01"].can_fulfill is True
    for r in report.collect():
        if r.recommended_warehouse_id is not None:
            assert tuple(a[r.order_id])[:40] == tuple(r)


def test_kpis(report):
    k = K.logistics_kpis(report).collect()[0].asDict()
    assert k["total_orders"] == 15 and k["overall_status"] == "At Risk"
    assert (k["active_exceptions"], k["active_exception_rate"]) == (14, 93.33)
    assert (k["p1_exceptions"], k["p2_exceptions"], k["p3_exceptions"], k["p4_exceptions"]) == (4, 2, 8, 1)
    assert (k["p1_p2_priority_exceptions"], k["priority_exception_rate"]) == (6, 40.0)
    assert (k["high_risk_orders"], k["critical_risk_orders"], k["predicted_delay_rate"]) == (5, 1, 40.0)
    assert k["average_delay_risk_score"] == 51.87
    assert (k["revenue_at_risk"], k["p1_p2_revenue_at_risk"]) == (57000.0, 57000.0)
    assert (k["perfect_order_rate_estimate"], k["otif_estimate"]) == (6.67, 60.0)
    assert k["fill_rate_estimate"] == 100.0
    assert (k["escalation_required_count"], k["escalation_rate"]) == (7, 46.67)
    assert (k["platinum_orders_at_risk"], k["gold_orders_at_risk"]) == (4, 2)
    assert (k["stockout_risk_count"], k["warehouse_congestion_count"], k["courier_delay_count"],
            k["manual_review_count"]) == (4, 2, 3, 2)
    assert list(k) == K.KPI_COLUMNS


def test_shortage_aware_fill_rate(spark):
    a = analyze_orders(*frames(spark))
    assert K.logistics_kpis(a, with_fill_rate=True).collect()[0].fill_rate_estimate == 86.67
