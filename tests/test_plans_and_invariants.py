"""Plan properties and invariants of the order risk report on real tables."""

import pytest
from pyspark.sql import functions as F

from latelens.operators import insights as I
from latelens.operators import kpis as K
from latelens.plans.report import exception_report
from latelens.sources.tables import load_datasets


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return load_datasets(spark, small_dir)


@pytest.fixture(scope="module")
def report(tables):
    t = tables
    return exception_report(t["shop_orders"], t["warehouses"], t["inventory"], t["couriers"]).cache()


def test_plan_has_no_python_or_cartesian_steps(tables):
    t = tables
    rep = exception_report(t["shop_orders"], t["warehouses"], t["inventory"], t["couriers"])
    plan = rep._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_small_lookups_are_broadcast(tables):
    t = tables
    rep = exception_report(t["shop_orders"], t["warehouses"], t["inventory"], t["couriers"])
    plan = rep._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_rows_out_equal_rows_in(tables, report):
    assert report.count() == tables["shop_orders"].count()


def test_scores_and_labels_in_range(report):
    bad = report.where(
        ~F.col("delay_risk_score").between(0, 100) | ~F.col("selection_score").between(0, 100)
        | ~F.col("courier_score").between(0, 100)
        | ~F.col("delay_risk_category").isin("Low", "Medium", "High", "Critical")
        | ~F.col("exception_priority").isin("P1", "P2", "P3", "P4")).count()
    assert bad == 0


def test_summaries_sum_to_total(report):
    n = report.count()
    k = K.logistics_kpis(report).collect()[0]
    assert k.p1_exceptions + k.p2_exceptions + k.p3_exceptions + k.p4_exceptions == n
    assert sum(r.order_count for r in K.exception_type_summary(report).collect()) == n
    assert sum(r.order_count for r in K.owning_team_summary(report).collect()) == n
    assert sum(r.orders_routed for r in K.warehouse_performance_summary(report).collect()) == n
    assert sum(r.orders_assigned for r in K.courier_performance_summary(report).collect()) == n
    assert sum(r.order_count for r in I.delay_risk_distribution(report).collect()) == n


def test_critical_orders_are_always_exceptions(report):
    assert report.where((F.col("exception_priority").isin("P1", "P2")) & ~F.col("is_exception")).count() == 0


def test_result_does_not_depend_on_partitioning(tables, report):
    t = tables
    shuffled = t["shop_orders"].repartition(7, "customer_id")
    again = exception_report(shuffled, t["warehouses"], t["inventory"], t["couriers"])
    key = lambda rows: sorted(tuple(str(v) for v in r) for r in rows)
    assert key(again.collect()) == key(report.collect())
