"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every job reads the logistics tables from ``data_dir`` (one Parquet table per
name), builds its plan with the library's operators and returns the result
DataFrame without collecting it.  Jobs that write outputs or run streams keep
them under ``session.output_root()``, in a sub-folder keyed by the input
folder, so several inputs never share outputs or stream checkpoints.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelens.operators import approx as AP
from latelens.operators import audit as AU
from latelens.operators import couriers as CR
from latelens.operators import delivery_patterns as DP
from latelens.operators import forecast as FC
from latelens.operators import fulfilment as FU
from latelens.operators import history as H
from latelens.operators import insights as I
from latelens.operators import inventory as INV
from latelens.operators import kpis as K
from latelens.operators import planning as PL
from latelens.operators import spelling as SP
from latelens.operators import warehouses as WH
from latelens.plans import export as EX
from latelens.plans import report as RP
from latelens.plans import rollups as RU
from latelens.schemas import TABLE_SCHEMAS
from latelens.session import materialize, output_root, spread
from latelens.sources import sinks as SK
from latelens.sources import tables as TB
from latelens.streaming import order_stream as OS
from latelens.streaming import region_alerts as RA
from latelens.streaming import validation as VA


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TB.load_table(spark, data_dir, name)


def _orders(spark, data_dir):
    return spread(_t(spark, data_dir, "shop_orders"))


def _four(spark, data_dir):
    return (_orders(spark, data_dir), _t(spark, data_dir, "warehouses"),
            _t(spark, data_dir, "inventory"), _t(spark, data_dir, "couriers"))


def _report(spark, data_dir) -> DataFrame:
    return RP.exception_report(*_four(spark, data_dir))


# Bumped whenever the layout or schema of persisted outputs changes, so stream
# checkpoints and reusable exports written by an older layout are never mixed in.
OUTPUT_LAYOUT = "v3"


def _out(spark: SparkSession, data_dir: str, job: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}-{OUTPUT_LAYOUT}/{tag}"


# ------------------------------------------------------------------ tables and sinks

def load_table(spark, data_dir, name: str = "shop_orders"):
    return TB.load_table(spark, data_dir, name)


def load_datasets(spark, data_dir):
    return TB.dataset_row_counts(TB.load_datasets(spark, data_dir))


def export_json_records(spark, data_dir, name: str = "shop_orders"):
    target = _out(spark, data_dir, "json_records") + f"/{name}"
    path = SK.export_json_records(load_table(spark, data_dir, name), target)
    return SK.read_json(spark, path, TABLE_SCHEMAS[name])


def export_csv(spark, data_dir):
    target = _out(spark, data_dir, "csv_export") + "/order_risk_report"
    path = SK.export_csv(_report(spark, data_dir), target)
    from latelens.schemas import REPORT_SCHEMA
    return SK.read_csv(spark, path, REPORT_SCHEMA)


def full_export(spark, data_dir):
    return EX.full_export(spark, *_four(spark, data_dir), _out(spark, data_dir, "full_export"))


def load_or_build_outputs(spark, data_dir):
    return EX.load_or_build_outputs(spark, *_four(spark, data_dir),
                                    _out(spark, data_dir, "dashboard_outputs"))


# ------------------------------------------------------------------ routing and scoring

def exception_report(spark, data_dir):
    return _report(spark, data_dir)


def delay_risk_report(spark, data_dir):
    return RP.delay_risk_report(*_four(spark, data_dir))


def analyze_incoming_orders(spark, data_dir):
    return RP.analyze_orders(*_four(spark, data_dir))


def available_warehouses(spark, data_dir):
    return WH.available_warehouses(_orders(spark, data_dir), _t(spark, data_dir, "inventory"))


def warehouse_candidates(spark, data_dir):
    return WH.warehouse_candidates(_orders(spark, data_dir), _t(spark, data_dir, "inventory"),
                                   _t(spark, data_dir, "warehouses"))


def score_warehouse_candidates(spark, data_dir):
    return WH.score_warehouse_candidates(_orders(spark, data_dir), _t(spark, data_dir, "inventory"),
                                         _t(spark, data_dir, "warehouses"))


def check_inventory(spark, data_dir):
    return WH.check_inventory(_orders(spark, data_dir), _t(spark, data_dir, "inventory"))


def recommend_warehouse(spark, data_dir):
    return WH.recommend_warehouse(_orders(spark, data_dir), _t(spark, data_dir, "inventory"),
                                  _t(spark, data_dir, "warehouses"))


def warehouse_recommendation_report(spark, data_dir):
    return WH.warehouse_recommendation_report(_orders(spark, data_dir),
                                              _t(spark, data_dir, "inventory"),
                                              _t(spark, data_dir, "warehouses"))


def courier_candidates(spark, data_dir):
    return CR.courier_candidates(_orders(spark, data_dir), _t(spark, data_dir, "couriers"))


def score_courier_candidates(spark, data_dir):
    return CR.score_courier_candidates(_orders(spark, data_dir), _t(spark, data_dir, "couriers"))


def recommend_courier(spark, data_dir):
    return CR.recommend_courier(_orders(spark, data_dir), _t(spark, data_dir, "couriers"))


def courier_recommendation_report(spark, data_dir):
    return CR.courier_recommendation_report(_orders(spark, data_dir), _t(spark, data_dir, "couriers"))


def predict_delay_risk(spark, data_dir):
    return delay_risk_report(spark, data_dir).select(
        "order_id", "promised_delivery_window_days", "delay_risk_score", "delay_risk_category",
        "delay_risk_explanation")


def recommend_order_action(spark, data_dir):
    return delay_risk_report(spark, data_dir).select(
        "order_id", "delay_risk_category", "customer_tier", "recommended_action")


def classify_exceptions(spark, data_dir):
    return _report(spark, data_dir).select(
        "order_id", "exception_type", "exception_reason", "owning_team", "escalation_required",
        "is_exception")


def prioritize_exceptions(spark, data_dir):
    return _report(spark, data_dir).select(
        "order_id", "exception_type", "delay_risk_category", "exception_priority")


def active_exceptions(spark, data_dir):
    return _report(spark, data_dir).where(F.col("is_exception"))


def priority_exceptions(spark, data_dir):
    return _report(spark, data_dir).where(F.col("exception_priority").isin("P1", "P2"))


def order_risk_monitor(spark, data_dir, categories=None, priorities=None, regions=None, tiers=None):
    return I.order_risk_monitor(_report(spark, data_dir), categories, priorities, regions, tiers)


# ------------------------------------------------------------------ KPIs and summaries

def logistics_kpis(spark, data_dir):
    return K.logistics_kpis(_report(spark, data_dir))


def exception_type_summary(spark, data_dir):
    return K.exception_type_summary(_report(spark, data_dir))


def owning_team_summary(spark, data_dir):
    return K.owning_team_summary(_report(spark, data_dir))


def warehouse_performance_summary(spark, data_dir):
    return K.warehouse_performance_summary(_report(spark, data_dir))


def courier_performance_summary(spark, data_dir):
    return K.courier_performance_summary(_report(spark, data_dir))


def region_summary(spark, data_dir):
    return K.region_summary(_report(spark, data_dir))


def recommended_actions(spark, data_dir):
    return K.recommended_actions(_report(spark, data_dir))


def courier_network_kpis(spark, data_dir):
    return K.courier_network_kpis(K.courier_performance_summary(_report(spark, data_dir)))


def delay_risk_distribution(spark, data_dir):
    return I.delay_risk_distribution(_report(spark, data_dir))


def monitor_facets(spark, data_dir):
    return I.monitor_facets(_report(spark, data_dir))


def top_risks(spark, data_dir, k: int = 5):
    return I.top_risks(_report(spark, data_dir), k)


def top_priority_orders(spark, data_dir, k: int = 10):
    return I.top_priority_orders(_report(spark, data_dir), k)


def region_tier_risk_matrix(spark, data_dir):
    return I.region_tier_risk_matrix(_report(spark, data_dir))


def delay_score_percentiles(spark, data_dir):
    return AP.delay_score_percentiles(_report(spark, data_dir))


def approx_at_risk_customers(spark, data_dir):
    return AP.approx_at_risk_customers(_report(spark, data_dir))


def _rollups(spark, data_dir):
    """All summaries of the report from one materialised grouping-sets pass."""
    return materialize(RU.report_rollups(_report(spark, data_dir)))


def management_insight(spark, data_dir):
    roll = _rollups(spark, data_dir)
    return I.management_insight(RU.kpis(roll), RU.exception_type_summary(roll), RU.region_summary(roll))


def warehouse_insights(spark, data_dir):
    return I.warehouse_insights(materialize(K.warehouse_performance_summary(_report(spark, data_dir))))


def courier_insights(spark, data_dir):
    summary = materialize(K.courier_performance_summary(_report(spark, data_dir)))
    return I.courier_insights(summary, K.courier_network_kpis(summary))


def executive_brief(spark, data_dir):
    roll = _rollups(spark, data_dir)
    kpis, types, regions = RU.kpis(roll), RU.exception_type_summary(roll), RU.region_summary(roll)
    insight = I.management_insight(kpis, types, regions)
    return I.executive_brief(kpis, insight, RU.owning_team_summary(roll),
                             RU.courier_performance_summary(roll), RU.warehouse_performance_summary(roll),
                             RU.top_risks(roll))


def executive_summary(spark, data_dir):
    """Status, KPIs, summaries, actions and urgent orders of the report as one nested record."""
    return EX.executive_summary_of(_report(spark, data_dir))


def export_executive_summary(spark, data_dir):
    """Write the executive summary as one JSON object and read it back."""
    summary = executive_summary(spark, data_dir)
    path = SK.export_json_records(summary.coalesce(1), _out(spark, data_dir, "export_executive_summary"))
    return SK.read_json(spark, path, summary.schema)


# ------------------------------------------------------------------ stock positions

def _inv_risk(spark, data_dir):
    return INV.inventory_risk_report(_t(spark, data_dir, "inventory"))


def inventory_risk_report(spark, data_dir):
    return _inv_risk(spark, data_dir)


def stockout_risk_distribution(spark, data_dir):
    return INV.stockout_risk_distribution(_inv_risk(spark, data_dir))


def replenishment_mix(spark, data_dir):
    return INV.replenishment_mix(_inv_risk(spark, data_dir))


def inventory_health_kpis(spark, data_dir):
    return INV.inventory_health_kpis(_inv_risk(spark, data_dir))


def top_at_risk_inventory(spark, data_dir, k: int = 10):
    return INV.top_at_risk_inventory(_inv_risk(spark, data_dir), k)


def inventory_hotspot(spark, data_dir):
    return INV.inventory_hotspot(_inv_risk(spark, data_dir))


# ------------------------------------------------------------------ delivery history and audits

def courier_observed_performance(spark, data_dir):
    return H.courier_observed_performance(_t(spark, data_dir, "delivery_history"), _t(spark, data_dir, "couriers"))


def warehouse_observed_performance(spark, data_dir):
    return H.warehouse_observed_performance(_t(spark, data_dir, "delivery_history"),
                                            _t(spark, data_dir, "warehouses"))


def delivery_outcome_summary(spark, data_dir):
    return H.delivery_outcome_summary(_t(spark, data_dir, "delivery_history"))


def order_delivery_reconciliation(spark, data_dir):
    return AU.order_delivery_reconciliation(_t(spark, data_dir, "shop_orders"),
                                            _t(spark, data_dir, "delivery_history"))


def delivery_lateness_trend(spark, data_dir):
    return H.delivery_lateness_trend(_t(spark, data_dir, "delivery_history"), _t(spark, data_dir, "shop_orders"))


def courier_lateness_periods(spark, data_dir):
    return DP.courier_lateness_periods(_t(spark, data_dir, "delivery_history"), _t(spark, data_dir, "shop_orders"))


def open_order_chances(spark, data_dir):
    return DP.open_order_chances(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "delivery_history"))


def duplicate_order_audit(spark, data_dir):
    return AU.duplicate_order_audit(_t(spark, data_dir, "shop_orders"))


def sku_demand_vs_supply(spark, data_dir):
    return AU.sku_demand_vs_supply(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "inventory"))


# ------------------------------------------------------------------ the order feed

def _feed_table(spark, data_dir):
    return _t(spark, data_dir, "incoming_orders")


def validate_orders(spark, data_dir):
    return VA.validate_orders(_feed_table(spark, data_dir))


def _stream_args(spark, data_dir):
    _, wh, inv, cr = _four(spark, data_dir)
    return (spark, TB.feed_source_glob(data_dir, "incoming_orders"), wh, inv, cr,
            _out(spark, data_dir, "order_stream"))


def analyze_order_stream(spark, data_dir):
    layout = OS.run_order_split(*_stream_args(spark, data_dir))
    return spark.read.parquet(layout.sink("analysed"))


def rejected_order_stream(spark, data_dir):
    layout = OS.run_quarantine(spark, TB.feed_source_glob(data_dir, "incoming_orders"),
                               _out(spark, data_dir, "order_stream"))
    return spark.read.parquet(layout.sink("rejected"))


def stream_logistics_kpis(spark, data_dir):
    return OS.run_running_kpis(*_stream_args(spark, data_dir))


def stream_exception_type_counts(spark, data_dir):
    return OS.run_daily_exception_counts(*_stream_args(spark, data_dir))


def stream_region_watch(spark, data_dir):
    return OS.run_region_watch(*_stream_args(spark, data_dir))


def stream_region_alerts(spark, data_dir):
    return RA.run_region_alerts(*_stream_args(spark, data_dir))


def stream_deduplicated_analysis(spark, data_dir):
    layout = OS.run_deduplicated(*_stream_args(spark, data_dir))
    return OS.read_deduplicated(spark, layout)


def late_delivery_model(spark, data_dir):
    from latelens.operators import late_model as LM
    orders, wh, inv, cr = _four(spark, data_dir)
    history = _t(spark, data_dir, "delivery_history")
    return LM.late_delivery_model(history, orders, wh, cr, RP.exception_report(orders, wh, inv, cr))


def late_delivery_model_quality(spark, data_dir):
    from latelens.operators import late_model as LM
    return LM.model_quality(_t(spark, data_dir, "delivery_history"), _t(spark, data_dir, "shop_orders"),
                            _t(spark, data_dir, "warehouses"), _t(spark, data_dir, "couriers"))


def courier_risk_calibration(spark, data_dir):
    return H.courier_risk_calibration(_report(spark, data_dir), _t(spark, data_dir, "delivery_history"))


# ------------------------------------------------------------------ planning

def replenishment_plan(spark, data_dir):
    return PL.replenishment_plan(_report(spark, data_dir), _t(spark, data_dir, "inventory"))


def courier_rerouting_simulation(spark, data_dir):
    return PL.courier_rerouting_simulation(*_four(spark, data_dir))


def stock_drawdown(spark, data_dir):
    posted = VA.parsed_orders(VA.with_validation(spread(_feed_table(spark, data_dir))))
    return PL.stock_drawdown(posted, _t(spark, data_dir, "inventory"), _t(spark, data_dir, "warehouses"))


def stock_transfer_plan(spark, data_dir):
    return PL.stock_transfer_plan(_report(spark, data_dir), _t(spark, data_dir, "inventory"),
                                  _t(spark, data_dir, "warehouses"))


def fulfilment_plan(spark, data_dir):
    return FU.fulfilment_plan(_orders(spark, data_dir), _t(spark, data_dir, "inventory"), _t(spark, data_dir, "warehouses"))


def stockout_forecast(spark, data_dir):
    return FC.stockout_forecast(_orders(spark, data_dir), _t(spark, data_dir, "inventory"))


def order_spelling_repair(spark, data_dir):
    return SP.order_spelling_repair(*_four(spark, data_dir))
