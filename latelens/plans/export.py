"""Export the order risk report and everything built on it, and read it back.

The report is built once and written; the KPIs, summaries and executive
summary are then aggregated from the written report in one grouping-sets pass
(`plans.rollups`), so the expensive routing plan runs exactly once per export.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.operators import insights as I
from latelens.operators import kpis as K
from latelens.operators.inventory import inventory_risk_report
from latelens.plans import rollups as RU
from latelens.plans.report import exception_report
from latelens.schemas import REPORT_SCHEMA
from latelens.session import materialize
from latelens.sources.sinks import read_csv, read_json, write_output
from latelens.sources.versioned import is_complete, new_version_path, versions

REPORT_NAME = "Order Fulfilment Risk Executive Summary"
CSV_OUTPUTS = ["logistics_kpis", "order_risk_report", "exception_type_summary", "owning_team_summary",
               "warehouse_performance_summary", "courier_performance_summary", "region_summary"]
JSON_OUTPUT = "executive_summary_input"
OUTPUTS = CSV_OUTPUTS + [JSON_OUTPUT]


def _sorted_rows(df: DataFrame, order: list[Column], cols: list[str]) -> Column:
    """Scalar array of df's rows (a small summary) in the given order."""
    keyed = df.select(F.struct(F.struct(*order).alias("k"), F.struct(*cols).alias("r")).alias("x"))
    return keyed.select(F.transform(F.array_sort(F.collect_list("x")), lambda x: x["r"])).scalar()


def _rank_keys(df: DataFrame, desc: list[str], asc: list[str]) -> list[Column]:
    keys = []
    for c in desc:
        keys += [F.col(c).isNull().alias(f"{c}_n"), (-F.col(c)).alias(f"{c}_d")]
    for c in asc:
        keys += [F.col(c).isNull().alias(f"{c}_n"), F.col(c).alias(f"{c}_a")]
    return keys


def executive_summary(kpis: DataFrame, parts: dict[str, DataFrame], report: DataFrame,
                      generated_at: _dt.datetime | None = None) -> DataFrame:
    """One nested record: status, KPIs, top risks, actions, summaries and urgent orders."""
    ts = (generated_at or _dt.datetime.now()).strftime("%Y-%m-%d %H:%M:%S")
    arrays = {
        "top_risks": _sorted_rows(parts["top_risks"], _rank_keys(parts["top_risks"], ["affected_orders"], ["risk_type"]),
                                  parts["top_risks"].columns),
        "recommended_actions": _sorted_rows(parts["recommended_actions"], [F.col("position")],
                                            parts["recommended_actions"].columns),
        "exception_type_summary": _sorted_rows(parts["exception_type_summary"],
                                               _rank_keys(parts["exception_type_summary"], ["order_count"], ["exception_type"]),
                                               parts["exception_type_summary"].columns),
        "owning_team_summary": _sorted_rows(parts["owning_team_summary"],
                                            _rank_keys(parts["owning_team_summary"], ["order_count"], ["owning_team"]),
                                            parts["owning_team_summary"].columns),
        "warehouse_performance_summary": _sorted_rows(
            parts["warehouse_performance_summary"],
            _rank_keys(parts["warehouse_performance_summary"], ["high_risk_orders"],
                       ["recommended_warehouse_id", "recommended_warehouse_name", "recommended_warehouse_region"]),
            parts["warehouse_performance_summary"].columns),
        "courier_performance_summary": _sorted_rows(
            parts["courier_performance_summary"],
            _rank_keys(parts["courier_performance_summary"], ["high_risk_orders"],
                       ["recommended_courier_id", "recommended_courier_name", "recommended_courier_region"]),
            parts["courier_performance_summary"].columns),
        "region_summary": _sorted_rows(parts["region_summary"],
                                       _rank_keys(parts["region_summary"], ["active_exceptions"], ["customer_region"]),
                                       parts["region_summary"].columns),
    }
    top = I.top_priority_orders(report)
    arrays["top_priority_orders"] = _sorted_rows(
        top, [F.col("exception_priority"), (-F.col("delay_risk_score")).alias("s"), F.col("order_id"),
              (-F.col("order_value")).alias("v")], top.columns)
    return kpis.select(
        F.lit(ts).alias("report_generated_at"), F.lit(REPORT_NAME).alias("report_name"),
        F.col("overall_status"), F.struct(*kpis.columns).alias("executive_kpis"),
        *[a.alias(n) for n, a in arrays.items()])


def summary_parts(report: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """KPIs and the summaries of a report from one materialised grouping-sets pass."""
    roll = materialize(RU.report_rollups(report))
    parts = {
        "exception_type_summary": RU.exception_type_summary(roll),
        "owning_team_summary": RU.owning_team_summary(roll),
        "warehouse_performance_summary": RU.warehouse_performance_summary(roll),
        "courier_performance_summary": RU.courier_performance_summary(roll),
        "region_summary": RU.region_summary(roll),
        "top_risks": RU.top_risks(roll),
        "recommended_actions": K.recommended_actions(report),
    }
    return RU.kpis(roll), parts


def full_export(spark: SparkSession, orders: DataFrame, warehouses: DataFrame, inventory: DataFrame,
                couriers: DataFrame, out_dir: str,
                generated_at: _dt.datetime | None = None) -> DataFrame:
    """Build the report once and write the eight outputs into a new version under out_dir.

    All outputs of a run share one folder, so those of different runs never mix.
    Returns one row per output: name, format, written version path and rows written.
    """
    out = new_version_path(out_dir)
    report = exception_report(orders, warehouses, inventory, couriers)
    paths = {"order_risk_report": write_output(report, f"{out}/order_risk_report", "csv")}
    # Everything else reads the written report: the routing plan never runs again.
    back = read_csv(spark, paths["order_risk_report"], REPORT_SCHEMA)
    kpis, parts = summary_parts(back)
    outputs = {"logistics_kpis": kpis, **{n: parts[n] for n in CSV_OUTPUTS[2:]}}
    for name, df in outputs.items():
        paths[name] = write_output(df, f"{out}/{name}", "csv")
    doc = executive_summary(kpis, parts, back, generated_at)
    paths[JSON_OUTPUT] = write_output(doc.coalesce(1), f"{out}/{JSON_OUTPUT}", "json")
    # Row counts: the report's is the KPI total, the summaries are small materialised slices.
    counts = {"order_risk_report": kpis.select("total_orders").collect()[0][0],
              "logistics_kpis": 1, JSON_OUTPUT: 1}
    counts.update({n: outputs[n].count() for n in CSV_OUTPUTS[2:]})
    rows = [(n, "json" if n == JSON_OUTPUT else "csv", paths[n], int(counts[n])) for n in OUTPUTS]
    return spark.createDataFrame(rows, "output_name string, format string, path string, row_count bigint")


def executive_summary_of(report: DataFrame) -> DataFrame:
    """The executive summary of an order risk report, which is computed once."""
    report = materialize(report)
    return executive_summary(*summary_parts(report), report)


def output_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schema of each output: that of the summaries of a report without rows.  Nothing runs."""
    report = spark.createDataFrame([], REPORT_SCHEMA)
    kpis, parts = K.logistics_kpis(report), {
        "exception_type_summary": K.exception_type_summary(report),
        "owning_team_summary": K.owning_team_summary(report),
        "warehouse_performance_summary": K.warehouse_performance_summary(report),
        "courier_performance_summary": K.courier_performance_summary(report),
        "region_summary": K.region_summary(report),
        "top_risks": I.top_risks(report),
        "recommended_actions": K.recommended_actions(report),
    }
    schemas = {"order_risk_report": REPORT_SCHEMA, "logistics_kpis": kpis.schema}
    schemas.update({n: parts[n].schema for n in CSV_OUTPUTS[2:]})
    schemas[JSON_OUTPUT] = executive_summary(kpis, parts, report).schema
    return schemas


def finished_export(spark: SparkSession, out_dir: str) -> str | None:
    """The newest export under out_dir, or None if there is none or it was stopped before its end."""
    newest = (versions(spark, out_dir) or [None])[-1]
    return newest if newest and all(is_complete(spark, f"{newest}/{n}") for n in OUTPUTS) else None


def load_or_build_outputs(spark: SparkSession, orders: DataFrame, warehouses: DataFrame,
                          inventory: DataFrame, couriers: DataFrame, out_dir: str) -> DataFrame:
    """Reuse complete exported outputs, else export again; list each with its row count.

    The newest export is reused only if all its outputs carry Spark's success
    marker, so a run stopped at any point triggers a new export.
    The ninth row is the inventory risk report over the current stock table.
    """
    if finished_export(spark, out_dir) is None:
        full_export(spark, orders, warehouses, inventory, couriers, out_dir)
    out = finished_export(spark, out_dir)
    schemas = output_schemas(spark)
    parts = []
    for n in OUTPUTS:
        path = f"{out}/{n}"
        df = (read_json(spark, path, schemas[n]) if n == JSON_OUTPUT else read_csv(spark, path, schemas[n]))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("dataset_name"), "row_count"))
    parts.append(inventory_risk_report(inventory).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("inventory_risk").alias("dataset_name"), "row_count"))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res
