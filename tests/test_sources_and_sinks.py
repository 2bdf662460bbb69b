"""Loading tables by name, exports that read back equal, and versioned replacement."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from latelens.operators import insights, kpis
from latelens.plans import export
from latelens.plans.export import OUTPUTS, finished_export, full_export, load_or_build_outputs
from latelens.plans.report import exception_report
from latelens.schemas import TABLE_SCHEMAS
from latelens.session import materialize
from latelens.sources import sinks as SK
from latelens.sources import tables as TB
from latelens.sources.versioned import latest_version, new_version_path
from tests.fixtures import frames


def _multiset(df):
    return sorted(map(lambda r: tuple("" if v is None else str(v) for v in r), df.collect()))


def test_load_table_by_name(spark, small_dir):
    df = TB.load_table(spark, small_dir, "inventory")
    assert df.schema == TABLE_SCHEMAS["inventory"]
    with pytest.raises(ValueError):
        TB.load_table(spark, small_dir, "no_such_table")
    with pytest.raises(Exception):
        TB.load_table(spark, small_dir + "/missing", "inventory").count()


def test_columns_are_matched_by_name(spark, tmp_path):
    rows = [("WH-1", "A", None, 5, 1, 2)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["inventory"])
    shuffled = df.select("reorder_point", "product_sku", "warehouse_id", "available_quantity",
                         "product_name", "safety_stock_level", F.lit("x").alias("extra"))
    shuffled.write.parquet(str(tmp_path / "inventory.parquet"))
    back = TB.load_table(spark, str(tmp_path), "inventory")
    assert back.collect() == df.collect()


def test_dataset_counts(spark, small_dir):
    counts = {r.dataset_name: r.row_count for r in
              TB.dataset_row_counts(TB.load_datasets(spark, small_dir)).collect()}
    assert set(counts) == {"shop_orders", "warehouses", "inventory", "couriers", "delivery_history"}
    assert counts["warehouses"] == spark.read.parquet(small_dir + "/warehouses.parquet").count()


def test_json_records_keep_nulls_and_read_back(spark, tmp_path):
    # made-up order with awkward text for the test
    rows = [("O-1", "C", None, "North", "A", 'Ōkami "Pro", 2\nline', 1, None, "Gold", None, None)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["shop_orders"])
    path = SK.export_json_records(df, str(tmp_path / "json"))
    text = spark.read.text(path).collect()[0][0]
    assert '"customer_location":null' in text
    assert _multiset(SK.read_json(spark, path, df.schema)) == _multiset(df)


def test_csv_round_trip_and_replacement(spark, tmp_path):
    orders, w, i, c = frames(spark)
    rep = exception_report(orders, w, i, c)
    target = str(tmp_path / "csv")
    first = SK.export_csv(rep, target)
    second = SK.export_csv(rep.limit(3), target)
    assert latest_version(spark, target) == second != first
    back = SK.read_csv(spark, first, rep.schema)
    assert _multiset(back) == _multiset(rep)
    header = spark.read.text(first).collect()[0][0]
    assert header.split(",")[:2] == ["order_id", "customer_id"]


def test_full_export_and_reuse(spark, tmp_path):
    orders, w, i, c = frames(spark)
    out = str(tmp_path / "exports")
    res = {r.output_name: r for r in full_export(spark, orders, w, i, c, out).collect()}
    assert set(res) == set(OUTPUTS)
    assert res["order_risk_report"].row_count == 15 and res["logistics_kpis"].row_count == 1
    listed = {r.dataset_name: r.row_count for r in load_or_build_outputs(spark, orders, w, i, c, out).collect()}
    assert listed["order_risk_report"] == 15 and listed["inventory_risk"] == 8
    assert {n: res[n].row_count for n in OUTPUTS} == {n: listed[n] for n in OUTPUTS}
    # reused, not rebuilt: the current version is unchanged
    assert finished_export(spark, out) + "/order_risk_report" == res["order_risk_report"].path


def test_reuse_never_routes_orders(spark, tmp_path, monkeypatch):
    tables = frames(spark)
    export.full_export(spark, *tables, str(tmp_path))
    monkeypatch.setattr(export, "exception_report", None)
    assert export.load_or_build_outputs(spark, *tables, str(tmp_path)).count() == 9


@pytest.mark.parametrize("left", [0, 3])
def test_a_stopped_export_is_run_again(spark, tmp_path, left):
    tables = frames(spark)
    export.full_export(spark, *tables, str(tmp_path))
    stopped = new_version_path(str(tmp_path))
    for name in OUTPUTS[:left]:
        spark.range(1).write.csv(f"{stopped}/{name}")
    spark.range(1).write.csv(f"{stopped}/{OUTPUTS[left]}/_temporary/0")
    assert finished_export(spark, str(tmp_path)) is None
    export.load_or_build_outputs(spark, *tables, str(tmp_path))
    assert finished_export(spark, str(tmp_path)) > stopped


def test_exports_of_dirty_tables_equal_their_queries(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no folder with dirty tables")
    tables = [TB.load_table(spark, folder, n) for n in ("shop_orders", "warehouses", "inventory", "couriers")]
    report = materialize(exception_report(*tables))
    paths = {r.output_name: r.path for r in export.full_export(spark, *tables, str(tmp_path)).collect()}
    wanted = {"order_risk_report": report, "logistics_kpis": kpis.logistics_kpis(report)}
    wanted |= {n: getattr(kpis, n)(report) for n in OUTPUTS[2:7]}
    for name, df in wanted.items():
        assert sorted(SK.read_csv(spark, paths[name], df.schema).collect(), key=repr) == sorted(df.collect(), key=repr), name


def test_executive_summary_equals_the_queries_it_comes_from(spark, tmp_path):
    report = materialize(exception_report(*frames(spark)))
    summary = export.executive_summary_of(report)
    path = SK.export_json_records(summary, str(tmp_path))
    row = SK.read_json(spark, path, summary.schema).first()
    assert row.executive_kpis == kpis.logistics_kpis(report).first()
    for name in OUTPUTS[2:7]:
        assert sorted(row[name], key=repr) == sorted(getattr(kpis, name)(report).collect(), key=repr)
    assert row.top_priority_orders == insights.top_priority_orders(report).collect()


def test_csv_table_equals_the_stored_one(spark, tmp_path):
    # made-up orders with awkward text for the test
    rows = [("O-1", " C ", "", "Nörth", "A\\b", 'a "Pro", 2\r\nline', 1, 2.5, None, datetime.date(2026, 1, 2), None)] * 2
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["shop_orders"])
    mixed = df.select(F.lit(1).alias("more"), *reversed(df.columns))
    SK.write_output(mixed, str(tmp_path / "shop_orders.csv"), "csv")
    assert TB.load_csv_table(spark, str(tmp_path), "shop_orders").collect() == df.collect()
    for name, change in (("wrong", df.withColumn("quantity", F.lit("two"))), ("short", df.drop("quantity"))):
        SK.write_output(change, str(tmp_path / name / "shop_orders.csv"), "csv")
        with pytest.raises(Exception, match="quantity"):
            TB.load_csv_table(spark, str(tmp_path / name), "shop_orders").collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        TB.load_csv_table(spark, str(tmp_path), "inventory")


def test_csv_outputs_take_a_fraction_of_their_text(spark, tmp_path):
    text = "Chosen for its region, its stock and its room"
    path = SK.write_output(spark.range(20_000).select(F.lit(text).alias("reason"), "id").coalesce(1), str(tmp_path / "t"), "csv")
    files = [f for f in os.scandir(path) if f.name.startswith("part-")]
    assert sum(f.stat().st_size for f in files) < 20_000 * len(text) / 5
    back = SK.read_csv(spark, path, spark.range(0).select(F.lit(text).alias("reason"), "id").schema)
    assert back.where(F.col("reason") == text).agg(F.countDistinct("id")).first()[0] == 20_000
