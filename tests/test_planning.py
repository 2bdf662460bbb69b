"""Reorder plan, stock drawdown, loss of a courier and the model's held-out quality."""

import datetime as dt
import os
import random

from latelens import jobs
from latelens.operators.late_model import model_quality
from latelens.operators.warehouses import recommend_warehouse
from latelens.plans.report import exception_report
from latelens.sources.tables import load_datasets

START = dt.datetime(2026, 7, 1)
FEED = "event_id long, received_at timestamp, order_id string, product_sku string, quantity long, customer_region string"


def test_stock_is_never_overdrawn(spark, small_dir):
    filled = jobs.stock_drawdown(spark, small_dir).where("can_fulfill")
    assert filled.count() > 0
    assert filled.where("stock_after < 0 or stock_before - stock_after != greatest(quantity, 0)").count() == 0


def test_held_out_quality(spark, data_root):
    t = load_datasets(spark, os.path.join(data_root, "sf0.01"))
    tables = t["delivery_history"], t["shop_orders"], t["warehouses"], t["couriers"]
    r = model_quality(*tables).first()
    assert r.training_deliveries + r.heldout_deliveries == t["delivery_history"].select("delivery_id").distinct().count()
    assert r.auc >= r.baseline_auc - 0.02
    assert sum(b.deliveries for b in r.calibration) == r.heldout_deliveries
    assert all(abs(b.mean_probability - b.observed_late_rate) <= 0.05 for b in r.calibration if b.deliveries >= 1000)
    none = model_quality(*tables, held_out_from=dt.date(2030, 1, 1)).first()
    assert none.heldout_deliveries == 0 and none.auc is None and none.calibration == []
