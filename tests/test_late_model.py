"""The learned late-delivery model: held-out accuracy and a sane scoring output."""

import os

from pyspark.sql import functions as F

from latelens.operators import late_model as LM
from latelens.plans.report import exception_report
from latelens.sources.tables import load_datasets


def test_held_out_auc_beats_chance(spark, data_root):
    t = load_datasets(spark, os.path.join(data_root, "sf0.01"))
    auc = LM.held_out_auc(t["delivery_history"], t["shop_orders"], t["warehouses"], t["couriers"])
    assert auc > 0.6


def test_scores_every_order_row(spark, small_dir):
    t = load_datasets(spark, small_dir)
    o, w, i, c = t["shop_orders"], t["warehouses"], t["inventory"], t["couriers"]
    out = LM.late_delivery_model(t["delivery_history"], o, w, c, exception_report(o, w, i, c))
    assert out.count() == o.count()
    bad = out.where(~F.col("late_probability").between(0.0, 1.0)).count()
    assert bad == 0
