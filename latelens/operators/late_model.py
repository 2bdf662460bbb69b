"""Learn late-delivery risk from past deliveries instead of fixed rules.

Training rows are past deliveries (one per delivery id), labelled late when
the actual days exceeded the promised days.  Features describe the courier
(declared delay and on-time rates, average days), the shipping site
(utilisation, load, whether it serves the customer's region) and the promise
(days promised, slack over the courier's average), plus order size and tier
where the order is known.  A logistic regression from Spark MLlib is fitted
with distributed gradient steps; scoring joins each order's planned route
(the site and courier the rules chose) to the same features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens.operators.history import distinct_deliveries
from latelens.session import materialize

FEATURES = ["courier_delay_rate", "courier_on_time_rate", "courier_days", "promised_days", "slack_days",
            "one_day", "site_util", "site_util_missing", "util_85", "util_90", "load_ratio",
            "site_regional", "site_national", "log_quantity", "log_value", "premium"]


def _features(df: DataFrame) -> DataFrame:
    """Feature columns from courier, site and order attributes already on the rows."""
    util = F.col("utilization_rate")
    ratio = F.try_divide(F.col("current_daily_load"), F.col("max_daily_capacity"))
    return df.select(
        "*",
        F.coalesce(F.col("delay_rate"), F.lit(0.0)).alias("courier_delay_rate"),
        F.coalesce(F.col("on_time_rate"), F.lit(0.0)).alias("courier_on_time_rate"),
        F.coalesce(F.col("average_delivery_days"), F.lit(0.0)).alias("courier_days"),
        F.col("promised").cast("double").alias("promised_days"),
        (F.col("promised") - F.coalesce(F.col("average_delivery_days"), F.lit(0.0))).alias("slack_days"),
        (F.col("promised") <= 1).cast("double").alias("one_day"),
        F.coalesce(util, F.lit(0.0)).alias("site_util"),
        util.isNull().cast("double").alias("site_util_missing"),
        F.coalesce(util >= 85, F.lit(False)).cast("double").alias("util_85"),
        F.coalesce(util > 90, F.lit(False)).cast("double").alias("util_90"),
        F.log1p(F.coalesce(ratio, F.lit(1.0))).alias("load_ratio"),
        F.coalesce(F.col("site_region") == F.col("customer_region"), F.lit(False)).cast("double").alias("site_regional"),
        F.coalesce(F.col("site_region") == "National", F.lit(False)).cast("double").alias("site_national"),
        F.log1p(F.coalesce(F.col("quantity"), F.lit(1)).cast("double")).alias("log_quantity"),
        F.log1p(F.greatest(F.coalesce(F.col("order_value"), F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.coalesce(F.col("customer_tier").isin("Platinum", "Gold"), F.lit(False)).cast("double").alias("premium"),
    )


def _sites(warehouses: DataFrame) -> DataFrame:
    return warehouses.select("warehouse_id", F.col("region").alias("site_region"), "utilization_rate",
                             "current_daily_load", "max_daily_capacity")


def _carriers(couriers: DataFrame) -> DataFrame:
    return couriers.select("courier_id", "delay_rate", "on_time_rate", "average_delivery_days")


def training_set(history: DataFrame, orders: DataFrame, warehouses: DataFrame,
                 couriers: DataFrame) -> DataFrame:
    """Past deliveries with features and the late label (actual days above promised)."""
    per_order = orders.groupBy("order_id").agg(
        F.max("quantity").alias("quantity"), F.max("order_value").alias("order_value"),
        F.max("customer_tier").alias("customer_tier"), F.max("customer_region").alias("customer_region"))
    d = (distinct_deliveries(history)
         .join(per_order, "order_id", "left")
         .join(_sites(warehouses), "warehouse_id", "left")
         .join(_carriers(couriers), "courier_id", "left")
         .withColumn("promised", F.col("promised_delivery_days")))
    return _features(d).withColumn(
        "label", (F.col("actual_delivery_days") > F.col("promised_delivery_days")).cast("double"))


def pipeline(max_iter: int = 50) -> Pipeline:
    """Logistic regression over FEATURES, which it brings to the same scale itself."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001),
    ])


def fit(train: DataFrame) -> PipelineModel:
    return pipeline().fit(train)


def held_out_auc(history: DataFrame, orders: DataFrame, warehouses: DataFrame, couriers: DataFrame,
                 seed: int = 7) -> float:
    """Area under the ROC curve on a held-out fifth of the deliveries."""
    data = training_set(history, orders, warehouses, couriers)
    train, test = data.randomSplit([0.8, 0.2], seed)
    model = fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def _auc(scored: DataFrame, score: str) -> float:
    """Exact area under the ROC curve; ties count half."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=score, numBins=0).evaluate(scored)


def model_quality(history: DataFrame, orders: DataFrame, warehouses: DataFrame, couriers: DataFrame,
                  held_out_from: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """How well the model foretells deliveries of orders placed on or after `held_out_from`.

    Trains on all earlier deliveries and those of unknown orders.  Returns one row: the counts of
    both parts, the area under the ROC curve of the model and of the couriers' declared delay rates
    alone (null unless late and punctual deliveries are held out), and the mean probability beside
    the share that was late, overall and per tenth of probability (`calibration`).
    """
    placed = orders.groupBy("order_id").agg(F.min("order_date").alias("placed"))
    data = materialize(training_set(history, orders, warehouses, couriers).join(placed, "order_id", "left").withColumn(
        "held_out", F.coalesce(F.col("placed") >= F.lit(held_out_from), F.lit(False))))
    train = data.where(~F.col("held_out"))
    scored = materialize(fit(train).transform(data.where("held_out")).select(
        "label", "courier_delay_rate", vector_to_array("probability")[1].alias("probability")))
    late, total = scored.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    both = 0 < late < total
    bands = scored.groupBy(F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("bigint").alias("band")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("observed_late_rate"))
    rate = lambda c: F.try_divide(F.sum(F.col(c) * F.col("deliveries")), F.sum("deliveries"))
    return bands.agg(
        F.lit(train.count()).cast("bigint").alias("training_deliveries"),
        F.lit(total).cast("bigint").alias("heldout_deliveries"),
        F.lit(int(late)).cast("bigint").alias("heldout_late_deliveries"),
        F.lit(_auc(scored, "probability") if both else None).cast("double").alias("auc"),
        F.lit(_auc(scored, "courier_delay_rate") if both else None).cast("double").alias("baseline_auc"),
        rate("mean_probability").alias("mean_probability"), rate("observed_late_rate").alias("observed_late_rate"),
        F.array_sort(F.collect_list(F.struct("band", "deliveries", "mean_probability", "observed_late_rate"))).alias(
            "calibration"))


def score_routes(model: PipelineModel, report: DataFrame, warehouses: DataFrame,
                 couriers: DataFrame) -> DataFrame:
    """Late probability of each order on the site and courier the rules chose."""
    r = report.select("order_id", "customer_region", "customer_tier", "quantity", "order_value",
                      F.col("recommended_warehouse_id").alias("warehouse_id"),
                      F.col("recommended_courier_id").alias("courier_id"),
                      F.col("promised_delivery_window_days").alias("promised"),
                      "delay_risk_score", "delay_risk_category")
    d = r.join(_sites(warehouses), "warehouse_id", "left").join(_carriers(couriers), "courier_id", "left")
    scored = model.transform(_features(d))
    p_late = F.element_at(F.col("_p"), 2)
    return scored.withColumn("_p", vector_to_array("probability")).select(
        "order_id", F.col("warehouse_id").alias("recommended_warehouse_id"),
        F.col("courier_id").alias("recommended_courier_id"),
        F.col("promised").alias("promised_delivery_window_days"), "delay_risk_score", "delay_risk_category",
        p_late.alias("late_probability"), (p_late >= 0.5).alias("predicted_late"))


def late_delivery_model(history: DataFrame, orders: DataFrame, warehouses: DataFrame, couriers: DataFrame,
                        report: DataFrame) -> DataFrame:
    """Fit on all past deliveries and score every order's planned route."""
    model = fit(training_set(history, orders, warehouses, couriers))
    return score_routes(model, report, warehouses, couriers)
