"""How past deliveries went over time: how long orders stay open, and when a courier's lateness changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelens.operators.history import distinct_deliveries
from latelens.session import materialize

WEEK_DAYS = 7


def open_order_chances(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Per customer region and day after ordering, the share of orders still open then and what becomes of them.

    A survival curve (Kaplan-Meier): orders without a delivery count as open up to the last day on
    record, so recent ones don't distort the shares.  One row for each number of `days` after which orders
    of the region arrived:

    * `open_orders`: orders known to be open until that day; `delivered`: those that arrived on it
    * `open_share`: estimated share of all orders still open after it
    * `arrives_within_week`: chance that such an order arrives in the next seven days; null if none is open

    An amended order counts once, from its earliest date, under its smallest region.  Of several deliveries
    the quickest counts, and a negative duration counts as 0.  Regions are compared exactly; null is one too.
    """
    placed = orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"),
                                            F.min("customer_region").alias("customer_region"))
    quickest = history.groupBy("order_id").agg(F.greatest(F.min("actual_delivery_days"), F.lit(0)).alias("took"))
    kinds = materialize(placed.join(quickest, "order_id", "left")
                        .groupBy("customer_region", "order_date", "took").agg(F.count("*").alias("n")))
    last_day = kinds.agg(F.max(F.date_add("order_date", F.coalesce("took", F.lit(0)).cast("int")))).first()[0]

    known = F.coalesce("took", F.datediff(F.lit(last_day).cast("date"), "order_date").cast("bigint"))
    daily = kinds.groupBy("customer_region", known.alias("days")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("took").isNotNull(), F.col("n")).otherwise(0)).alias("delivered"))
    region = Window.partitionBy("customer_region")
    curve = daily.withColumn("open_orders", F.sum("n").over(region.orderBy(F.desc("days")))).withColumn(
        "open_share", F.product(1 - F.col("delivered") / F.col("open_orders")).over(region.orderBy("days")))
    week_later = F.min("open_share").over(region.orderBy("days").rangeBetween(Window.currentRow, WEEK_DAYS))
    return curve.withColumn("arrives_within_week", 1 - F.try_divide(week_later, F.col("open_share"))).where(
        "delivered > 0").select("customer_region", "days", "open_orders", "delivered", "open_share", "arrives_within_week")


def _log_likelihood(late: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log-likelihood of `late` among `total` deliveries at the rate that fits them best."""
    part = lambda k: k * np.log(np.where(k > 0, k / total, 1.0))
    return part(late) + part(total - late)


def steady_periods(late: np.ndarray, total: np.ndarray) -> list[int]:
    """Where periods of one steady late rate begin in a series of late and total deliveries.

    Of all ways to cut the series the likeliest wins, where each further period must make the
    deliveries likelier by more than its two parameters (rate and start) would by chance (BIC).
    """
    lates, totals = (np.concatenate([[0], np.cumsum(c, dtype=float)]) for c in (late, total))
    penalty = 2 * np.log(totals[-1])
    cost, start = np.zeros(len(lates)), np.zeros(len(lates), int)
    for end in range(1, len(lates)):
        cut = cost[:end] + penalty - 2 * _log_likelihood(lates[end] - lates[:end], totals[end] - totals[:end])
        start[end] = np.argmin(cut)
        cost[end] = cut[start[end]]
    found, end = [], len(late)
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def _periods(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("order_week", ignore_index=True)
    starts = steady_periods(weeks["late_deliveries"].to_numpy(), weeks["deliveries"].to_numpy())
    period = np.searchsorted(starts, weeks.index, side="right")
    return weeks.groupby(period).agg(
        courier_id=("courier_id", "first"), first_week=("order_week", "min"), last_week=("order_week", "max"),
        deliveries=("deliveries", "sum"), late_deliveries=("late_deliveries", "sum"))


def courier_lateness_periods(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Periods in which each courier's share of late deliveries was steady, and its change from one to the next.

    A courier with one row never changed; otherwise `first_week` of a later row is the week of a change,
    and `late_rate_change` its size in percentage points.

    Weeks start on Monday and are those in which the orders were placed (first, if amended).  By week of
    arrival, slow deliveries would be missing from the first weeks on record and fill the last ones, which
    looks like a change.  Deliveries of unknown orders have no week and are left out.

    Deliveries are counted per courier and week before a courier's weeks meet in one task.
    """
    placed = orders.groupBy("order_id").agg(F.trunc(F.min("order_date"), "week").alias("order_week"))
    late = F.col("actual_delivery_days") > F.col("promised_delivery_days")
    weeks = distinct_deliveries(history).join(placed, "order_id").groupBy("courier_id", "order_week").agg(
        F.count("*").alias("deliveries"), F.count_if(late).alias("late_deliveries"))
    periods = weeks.groupBy("courier_id").applyInPandas(
        _periods, "courier_id string, first_week date, last_week date, deliveries bigint, late_deliveries bigint")
    rate = F.col("late_deliveries") * F.lit(100.0) / F.col("deliveries")
    before = F.lag("late_rate").over(Window.partitionBy("courier_id").orderBy("first_week"))
    return periods.withColumn("late_rate", rate).withColumn("late_rate_change", F.col("late_rate") - before)
