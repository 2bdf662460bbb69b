"""Courier candidates, their scores and the chosen courier per order.

Candidates are the couriers of the customer's region plus the national ones;
when that set is empty every courier is a candidate.  The regional lists are a
broadcast-sized grouping of the couriers table (one row per served region),
while the national and all-couriers lists are uncorrelated scalar subqueries,
computed once per query.  Orders never shuffle for this step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens import rules as R
from latelens.functions.joins import join_lookup
from latelens.functions.risk import courier_factors
from latelens.functions.scoring import clamp100, col, level_from_score, promised_window, reasons, total
from latelens.schemas import ORDER_FIELDS

COURIER_FIELDS = ["courier_id", "courier_name", "region", "average_delivery_days", "on_time_rate",
                  "delay_rate", "cost_per_km"]
NO_COURIERS = "latelens: no courier is left that an order could be given to"


def with_courier_candidates(orders: DataFrame, couriers: DataFrame, without: str | None = None) -> DataFrame:
    """Add `_couriers`, the candidate courier array of each order row.

    The column named by `without` may hold a courier that each row has to do without.  Fails at run
    time with a clear message when no courier is left.
    """
    struct = F.struct(*COURIER_FIELDS)
    regional = (couriers.where(F.col("region") != R.NATIONAL)
                .groupBy(F.col("region").alias("_courier_region"))
                .agg(F.collect_list(struct).alias("_regional")))
    # National couriers and every courier, as one scalar subquery computed once.
    fallback = couriers.select(F.struct(
        F.collect_list(F.when(F.col("region") == R.NATIONAL, struct)).alias("national"),
        F.collect_list(struct).alias("everyone"))).scalar()
    j = orders.join(regional, orders["customer_region"] == regional["_courier_region"], "left")
    j = j.withColumn("_fallback", fallback)
    def present(some: str) -> Column:
        return F.filter(some, lambda c: ~c["courier_id"].eqNullSafe(F.col(without))) if without else F.col(some)

    national, everyone = present("_fallback.national"), present("_fallback.everyone")
    j = j.withColumn("_base", F.when(F.col("_regional").isNull(), national)
                     .otherwise(F.concat(present("_regional"), national)))
    cands = (F.when(F.size("_base") > 0, F.col("_base")).when(F.size(everyone) > 0, everyone)
             .otherwise(F.raise_error(F.lit(NO_COURIERS))))
    return j.withColumn("_couriers", cands).drop("_courier_region", "_regional", "_fallback", "_base")


def courier_score_factors(c: str, customer_region: str = "customer_region", window: str = "_w"):
    """Courier factors for a courier whose fields are reached through the SQL prefix c."""
    return courier_factors(f"{c}region", customer_region, f"{c}on_time_rate", f"{c}delay_rate",
                           f"{c}average_delivery_days", f"{c}cost_per_km", window)


def best_courier(customer_region: str = "customer_region", window: str = "_w") -> Column:
    """Highest clamped score among `_couriers` wins; ties go to the smaller courier id."""
    score = clamp100(total(courier_score_factors("c.", customer_region, window)))
    return col(f"array_min(transform(_couriers, c -> named_struct('k0', -{score}, 'k1', c.courier_id, "
               f"'c', c))).c")


def with_courier_result(df: DataFrame, courier: str, out: str = "_cr") -> DataFrame:
    """Add `out`, the chosen courier's fields, clamped score, level and reason."""
    fs = courier_score_factors(f"{courier}.")
    df = df.withColumns({"_c_score": col(clamp100(total(fs))), "_c_reason": col(reasons(fs))})
    fields = ", ".join(f"'{f}', {courier}.{f}" for f in COURIER_FIELDS)
    return df.withColumn(out, col(
        f"named_struct({fields}, 'score', _c_score, 'level', {level_from_score('_c_score')}, "
        f"'reason', _c_reason)")).drop("_c_score", "_c_reason")


def _window_col() -> Column:
    return col(promised_window())


def courier_candidates(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """One row per (order row, candidate courier)."""
    j = with_courier_candidates(orders.select("order_id", "customer_region"), couriers)
    return j.select("order_id", "customer_region", F.explode("_couriers").alias("c")).select(
        "order_id", "customer_region", F.col("c.courier_id").alias("courier_id"),
        F.col("c.region").alias("courier_region"))


def score_courier_candidates(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Score every order-courier candidate pair on the six courier factors."""
    o = orders.select("order_id", "customer_region", _window_col().alias("w"))
    j = with_courier_candidates(o, couriers).select(
        "order_id", "customer_region", "w", F.explode("_couriers").alias("c"))
    fs = courier_score_factors("c.", "customer_region", "w")
    j = j.withColumn("courier_score", col(clamp100(total(fs))))
    return j.select("order_id", F.col("c.courier_id").alias("courier_id"),
                    F.col("c.region").alias("courier_region"),
                    F.col("w").alias("promised_delivery_window_days"), "courier_score",
                    col(level_from_score("courier_score")).alias("courier_risk_level"),
                    col(reasons(fs)).alias("courier_selection_reason"))


def routed_couriers(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Orders with their window `_w` and chosen courier result struct `_cr`."""
    return with_courier_winners(orders.withColumn("_w", _window_col()), couriers)


RECOMMEND_COURIER_COLUMNS = [
    ("recommended_courier_id", "courier_id"), ("recommended_courier_name", "courier_name"),
    ("recommended_courier_region", "region"), ("courier_score", "score"),
    ("courier_risk_level", "level"), ("average_delivery_days", "average_delivery_days"),
    ("on_time_rate", "on_time_rate"), ("delay_rate", "delay_rate"), ("cost_per_km", "cost_per_km"),
]


def _courier_columns() -> list[Column]:
    cols = [F.col("_cr")[src].alias(dst) for dst, src in RECOMMEND_COURIER_COLUMNS]
    return cols + [F.col("_w").alias("promised_delivery_window_days"),
                   F.col("_cr")["reason"].alias("courier_selection_reason")]


def recommend_courier(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """The winning courier per order row, independent of the chosen site."""
    return routed_couriers(orders, couriers).select("order_id", *_courier_columns())


def courier_recommendation_report(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """The eleven order columns plus recommend_courier's eleven."""
    return routed_couriers(orders, couriers).select(*[n for n, _ in ORDER_FIELDS], *_courier_columns())


COURIER_KEY = ["customer_region", "_w"]


def with_courier_winners(orders: DataFrame, couriers: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Orders (with `_w`) plus `_cr`, the chosen courier's result, decided once per (region, window)."""
    if keys is None:
        keys = orders.select(*COURIER_KEY).distinct()
    win = with_courier_candidates(keys, couriers).select(*COURIER_KEY, best_courier().alias("_best_c"))
    win = with_courier_result(win, "_best_c").select(*COURIER_KEY, "_cr")
    return join_lookup(orders, win, COURIER_KEY)
