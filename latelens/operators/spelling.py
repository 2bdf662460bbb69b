"""Finding misspelt customer regions and tiers, and what repairing them does to delay risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens import rules as R
from latelens.functions.joins import join_lookup
from latelens.plans.report import route_orders, score_delay
from latelens.session import materialize

TIERS = ("Bronze", "Silver", "Gold", "Platinum")
FIELDS = ("customer_region", "customer_tier")


def _plain(value: str) -> Column:
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def known_values(warehouses: DataFrame, couriers: DataFrame) -> DataFrame:
    """Columns `field` and `known`: regions that a site or courier serves, and customer tiers."""
    regions = warehouses.select("region").union(couriers.select("region")).where(
        F.col("region").isNotNull() & (F.col("region") != R.NATIONAL)).distinct()
    tiers = warehouses.sparkSession.createDataFrame([("customer_tier", t) for t in TIERS], "field string, known string")
    return regions.select(F.lit("customer_region").alias("field"), F.col("region").alias("known")).union(tiers)


def _one_edit_apart(a: str, b: str) -> Column:
    """Whether one character was added, dropped or replaced, or two neighbours swapped."""
    swapped = (f"exists(sequence(1, greatest(length({a}) - 1, 1)), i -> concat(substring({a}, 1, i - 1), "
               f"substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)) = {b})")
    return F.expr(f"levenshtein({a}, {b}) = 1 OR (length({a}) = length({b}) AND {swapped})")


def spelling_repairs(values: DataFrame, known: DataFrame) -> DataFrame:
    """`repaired_value` for every row of `values` (`field`, `recorded_value`), or null.

    A value is repaired to the known one that differs in case and outer white space only (the
    smallest, if several do), else to the only one that is one edit away.

    Values one edit apart agree once a character is left out of one of them or of both.  So each is
    looked up by all its forms with one character less, and no value is compared with all others.
    """
    known = materialize(known.withColumn("known_plain", _plain("known")))
    longest = known.agg(F.coalesce(F.max(F.length("known_plain")), F.lit(0))).first()[0]
    values = materialize(values.withColumn("plain", _plain("recorded_value")))
    same = values.join(known, (values["field"] == known["field"]) & (F.col("plain") == F.col("known_plain"))).groupBy(
        values["field"], "recorded_value").agg(F.min("known").alias("same"))

    def forms(table: DataFrame, plain: str) -> DataFrame:
        shorter = F.expr(f"transform(sequence(1, greatest(length({plain}), 1)), "
                         f"i -> concat(substring({plain}, 1, i - 1), substring({plain}, i + 1)))")
        return table.withColumn("form", F.explode(F.array_distinct(F.array_append(shorter, F.col(plain)))))

    near = (forms(values.where(F.length("plain") <= longest + 1), "plain").join(forms(known, "known_plain"), ["field", "form"])
            .where(_one_edit_apart("plain", "known_plain"))
            .groupBy("field", "recorded_value").agg(F.min("known").alias("near"), F.max("known").alias("other")))
    keys = ["field", "recorded_value"]
    return values.join(same, keys, "left").join(near, keys, "left").select(
        *keys, F.coalesce("same", F.when(F.col("near") == F.col("other"), F.col("near"))).alias("repaired_value"))


def _risk_by_spelling(orders: DataFrame, *tables: DataFrame) -> DataFrame:
    """Rows and rows at risk for each pair of recorded region and tier."""
    scored = score_delay(route_orders(orders, *tables))
    at_risk = F.col("_dl.category").isin(R.HIGH, R.CRITICAL)
    return scored.groupBy(*(f"_recorded_{f}" for f in FIELDS)).agg(F.count("*").alias("n"), F.count_if(at_risk).alias("risky"))


def order_spelling_repair(orders: DataFrame, warehouses: DataFrame, inventory: DataFrame,
                          couriers: DataFrame) -> DataFrame:
    """Recorded regions and tiers that no rule knows, their repair, and their orders at risk before and after it.

    For the count after, both fields are repaired in all orders at once.
    """
    known = known_values(warehouses, couriers)
    recorded = orders.select(F.inline(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("recorded_value"))
                                                for f in FIELDS)))).where("recorded_value is not null").distinct()
    unknown = recorded.join(known.withColumnRenamed("known", "recorded_value"), ["field", "recorded_value"], "left_anti")
    repairs = materialize(spelling_repairs(unknown, known))

    kept = orders.withColumns({f"_recorded_{f}": F.col(f) for f in FIELDS})
    repaired = kept
    for f in FIELDS:
        lookup = repairs.where(F.col("field") == f).where("repaired_value is not null").select(
            F.col("recorded_value").alias(f), F.col("repaired_value").alias("_repaired"))
        repaired = join_lookup(repaired, lookup, [f]).withColumn(f, F.coalesce("_repaired", f)).drop("_repaired")
    tables = warehouses, inventory, couriers
    both = _risk_by_spelling(kept, *tables).withColumnRenamed("risky", "before").withColumn("after", F.lit(0)).unionByName(
        _risk_by_spelling(repaired, *tables).withColumnRenamed("risky", "after").withColumn("before", F.lit(0))
        .withColumn("n", F.lit(0)))
    counts = both.select("n", "before", "after", F.inline(F.array(*(
        F.struct(F.lit(f).alias("field"), F.col(f"_recorded_{f}").alias("recorded_value")) for f in FIELDS)))).groupBy(
        "field", "recorded_value").agg(F.sum("n").alias("order_rows"), F.sum("before").alias("at_risk_before"),
                                       F.sum("after").alias("at_risk_after"))
    return repairs.join(counts, ["field", "recorded_value"]).select(
        "field", "recorded_value", "repaired_value", "order_rows", "at_risk_before", "at_risk_after")
