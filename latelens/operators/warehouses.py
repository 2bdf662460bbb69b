"""Fulfilment-site candidates, their scores and the chosen site per order.

Stock is never used up by orders: every order sees the same stock snapshot, so
orders are independent of each other and a site choice depends only on the
order's region, SKU and quantity.

Physical design.  Stock positions are grouped into one array per SKU (the
array is bounded by the number of sites holding the SKU).  Orders are
left-joined to it on the SKU; Spark broadcasts the arrays when the stock table
is small and otherwise shuffles both sides, with the orders of each SKU dealt
over several slots.  The best candidate is then chosen inside each row
with higher-order functions, so no order-by-candidate pair ever becomes a row
and no order ever meets another order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelens.functions.barrier import emit
from latelens.functions.joins import fits_broadcast, join_lookup
from latelens.functions.risk import stockout_risk, warehouse_factors
from latelens.functions.scoring import clamp100, col, level_from_score, reasons, total
from latelens.session import materialize

SITE_COLUMNS = ["warehouse_name", "city", "region", "max_daily_capacity", "current_daily_load",
                "utilization_rate"]
POSITION_FIELDS = ["warehouse_id", "available_quantity", "safety_stock_level", "reorder_point"]

# Slots that the orders of one SKU are dealt over in a stream, where adaptive
# execution can't split the partition of a best seller.
SKU_SLOTS = 8

NO_SKU_REASON = "No stock position holds this SKU"
NO_STOCK_REASON = "No site holds enough stock of this SKU for the ordered quantity"


def stock_positions(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Inventory rows with their site attributes (null for an unknown site) and stockout risk."""
    sites = warehouses.select("warehouse_id", *SITE_COLUMNS)
    return (inventory.join(sites, "warehouse_id", "left")
            .withColumn("stockout_risk", col(stockout_risk("available_quantity", "safety_stock_level",
                                                           "reorder_point"))))


def available_warehouses(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per (order row, stock position) with the SKU and enough stock."""
    o = orders.select("order_id", "product_sku", "quantity")
    inv = inventory.select("product_sku", *POSITION_FIELDS)
    return (o.join(inv, "product_sku", "inner")
            .where(F.col("available_quantity") >= F.col("quantity"))
            .select("order_id", "product_sku", "quantity", *POSITION_FIELDS))


def warehouse_candidates(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """available_warehouses plus the six attributes of each position's site (kept for unknown sites)."""
    sites = warehouses.select("warehouse_id", *SITE_COLUMNS)
    return available_warehouses(orders, inventory).join(sites, "warehouse_id", "left").select(
        "order_id", "product_sku", "quantity", *POSITION_FIELDS, *SITE_COLUMNS)


def site_factors(p: str, customer_region: str = "customer_region", quantity: str = "quantity"):
    """Site factors for a position whose fields are reached through the SQL prefix p
    (``""`` for plain columns, ``"site."`` for a struct, ``"p."`` for a lambda variable)."""
    risk = stockout_risk(f"{p}available_quantity", f"{p}safety_stock_level", f"{p}reorder_point")
    return warehouse_factors(f"{p}region", customer_region, f"({p}available_quantity - {quantity})",
                             f"{p}safety_stock_level", f"{p}utilization_rate", f"{p}current_daily_load",
                             f"{p}max_daily_capacity", risk)


def score_warehouse_candidates(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Score every order-site candidate pair on the five site factors."""
    cand = (orders.select("order_id", "product_sku", "quantity", "customer_region")
            .join(inventory.select("product_sku", *POSITION_FIELDS), "product_sku", "inner")
            .where(F.col("available_quantity") >= F.col("quantity"))
            .join(warehouses.select("warehouse_id", *SITE_COLUMNS), "warehouse_id", "left"))
    fs = site_factors("")
    score = clamp100(total(fs))
    cand = cand.withColumn("selection_score", col(score))
    return cand.select(
        "order_id", "warehouse_id", F.col("region").alias("warehouse_region"), "available_quantity",
        (F.col("available_quantity") - F.col("quantity")).alias("remaining_stock_after_order"),
        col(stockout_risk("available_quantity", "safety_stock_level", "reorder_point")).alias("stockout_risk"),
        "selection_score", col(level_from_score("selection_score")).alias("selection_risk_level"),
        col(reasons(fs)).alias("selection_reason"))


# ------------------------------------------------------------------ chosen site per order

def positions_by_sku(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One row per SKU holding an array of its stock positions with site attributes."""
    pos = stock_positions(inventory, warehouses)
    fields = POSITION_FIELDS + SITE_COLUMNS + ["stockout_risk"]
    return pos.groupBy(F.col("product_sku").alias("_pos_sku")).agg(
        F.collect_list(F.struct(*fields)).alias("_positions"))


def best_site(customer_region: str = "customer_region", quantity: str = "quantity") -> Column:
    """Winning position among the qualifying ones in `_positions`, or null.

    Highest clamped score wins; ties go to the smaller warehouse id, then more
    stock, then less safety stock, then a lower reorder point.
    """
    score = clamp100(total(site_factors("p.", customer_region, quantity)))
    return col(
        f"array_min(transform(filter(_positions, p -> p.available_quantity >= {quantity}), "
        f"p -> named_struct('k0', -{score}, 'k1', p.warehouse_id, 'k2', -p.available_quantity, "
        f"'k3', p.safety_stock_level, 'k4', p.reorder_point, 'pos', p))).pos")


def with_site_choice(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Attach the per-SKU position arrays; the caller picks the winner with best_site().

    Each array is repeated once per slot and each order looks in the slot its
    own values hash to, so no task receives all orders of a best-selling SKU.
    """
    arrays = positions_by_sku(inventory, warehouses).withColumn(
        "_pos_slot", F.explode(F.sequence(F.lit(0), F.lit(SKU_SLOTS - 1))))
    slot = F.pmod(F.xxhash64("order_id", "customer_id", "quantity"), F.lit(SKU_SLOTS)).cast("int")
    o = orders.withColumn("_slot", slot)
    return (o.join(arrays, (o["product_sku"] == arrays["_pos_sku"]) & (o["_slot"] == arrays["_pos_slot"]), "left")
            .drop("_pos_sku", "_pos_slot", "_slot"))


def with_site_result(df: DataFrame, site: str, sku_known: str, out: str = "_wh") -> DataFrame:
    """Add `out`, the report fields of the chosen site (the no-site form when it is null).

    The score and reason are computed once as plain columns and the struct is
    built from them, so the places that read the score never re-evaluate the
    factor rules.
    """
    fs = site_factors(f"{site}.")
    has = f"{site} IS NOT NULL"
    df = df.withColumns({
        "_s_score": col(f"CASE WHEN {has} THEN {clamp100(total(fs))} ELSE CAST(0 AS BIGINT) END"),
        "_s_reason": col(f"CASE WHEN {has} THEN {reasons(fs)} WHEN {sku_known} THEN '{NO_STOCK_REASON}' "
                         f"ELSE '{NO_SKU_REASON}' END"),
    })
    return df.withColumn(out, col(
        f"named_struct('warehouse_id', {site}.warehouse_id, 'warehouse_name', {site}.warehouse_name, "
        f"'region', {site}.region, 'city', {site}.city, 'utilization_rate', {site}.utilization_rate, "
        f"'available_quantity', {site}.available_quantity, "
        f"'remaining', {site}.available_quantity - quantity, "
        f"'stockout_risk', CASE WHEN {has} THEN {site}.stockout_risk ELSE 'Critical' END, "
        f"'score', _s_score, "
        f"'level', CASE WHEN {has} THEN {level_from_score('_s_score')} ELSE 'Critical' END, "
        f"'reason', _s_reason, 'can_fulfill', {has})"
    )).drop("_s_score", "_s_reason")


def check_inventory(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per order row: can any position fill it, how many, and the lowest-risk one.

    Decided once per distinct (SKU, quantity) and joined back, like the site choice.
    """
    arrays = inventory.select(
        F.col("product_sku").alias("_pos_sku"), *POSITION_FIELDS,
        col(stockout_risk("available_quantity", "safety_stock_level", "reorder_point")).alias("stockout_risk"),
    ).groupBy("_pos_sku").agg(F.collect_list(F.struct(*POSITION_FIELDS, "stockout_risk")).alias("_positions"))
    keys = orders.select("product_sku", "quantity").distinct()
    k = keys.join(arrays, keys["product_sku"] == arrays["_pos_sku"], "left")
    rank = ("CASE p.stockout_risk WHEN 'Low' THEN 4 WHEN 'Medium' THEN 3 WHEN 'High' THEN 2 ELSE 1 END")
    k = k.select("product_sku", "quantity", F.col("_positions").isNull().alias("_unknown"), col(
        "filter(_positions, p -> p.available_quantity >= quantity)").alias("_q"))
    k = k.select("product_sku", "quantity", "_unknown",
                 F.coalesce(F.size("_q"), F.lit(0)).cast("bigint").alias("_n"),
                 col(f"array_min(transform(_q, p -> named_struct('k0', -{rank}, 'k1', p.warehouse_id, "
                     f"'k2', -p.available_quantity, 'pos', p))).pos").alias("_best"))
    o = orders.select("order_id", "product_sku", "quantity")
    j = join_lookup(o, k, ["product_sku", "quantity"])
    n, best = F.col("_n"), F.col("_best")
    return j.select(
        "order_id", "product_sku", F.col("quantity").alias("requested_quantity"),
        (n > 0).alias("inventory_available"), n.alias("available_warehouse_count"),
        best["warehouse_id"].alias("best_inventory_warehouse_id"),
        best["available_quantity"].alias("best_inventory_available_quantity"),
        F.coalesce(best["stockout_risk"], F.lit("Critical")).alias("lowest_stockout_risk"),
        F.when(n > 0, F.lit("Stock available at one or more sites"))
         .when(F.col("_unknown"), F.lit("SKU not found in inventory"))
         .otherwise(F.lit("SKU in inventory but no site holds enough stock")).alias("message"))


def routed_sites(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Orders plus `_wh`, the chosen-site result struct."""
    return with_site_winners(orders, inventory, warehouses)


RECOMMEND_SITE_COLUMNS = [
    ("recommended_warehouse_id", "warehouse_id"), ("recommended_warehouse_name", "warehouse_name"),
    ("recommended_warehouse_region", "region"), ("recommended_warehouse_city", "city"),
    ("selection_score", "score"), ("selection_risk_level", "level"),
    ("warehouse_utilization_rate", "utilization_rate"), ("available_quantity", "available_quantity"),
    ("remaining_stock_after_order", "remaining"), ("stockout_risk", "stockout_risk"),
    ("selection_reason", "reason"), ("can_fulfill", "can_fulfill"),
]


def _site_columns() -> list[Column]:
    return [F.col("_wh")[src].alias(dst) for dst, src in RECOMMEND_SITE_COLUMNS]


def recommend_warehouse(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The best-scoring fulfilment site per order row, or why none can fill it."""
    return routed_sites(orders, inventory, warehouses).select(
        "order_id", "product_sku", "quantity", *_site_columns())


def warehouse_recommendation_report(orders: DataFrame, inventory: DataFrame,
                                    warehouses: DataFrame) -> DataFrame:
    """Nine order columns plus the recommended site: 21 columns."""
    head = ["order_id", "customer_id", "customer_location", "customer_region", "customer_tier",
            "product_sku", "product_name", "quantity", "order_value"]
    return routed_sites(orders, inventory, warehouses).select(*head, *_site_columns())


# ------------------------------------------------------------------ batch: choose once per key

SITE_KEY = ["customer_region", "product_sku", "quantity"]
# What a point of score counts in a rank: more than a SKU can have positions.
_POINT = 1 << 32


def site_winners(keys: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Best position per distinct (customer_region, product_sku, quantity).

    A site choice depends only on these three values, so a batch of orders is
    reduced to its distinct keys first (a partial aggregation collapses even
    the hottest SKU before the shuffle).  Keys are left-joined to the stock
    positions of their SKU and every pair is scored with generated code.

    The positions of a SKU are numbered in the order that settles ties, so a
    pair's whole rank is one number and the best is a plain maximum: it is taken
    while the pairs are made, and they are neither sorted nor shuffled.  The
    winner's fields are looked up by its number.  Qualifying positions rank
    first; a key without any rank has an unknown SKU.
    """
    pos = stock_positions(inventory, warehouses)
    # The hash makes the numbers the same wherever they are worked out.
    ties = Window.partitionBy("product_sku").orderBy("warehouse_id", F.desc("available_quantity"), "safety_stock_level",
                                                     "reorder_point", F.xxhash64(*SITE_COLUMNS))
    fields = POSITION_FIELDS + SITE_COLUMNS + ["stockout_risk"]
    p = pos.select(F.col("product_sku").alias("_sku"), F.row_number().over(ties).alias("_nth"), F.struct(*fields).alias("_p"))
    enough = F.coalesce(F.col("_p.available_quantity") >= F.col("quantity"), F.lit(False)).cast("bigint")
    rank = (enough * 101 + col(clamp100(total(site_factors("_p."))))) * _POINT - F.col("_nth")
    best = (keys.join(p, keys["product_sku"] == p["_sku"], "left")
            .groupBy(*SITE_KEY).agg(F.max(F.when(F.col("_nth").isNotNull(), rank)).alias("_rank")))
    # Only a key that a position can fill has a winner to look up.
    nth = F.when(F.col("_rank") > 100 * _POINT, F.pmod(-F.col("_rank"), F.lit(_POINT)))
    won = p.select(F.col("_sku").alias("_won_sku"), F.col("_nth").alias("_won_nth"), F.col("_p").alias("_best_site"))
    best = best.select(*SITE_KEY, "_rank", nth.alias("_nth"))
    return best.join(won, (best["product_sku"] == won["_won_sku"]) & (best["_nth"] == won["_won_nth"]), "left").select(
        *SITE_KEY, F.col("_rank").isNotNull().alias("_sku_known"), "_best_site")


def _with_choice_in_row(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Orders plus what `site_winners` tells of their choice, made in each row among its SKU's positions.

    Positions are kept as numbers, in the order that settles ties.  They are far fewer than the keys of
    many orders, so they can be broadcast for much longer, and orders need no shuffle until then.
    """
    points = lambda customer: warehouse_factors(
        "region", customer, "(available_quantity - quantity)", "safety_stock_level", "utilization_rate",
        "current_daily_load", "max_daily_capacity", "stockout_risk")
    fixed = lambda customer: col(total([f for i, f in enumerate(points(customer)) if i != 1])).cast("smallint")
    site = F.xxhash64("warehouse_id", *SITE_COLUMNS)
    ties = ["warehouse_id", (-F.col("available_quantity")).alias("most"), "safety_stock_level", "reorder_point",
            F.xxhash64(*SITE_COLUMNS).alias("any")]
    held = F.struct(site.alias("i"), F.col("available_quantity").alias("a"), F.col("safety_stock_level").alias("s"),
                    F.col("reorder_point").alias("r"), F.col("region").alias("g"), fixed("region").alias("home"),
                    fixed("CAST(NULL AS STRING)").alias("away"))
    arrays = stock_positions(inventory, warehouses).groupBy("product_sku").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(*ties, held.alias("p")))), lambda x: x["p"]).alias("_held"))
    stock = warehouse_factors("''", "''", "(p.a - quantity)", "p.s", "0", "0", "0", "''")[1].points
    score = clamp100(f"(CASE WHEN p.g = customer_region THEN p.home ELSE p.away END + {stock})")
    rank = col(f"array_max(transform(_held, (p, nth) -> CASE WHEN p.a >= quantity THEN {score} * {_POINT} - nth END))")
    o = emit(join_lookup(orders, arrays, ["product_sku"]), [], _rank=rank)
    o = emit(o, ["_held", "_rank"], _sku_known=F.col("_held").isNotNull(),
             _won=F.get("_held", F.pmod(-F.col("_rank"), F.lit(_POINT)).cast("int")))
    return o.select(*orders.columns, "_sku_known", F.col("_won.i").alias("_site"), F.col("_won.a").alias("_available_quantity"),
                    F.col("_won.s").alias("_safety_stock_level"), F.col("_won.r").alias("_reorder_point"))


def with_site_winners(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame,
                      keys: DataFrame | None = None) -> DataFrame:
    """Orders plus `_wh`, the chosen-site result, decided once per distinct key.

    If there are too many keys to broadcast, each row chooses for itself and no order is shuffled.
    There can be millions of keys, so what is kept and joined for each is short: the stock numbers of
    the chosen position and a number for its site.  The site's names and attributes come from the
    small table of sites, and score, level and reason are worked out on the order rows, as far as they
    are read.  `keys` may be given when the caller already holds a distinct key table (for example one
    shared with the courier choice).
    """
    keys = materialize(orders.select(*SITE_KEY).distinct() if keys is None else keys)
    stock, attributes = POSITION_FIELDS[1:], ["warehouse_id", *SITE_COLUMNS]
    if fits_broadcast(keys):
        site = F.xxhash64(*(F.col(f"_best_site.{c}") for c in attributes))
        win = site_winners(keys, inventory, warehouses).select(
            *SITE_KEY, "_sku_known", F.when(F.col("_best_site").isNotNull(), site).alias("_site"),
            *(F.col(f"_best_site.{c}").alias(f"_{c}") for c in stock))
        chosen = join_lookup(orders, win, SITE_KEY)
    else:
        chosen = _with_choice_in_row(orders, inventory, warehouses)
    # A position's site may be missing from `warehouses`; then only its id is known.
    known = warehouses.select(*attributes)
    sites = known.unionByName(inventory.select("warehouse_id").distinct(), allowMissingColumns=True).distinct().select(
        F.xxhash64(*attributes).alias("_site"), F.struct(*attributes).alias("_attributes"))
    o = join_lookup(chosen, sites, ["_site"])
    position = {c: F.col(f"_{c}") for c in stock} | {c: F.col("_attributes")[c] for c in attributes}
    risk = col(stockout_risk(*(f"_{c}" for c in stock)))
    best = F.when(F.col("_site").isNotNull(), F.struct(*(c.alias(n) for n, c in position.items()), risk.alias("stockout_risk")))
    o = emit(o, ["_site", "_attributes", *(f"_{c}" for c in stock)], _best_site=best)
    return with_site_result(o, "_best_site", "_sku_known").drop("_best_site", "_sku_known")
