"""Transfers, forecasts and spelling repairs, checked against their rules on given and invented rows."""

import random
from collections import defaultdict
from datetime import date, timedelta

from latelens import jobs
from latelens.operators.spelling import order_spelling_repair, spelling_repairs
from tests.fixtures import frames, order_rows


def transfers_hold(plan, positions, region):
    """positions: (site, sku) -> (spare, need)."""
    gave, got, near = defaultdict(int), defaultdict(int), defaultdict(int)
    pairs, sites = defaultdict(int), defaultdict(set)
    for sku, a, b, units in plan:
        assert units >= 1
        gave[a, sku] += units
        got[b, sku] += units
        pairs[sku] += 1
        sites[sku] |= {a, b}
        if region.get(a) is not None and region.get(a) == region.get(b):
            near[sku, region[a]] += units
    assert all(n <= positions[p][0] for p, n in gave.items()) and all(n <= positions[p][1] for p, n in got.items())
    assert all(n < len(sites[sku]) for sku, n in pairs.items())
    total, local = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for (site, sku), (spare, need) in positions.items():
        for key, sums in ((sku, total), ((sku, region.get(site)), local)):
            sums[key][0] += spare
            sums[key][1] += need
    moved = defaultdict(int)
    for (_, sku), n in gave.items():
        moved[sku] += n
    assert all(moved[sku] == min(t) for sku, t in total.items())
    assert all(near[k] == min(t) for k, t in local.items() if k[1] is not None)


def test_forecast_is_fair_and_better_than_the_month_before(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.stockout_forecast(spark, folder).collect()
    orders = {}
    for r in sorted(spark.read.parquet(f"{folder}/shop_orders.parquet").select(
            "order_id", "quantity", "order_date", "product_sku").collect(), key=lambda r: (r[0], -r[1], r[2], r[3])):
        orders.setdefault(r[0], r)
    last = max(r.order_date for r in orders.values())
    units, before = [defaultdict(int), defaultdict(int)], set()
    for r in orders.values():
        age = (last - r.order_date).days
        if age < 56:
            units[age // 28][r.product_sku] += r.quantity
        if age >= 28:
            before.add(r.product_sku)
    assert all(r.recent_units == units[0][r.product_sku] for r in rows)
    known = [r for r in rows if r.product_sku in before]
    error = sum(abs(r.backtest_units - r.recent_units) for r in known)
    assert error < sum(abs(units[1][r.product_sku] - r.recent_units) for r in known)
    assert abs(sum(r.backtest_units for r in known) / sum(r.recent_units for r in known) - 1) < 0.3
    assert all(r.expected_shortfall == max(0.0, r.forecast_units - r.total_available) for r in rows)


def test_repairs_of_single_values(spark):
    known = [("r", v) for v in ("North", "South", "Mid West", "mid west", "Ost", "Ost2")]
    want = {" NORTH\t": "North", "Nroth": "North", "Norht ": "North", "Nort": "North", "Northh": "North", "Nurth": "North",
            "MID WEST": "Mid West", "midwest": None, "Ost1": None, "Os": "Ost", "Nrhto": None, "": None, "x" * 9000: None}
    got = spelling_repairs(spark.createDataFrame([("r", v) for v in want], "field string, recorded_value string"),
                           spark.createDataFrame(known, "field string, known string"))
    assert {r.recorded_value: r.repaired_value for r in got.collect()} == want


def test_repair_changes_the_orders_at_risk(spark):
    specs = [("O1", "North", "A", 1, 10.0, "Gold", 3), ("O2", "north ", "A", 1, 10.0, "Glod", 1),
             ("O3", "north ", "A", 1, 10.0, "Gold", 1), ("O4", "Nowhere", "Z", 1, 10.0, None, 1)]
    orders, wh, inv, cr = frames(spark, orders=order_rows(specs))
    got = {(r.field, r.recorded_value): r for r in order_spelling_repair(orders, wh, inv, cr).collect()}
    assert {k: (r.repaired_value, r.order_rows) for k, r in got.items()} == {
        ("customer_region", "north "): ("North", 2), ("customer_region", "Nowhere"): (None, 1),
        ("customer_tier", "Glod"): ("Gold", 1)}
    from latelens.plans.report import exception_report
    risky = lambda rows: {r.order_id for r in exception_report(*frames(spark, orders=order_rows(rows))).collect()
                          if r.delay_risk_category in ("High", "Critical")}
    fixed = [(i, r.strip().capitalize(), s, n, v, "Gold" if t else t, w) for i, r, s, n, v, t, w in specs]
    before, after = risky(specs), risky(fixed)
    north = got["customer_region", "north "]
    assert (north.at_risk_before, north.at_risk_after) == (len(before & {"O2", "O3"}), len(after & {"O2", "O3"}))
