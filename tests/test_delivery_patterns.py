"""Open orders and changes of lateness, on rows made up for the tests."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from latelens.operators.delivery_patterns import courier_lateness_periods, open_order_chances, steady_periods
from latelens.schemas import TABLE_SCHEMAS

MONDAY = dt.date(2026, 3, 2)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(o, "C", "City", region, "A", "Item", 1, 1.0, "Gold", MONDAY + dt.timedelta(day), MONDAY) for o, region, day in rows],
        TABLE_SCHEMAS["shop_orders"])


def _history(spark, rows):
    return spark.createDataFrame(
        [(f"D{i}", o, "WH", courier, took, promised, "Late", "No", "No") for i, (o, courier, took, promised) in enumerate(rows)],
        TABLE_SCHEMAS["delivery_history"])


def test_open_orders_by_hand(spark):
    # The last day on record is day 10, when o3 arrives.  o5 was ordered on day 9, so it was seen open for 1 day only.
    orders = _orders(spark, [("o1", "N", 0), ("o2", "N", 0), ("o3", "N", 0), ("o4", "N", 0), ("o5", "N", 9), ("o1", "N", 3),
                             ("o6", None, 0)])
    history = _history(spark, [("o1", "c", 1, 1), ("o2", "c", 2, 1), ("o2", "c", 5, 1), ("o3", "c", 10, 1), ("o6", "c", -1, 1),
                               ("unknown", "c", 90, 1)])
    got = {(r.customer_region, r.days): tuple(r)[2:] for r in open_order_chances(orders, history).collect()}
    assert got == {
        ("N", 1): (5, 1, pytest.approx(0.8), pytest.approx(1 / 3)),
        ("N", 2): (3, 1, pytest.approx(0.8 * 2 / 3), pytest.approx(0.0)),
        ("N", 10): (2, 1, pytest.approx(0.8 / 3), pytest.approx(0.0)),
        (None, 0): (1, 1, 0.0, None),
    }


def test_no_orders_or_deliveries(spark):
    some = _orders(spark, [("o1", "N", 0)])
    for orders, history in (some.limit(0), _history(spark, [("o1", "c", 1, 1)])), (some, _history(spark, [("x", "c", 1, 1)])):
        assert open_order_chances(orders, history).collect() == []
        assert courier_lateness_periods(history, orders).collect() == []


def test_periods_are_the_likeliest_of_all_cuts():
    rng = np.random.default_rng(5)

    def cost(late, total, starts):
        ends, value = [*starts[1:], len(late)], 0.0
        for a, b in zip(starts, ends, strict=True):
            k, n = late[a:b].sum(), total[a:b].sum()
            value += 2 * np.log(total.sum()) - 2 * sum(x * np.log(x / n) for x in (k, n - k) if x)
        return value

    lengths = set()
    for _ in range(60):
        total = rng.integers(1, 60, 9)
        late = rng.binomial(total, np.repeat(rng.random(3), 3))
        every = [(0, *cuts) for size in range(9) for cuts in combinations(range(1, 9), size)]
        found = steady_periods(late, total)
        assert cost(late, total, found) == pytest.approx(min(cost(late, total, c) for c in every))
        lengths.add(len(found))
    assert len(lengths) > 1


def test_week_of_a_change(spark):
    # c1 is late once in ten deliveries for three weeks, then eight times; c2 never changes.  Late ones arrive a week later.
    rows = [(f"{c}-{week}-{i}", c, week, i < (8 if c == "c1" and week >= 3 else 1))
            for c in ("c1", "c2") for week in range(6) for i in range(10)]
    orders = _orders(spark, [(o, "N", 7 * week) for o, _, week, _ in rows])
    history = _history(spark, [(o, c, 9 if late else 1, 2) for o, c, _, late in rows] + [("unknown", "c2", 9, 1)])
    week = lambda n: MONDAY + dt.timedelta(7 * n)
    assert sorted(tuple(r) for r in courier_lateness_periods(history, orders).collect()) == [
        ("c1", week(0), week(2), 30, 3, 10.0, None), ("c1", week(3), week(5), 30, 24, 80.0, 70.0),
        ("c2", week(0), week(5), 60, 6, 10.0, None)]
