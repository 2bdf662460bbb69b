"""Region alerts against an hour-by-hour check of invented orders, and across restarts."""

import datetime as dt
import random

from latelens.streaming import region_alerts as RA

START = dt.datetime(2026, 7, 1, tzinfo=dt.UTC)
HOUR = dt.timedelta(hours=1)


def by_definition(orders, latest):
    """Alerts from (region, received_at, at_risk), looking at every full hour."""
    found = []
    for region in {r for r, *_ in orders}:
        run, t = [], START
        while t <= latest:
            inside = [risk for r, at, risk in orders if r == region and t - 24 * HOUR <= at < t]
            share = sum(inside) / len(inside) if inside else 0
            high = len(inside) >= 20 and share >= 0.25
            if high:
                run.append((t, share))
            if run and (not high or t + HOUR > latest):
                if len(run) >= 6:
                    found.append((region, run[0][0], run[5][0], None if high else t, max(s for _, s in run)))
                run = []
            t += HOUR
    return sorted(found, key=repr)


def test_alerts_of_invented_orders(spark):
    deal = random.Random(7)
    orders = []
    for region in ("North", "north", None, "South"):
        for hour in range(24 * 9):
            busy, risky = (hour // 40) % 3, (hour // 31) % 2
            for _ in range(deal.randint(0, 1 + 2 * busy)):
                at = START + hour * HOUR + dt.timedelta(seconds=deal.choice([0, 1, 1800, 3599]))
                orders.append((region, at, deal.random() < (0.4 if risky else 0.1)))
    for latest in (START + dt.timedelta(days=9, hours=3, minutes=5), START + dt.timedelta(days=20)):
        analysed = spark.createDataFrame([(r, at, "High" if risk else "Low") for r, at, risk in orders],
                                         "customer_region string, received_at timestamp, delay_risk_category string")
        feed = spark.createDataFrame([(latest,)], "received_at timestamp")
        got = sorted((tuple(r[:1]) + tuple(t and t.astimezone(dt.UTC) for t in r[1:4]) + tuple(r[4:])
                      for r in RA.region_alerts(RA.hourly_counts(analysed, feed)).collect()), key=repr)
        want = by_definition(orders, latest)
        assert got == want and len(want) > 3
