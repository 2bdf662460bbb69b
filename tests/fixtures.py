"""A small hand-built world whose expected results were worked out by hand.

Sites, stock, couriers and orders are invented for the tests.  Every order is
placed on 2026-03-02 and promised w days later.
"""

import datetime as dt

from latelens.schemas import TABLE_SCHEMAS

WAREHOUSES = [
    ("WH-1", "North Hub", "Northton", "North", 1000.0, 800.0, 80.0),
    ("WH-2", "South Hub", "Southby", "South", 1000.0, 900.0, 90.0),
    ("WH-3", "West Hub", "Westfield", "West", 1000.0, 500.0, 50.0),
    ("WH-4", "Central Hub", "Middleton", "National", 1000.0, 800.0, 80.0),
]

INVENTORY = [
    ("WH-1", "A", "Item A", 100, 10, 20), ("WH-2", "A", "Item A", 100, 10, 20),
    ("WH-3", "A", "Item A", 100, 10, 20),
    ("WH-1", "B", "Item B", 14, 10, 20), ("WH-3", "B", "Item B", 100, 10, 20),
    ("WH-4", "C", "Item C", 25, 10, 20),
    ("WH-1", "D", "Item D", 10, 10, 20),
    ("WH-1", "E", "Item E", 100, 10, 20),
]

COURIERS = [
    ("CR-1", "North Express", "North", 1.0, 95.0, 5.0, 30.0),
    ("CR-2", "South Parcel", "South", 2.0, 85.0, 15.0, 25.0),
    ("CR-3", "West Freight", "West", 2.5, 90.0, 10.0, 18.0),
    ("CR-4", "East Lines", "East", 3.5, 75.0, 25.0, 30.0),
    ("CR-5", "Nationwide", "National", 3.0, 80.0, 20.0, 30.0),
]

DAY = dt.date(2026, 3, 2)

# (order, region, sku, qty, value, tier, w)
ORDER_SPECS = [
    ("O-01", "North", "A", 1, 1000.0, "Bronze", 3),
    ("O-02", "North", "A", 1, 2000.0, "Platinum", 1),
    ("O-03", "North", "B", 4, 3000.0, "Bronze", 3),
    ("O-04", "North", "D", 1, 4000.0, "Silver", 3),
    ("O-05", "South", "A", 1, 5000.0, "Bronze", 2),
    ("O-06", "South", "E", 1, 6000.0, "Gold", 2),
    ("O-07", "East", "A", 1, 7000.0, "Platinum", 1),
    ("O-08", "South", "B", 1, 8000.0, "Bronze", 3),
    ("O-09", "North", "C", 1, 9000.0, "Platinum", 1),
    ("O-10", "West", "C", 1, 10000.0, "Platinum", 2),
    ("O-11", "West", "C", 1, 11000.0, "Gold", 2),
    ("O-12", "West", "C", 1, 60000.0, "Silver", 2),
    ("O-13", "North", "Z", 1, 13000.0, "Bronze", 3),
    ("O-14", "North", "A", 500, 14000.0, "Platinum", 3),
    ("O-15", "East", "A", 1, 15000.0, "Silver", 4),
]


def order_rows(specs=ORDER_SPECS):
    return [(oid, f"C-{oid}", f"{region} City", region, sku, f"Item {sku}", qty, value, tier, DAY,
             DAY + dt.timedelta(days=w)) for oid, region, sku, qty, value, tier, w in specs]


# (order, site, site score, courier, courier score, delay score, category, type, priority, escalate)
EXPECTED = [
    ("O-01", "WH-1", 100, "CR-1", 97, 0, "Low", "No Immediate Exception", "P4", False),
    ("O-02", "WH-1", 100, "CR-1", 100, 40, "Medium", "Manual Review Required", "P3", False),
    ("O-03", "WH-1", 60, "CR-1", 97, 20, "Low", "Stockout Risk", "P3", False),
    ("O-04", "WH-1", 20, "CR-1", 97, 35, "Medium", "Stockout Risk", "P3", True),
    ("O-05", "WH-2", 85, "CR-2", 79, 45, "Medium", "Warehouse Congestion", "P3", False),
    ("O-06", "WH-1", 50, "CR-2", 79, 65, "High", "Warehouse Congestion", "P2", False),
    ("O-07", "WH-3", 60, "CR-4", 0, 100, "Critical", "Courier Delay", "P1", True),
    ("O-08", "WH-3", 60, "CR-2", 79, 40, "Medium", "Courier Delay", "P3", False),
    ("O-09", "WH-4", 70, "CR-1", 100, 61, "High", "SLA Breach Risk", "P1", True),
    ("O-10", "WH-4", 70, "CR-3", 63, 79, "High", "SLA Breach Risk", "P1", True),
    ("O-11", "WH-4", 70, "CR-3", 63, 69, "High", "High Value Customer Risk", "P1", True),
    ("O-12", "WH-4", 70, "CR-3", 63, 59, "Medium", "Manual Review Required", "P3", False),
    ("O-13", None, 0, "CR-1", 97, 50, "Medium", "Stockout Risk", "P3", True),
    ("O-14", None, 0, "CR-1", 97, 70, "High", "Stockout Risk", "P2", True),
    ("O-15", "WH-3", 60, "CR-5", 42, 45, "Medium", "Courier Delay", "P3", False),
]


def frames(spark, orders=None, warehouses=None, inventory=None, couriers=None):
    mk = lambda rows, name: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    return (mk(order_rows() if orders is None else orders, "shop_orders"),
            mk(WAREHOUSES if warehouses is None else warehouses, "warehouses"),
            mk(INVENTORY if inventory is None else inventory, "inventory"),
            mk(COURIERS if couriers is None else couriers, "couriers"))
