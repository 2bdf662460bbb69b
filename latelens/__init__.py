"""latelens: order-fulfilment risk analytics on Spark.

From tables of orders, warehouses, stock positions and couriers, latelens
chooses a fulfilment site and a courier for every order, scores the risk that
the order arrives late, classifies and prioritises the resulting exception and
rolls the results up into KPIs, summaries and reports.  Every job is a plain
DataFrame transformation built from Spark's own functions, so the same rules
run on batch tables and on a stream of incoming orders.
"""

__version__ = "0.1.0"
