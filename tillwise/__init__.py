"""tillwise: sales analytics on Spark.

Cleans landed order-line exports, loads them into a star schema with
first-seen dimension attributes and audited keys, answers filtered sales
reports, segments customers with k-means and forecasts sales. Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregations and windows, so Catalyst can prune,
push down and plan it for the data at hand.
"""

__version__ = "0.1.0"
