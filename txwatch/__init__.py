"""txwatch: transaction monitoring on Apache Spark.

Raw JSON transactions are landed into a bronze table, cleaned into one typed
row per transaction (silver), turned into per-customer behaviour features,
scored by an isolation forest and ranked into an analyst queue (gold).  Every
step is a plain function over DataFrames, so the steps compose and the
Catalyst optimizer sees the whole plan.
"""

__version__ = "0.1.0"
