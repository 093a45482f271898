"""pricelens: retail price analytics on Spark.

Cleans raw marketplace price observations, maintains a star schema (dates,
products, platforms, conditions, sale events, stock statuses and a price fact)
and answers pricing questions: discount by product age, time to the first deep
markdown, platform comparisons, month-over-month trends and like-for-like sale
event lift.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
