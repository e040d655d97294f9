"""tillroll: retail sales and customer analytics on Apache Spark.

The library loads the raw tables of a store chain with an online shop (stores,
product feed, exchange rates, customers and order lines), validates them into a
keyed star schema, and answers the chain's business questions: yearly revenue and
margin, store productivity, channel mix, top products, delivery lead times,
purchase frequency, currency effects and channel migration after a customer's
first purchase.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans it and it runs unchanged on a laptop or a
cluster.

Layout:

* ``sources``   raw schemas, typed readers, table writes with quarantine
* ``functions`` column expressions: money parsing, calendar, measures, display text
* ``operators`` reusable DataFrame building blocks: key checks, growth, shares,
                distributed running totals, first-purchase packing, heavy hitters
* ``plans``     the loads, checks and analyses, one module per subject
* ``streaming`` Structured Streaming jobs over arriving order lines
* ``jobs``      one function per named job taking ``(spark, folder)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
