"""Sales, finance and supply-chain reporting over a monthly sales star schema, on Spark.

The library reads a star of customers, products, monthly actual and forecast
quantities, yearly gross prices and pre-invoice discounts, and monthly
post-invoice deductions.  Every report is a lazy DataFrame built from Spark's
own operators, so Catalyst prunes columns, pushes fiscal-year filters into the
Parquet scans and plans the joins and aggregations for the cluster it runs on.

Subpackages:

* ``functions`` - column expressions: fiscal calendar, exact money, name keys.
* ``sources``   - table schemas, the star reader and the typed loaders.
* ``operators`` - reusable DataFrame building blocks (waterfall, alignment,
  latest-row-per-cell, rankings, shares, forecast error).
* ``plans``     - the reports and table jobs, each a function of
  ``(spark, path, **parameters)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs for continuous loads and feeds.
"""

__version__ = "0.1.0"
