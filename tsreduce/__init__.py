"""tsreduce: reduce long energy time series to small weighted summaries with Spark.

The package is organised by role:

* ``functions``  column expressions shared by every job (calendar fields, NaN handling, rounding);
* ``sources``    readers of the landed tables and files, the clean ingest steps, and file writers;
* ``operators``  reusable DataFrame operators (latest-per-key, checked broadcast joins, duration
  curves, k-means, agglomerative clustering, day selection kernels);
* ``plans``      the named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame;
* ``streaming``  Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
