"""tavola: analytics jobs on Spark DataFrames.

The package is organised by layer:

* ``tavola.sources``   -- reading raw tables with explicit schemas, writing
  result tables, and extracting records from stored HTML pages.
* ``tavola.functions`` -- Column-level helpers (text cleaning, time
  arithmetic, stable hashing) that stay inside Spark's generated code.
* ``tavola.operators`` -- reusable DataFrame -> DataFrame building blocks
  (first-per-group, global numbering, profiling, feature preparation,
  itemset mining, model fitting and evaluation).
* ``tavola.plans``     -- the named analyses (delivery, loyalty, racing, trade,
  baskets, rentals, fraud, segments, house prices, profiling), each a
  function of ``(spark, base_dir)`` returning a DataFrame.
* ``tavola.streaming`` -- incremental versions of some jobs on Structured
  Streaming with restartable progress.
"""

__version__ = "0.1.0"
