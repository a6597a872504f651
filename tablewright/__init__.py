"""tablewright: prepare large, wide tables for analysis and modelling on Spark.

The library profiles every column of a table in a bounded number of distributed
passes, turns the profile into decisions (drop, narrow, convert, bucket), infers
the modelling role of each column, fits simple models on the chosen features and
runs data-quality checks that raise alerts without stopping a job.

Modules:

* ``tablewright.operators`` -- profiling, reduction, role inference, checks,
  feature encoding, approximate statistics.
* ``tablewright.plans`` -- frozen, JSON-serialisable reduction plans and settings.
* ``tablewright.sources`` -- CSV and Parquet readers and writers.
* ``tablewright.functions`` -- column helpers (quoting, type families, tokens).
* ``tablewright.streaming`` -- Structured Streaming versions of the event jobs.
* ``tablewright.jobs`` -- ready-made jobs that read a folder of tables.
"""

__version__ = "0.1.0"
