"""Ready-made jobs over a folder of tables (``<name>.parquet`` each) or over a CSV path.

Every job is a function of ``(spark, tables_dir)`` (or of a file path) returning a
DataFrame: ``profiling`` (shapes, missing values, ranges, value counts),
``roles`` (feature roles and their rules), ``reduction`` (single rules, plans,
compact Parquet output), ``csv_tables`` (CSV scans, typing and reducers),
``checks`` (checked loads and alerts), ``modelling`` (encoding and the logistic
model) and ``streams`` (incremental versions of the event jobs).
"""
