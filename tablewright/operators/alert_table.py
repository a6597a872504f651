"""A lasting table of alerts, one row per run and failed check.

A run that is repeated adds only alerts that it hasn't stored before, so running a day again leaves no doubles.
The table is only ever appended to, and is divided by run, so a run reads no other run's alerts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "function_name STRING, src_file STRING, subject STRING, body STRING, actual BIGINT, run STRING"
#: What makes an alert the same as another.
KEY = ["run", "function_name", "src_file", "subject"]


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts stored at ``path``; none if nothing was stored yet."""
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def store_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Add ``alerts`` (columns as in ``SCHEMA``) that aren't in the table at ``path`` yet; returns the whole table.

    Two runs at once may both store the same alert; runs one after the other never do.
    """
    spark = alerts.sparkSession
    stored, same = read_alerts(spark, path).alias("stored"), None
    new = alerts.dropDuplicates(KEY).alias("new")
    for c in KEY:
        equal = new[c].eqNullSafe(stored[c])
        same = equal if same is None else same & equal
    new.join(stored, same, "left_anti").select(*[f.split()[0] for f in SCHEMA.split(", ")]).write.mode("append").partitionBy("run").parquet(path)
    return read_alerts(spark, path)
