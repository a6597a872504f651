"""Streaming jobs over a landing folder of event files, run as incremental (available-now) queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profile as P
from tablewright.operators.reduce import fit_plan
from tablewright.plans.reduction import DEFAULT
from tablewright.streaming import events as S

VALUE_COLUMNS = ["event_type", "device", "country"]


def stream_click_checks(spark: SparkSession, landing_dir: str, work_dir: str, files_per_trigger: int = 2) -> DataFrame:
    """Clicks extracted from the landing events by a restartable stream, with per-batch checks."""
    sink, ckpt = f"{work_dir}/sink", f"{work_dir}/checkpoint"
    S.run_click_stream(spark, landing_dir, sink, ckpt, files_per_trigger).awaitTermination()
    columns = spark.read.parquet(landing_dir).columns
    return S.click_sink(spark, sink, columns)


def stream_click_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Alert rows written by the click stream, one folder per micro-batch."""
    return spark.read.parquet(f"{work_dir}/sink/alerts")


def stream_value_counts(spark: SparkSession, landing_dir: str, work_dir: str, files_per_trigger: int = 2) -> DataFrame:
    """Running value counts of event type, device and country, kept as streaming state."""
    out, ckpt = f"{work_dir}/counts", f"{work_dir}/checkpoint"
    S.run_value_count_stream(spark, landing_dir, out, ckpt, VALUE_COLUMNS, files_per_trigger).awaitTermination()
    return spark.read.parquet(out)


def stream_reduce_events(spark: SparkSession, landing_dir: str, work_dir: str, files_per_trigger: int = 2) -> DataFrame:
    """Fit the default plan on the landed events, then reduce the event stream continuously into Parquet."""
    plan = fit_plan(spark.read.parquet(landing_dir), DEFAULT)
    plan.save(spark, f"{work_dir}/plan")
    sink, ckpt = f"{work_dir}/reduced", f"{work_dir}/checkpoint"
    S.run_reduce_stream(spark, plan, landing_dir, sink, ckpt, files_per_trigger).awaitTermination()
    return spark.read.parquet(sink)
