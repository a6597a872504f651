"""Structured Streaming versions of the event jobs: checked click extraction, running value counts, reduction.

All three read Parquet files landing in a folder, in any number of micro-batches,
and keep their progress in a checkpoint folder on shared storage, so a stopped
query restarts where it left off:

* :func:`run_click_stream` -- clicks written per micro-batch with an idempotent
  overwrite keyed by batch id (a replayed batch rewrites the same rows), a
  per-batch NULL check on ``user_id`` that writes alert rows, and the row-count
  rule evaluated on the running total of clicks, carried from one batch's status
  row to the next (constant work per batch). Nothing is dropped for lateness.
* :func:`run_value_count_stream` -- a streaming aggregation whose state lives in
  the checkpoint; each trigger rewrites the complete counts.
* :func:`run_reduce_stream` -- a frozen reduction plan applied as a stateless
  projection, written by the exactly-once Parquet file sink.

``available_now`` processes what has landed and stops, which is how scheduled
incremental jobs run; without it the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions import columns as C
from tablewright.operators.checks import any_null
from tablewright.operators.reduce import apply_plan
from tablewright.plans.reduction import ReductionPlan

CLICK_RULE_MIN = 1_000_000


def landed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir`` (schema taken from what has landed)."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source_dir)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_click_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Extract clicks continuously, check each micro-batch and keep a running click count.

    Output folders under ``sink_dir``: ``clicks`` (one sub-folder per batch id),
    ``batches`` (per batch: clicks and clicks with NULL user_id) and ``alerts``.
    """
    clicks = landed_stream(spark, source_dir, files_per_trigger).filter("event_type = 'click'")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/clicks/batch_id={batch_id}")
        written = spark.read.parquet(f"{sink_dir}/clicks/batch_id={batch_id}")
        status = written.agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.count(F.lit(1)).alias("n_clicks"),
            F.count(F.when(any_null(["user_id"]), F.lit(1))).alias("n_null_user_id"),
        )
        row = status.collect()[0]
        total = int(row.n_clicks) + _previous_total(spark, sink_dir, batch_id)
        spark.createDataFrame(
            [(int(row.batch_id), int(row.n_clicks), int(row.n_null_user_id), total)],
            "batch_id BIGINT, n_clicks BIGINT, n_null_user_id BIGINT, running_total BIGINT",
        ).write.mode("overwrite").parquet(f"{sink_dir}/batches/batch_id={batch_id}")
        alerts = []
        if row.n_null_user_id:
            alerts.append(("transform_events", "[DQ-FAIL] NULLs detected in transform_events", int(row.n_null_user_id)))
        if not total > CLICK_RULE_MIN:
            alerts.append(("transform_events", "[DQ-FAIL] Row count check in transform_events", total))
        frame = spark.createDataFrame(alerts, "function_name STRING, subject STRING, actual BIGINT")
        frame.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{sink_dir}/alerts/batch_id={batch_id}"
        )

    writer = clicks.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)


def _previous_total(spark: SparkSession, sink_dir: str, batch_id: int) -> int:
    """Running click total after the previous micro-batch (ids are consecutive), 0 before the first."""
    if batch_id == 0:
        return 0
    try:
        prev = spark.read.parquet(f"{sink_dir}/batches/batch_id={batch_id - 1}").collect()
    except Exception:
        prev = []
    if prev:
        return int(prev[0].running_total)
    # The previous status is missing (e.g. written by an older layout): sum what is there.
    done = spark.read.parquet(f"{sink_dir}/batches").filter(F.col("batch_id") < batch_id)
    return int(done.agg(F.sum("n_clicks")).collect()[0][0] or 0)


def click_sink(spark: SparkSession, sink_dir: str, columns: list[str]) -> DataFrame:
    """The clicks written by :func:`run_click_stream`, all columns unchanged."""
    return spark.read.parquet(f"{sink_dir}/clicks").select(*[C.qcol(c) for c in columns])


def run_value_count_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    columns: list[str],
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running value counts (NULL as its own value) of ``columns``; state lives in the checkpoint."""
    events = landed_stream(spark, source_dir, files_per_trigger)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), C.qcol(c).cast("string").alias("value")) for c in columns])
    counts = events.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)


def run_reduce_stream(
    spark: SparkSession,
    plan: ReductionPlan,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply a frozen plan to the landing events and write reduced zstd Parquet continuously.

    Numbers keep their input type: ids and amounts may outgrow the ranges that the plan was fitted on.
    """
    events = landed_stream(spark, source_dir, files_per_trigger)
    reduced = apply_plan(events, plan, on_overflow="keep")
    writer = (
        reduced.writeStream.format("parquet")
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(plan.settings.parquet_level))
        .option("checkpointLocation", checkpoint_dir)
        .option("path", sink_dir)
    )
    return _start(writer, available_now)
