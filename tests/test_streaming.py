"""Streaming jobs: restart from the checkpoint without loss or duplicates; counts equal the batch job."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablewright.jobs import checks as CJ
from tablewright.streaming import events as S


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_click_stream_restarts_exactly_once(spark, sf001, tmp_out):
    events = spark.read.parquet(os.path.join(sf001, "event_log.parquet"))
    landing = os.path.join(tmp_out, "landing")
    first, second = events.randomSplit([0.5, 0.5], seed=7)
    # Land the first half as two files, run, then land the rest and run again from the same checkpoint.
    _land(spark, first, landing, "part-a")
    sink, ckpt = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "checkpoint")
    schema_src = os.path.join(landing, "*")
    S.run_click_stream(spark, schema_src, sink, ckpt).awaitTermination()
    _land(spark, second, landing, "part-b")
    S.run_click_stream(spark, schema_src, sink, ckpt).awaitTermination()
    S.run_click_stream(spark, schema_src, sink, ckpt).awaitTermination()
    got = S.click_sink(spark, sink, events.columns)
    want = CJ.click_events(events)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    from tablewright.jobs.streams import stream_click_alerts

    alerts = stream_click_alerts(spark, tmp_out)
    assert alerts.filter(F.col("subject").startswith("[DQ-FAIL] Row count")).count() >= 1


def test_value_count_state_survives_restart(spark, sf001, tmp_out):
    events = spark.read.parquet(os.path.join(sf001, "event_log.parquet"))
    landing = os.path.join(tmp_out, "landing")
    first, second = events.randomSplit([0.3, 0.7], seed=3)
    out, ckpt = os.path.join(tmp_out, "counts"), os.path.join(tmp_out, "ckpt")
    cols = ["event_type", "device", "country"]
    _land(spark, first, landing, "part-a")
    S.run_value_count_stream(spark, os.path.join(landing, "*"), out, ckpt, cols).awaitTermination()
    _land(spark, second, landing, "part-b")
    S.run_value_count_stream(spark, os.path.join(landing, "*"), out, ckpt, cols).awaitTermination()
    got = {(r.column_name, r.value): r.n for r in spark.read.parquet(out).collect()}
    want = {}
    for c in cols:
        for r in events.groupBy(c).count().collect():
            want[(c, r[c])] = r["count"]
    assert got == want


def test_reduce_stream_equals_batch_apply(spark, sf001, tmp_out):
    from tablewright.operators import profile as P
    from tablewright.operators import reduce as RD

    events = spark.read.parquet(os.path.join(sf001, "event_log.parquet"))
    landing = os.path.join(tmp_out, "landing")
    first, second = events.randomSplit([0.5, 0.5], seed=11)
    _land(spark, first, landing, "part-a")
    _land(spark, second, landing, "part-b")
    plan = RD.fit_plan(P.profile(events))
    sink, ckpt = os.path.join(tmp_out, "reduced"), os.path.join(tmp_out, "checkpoint")
    S.run_reduce_stream(spark, plan, os.path.join(landing, "*"), sink, ckpt, files_per_trigger=1).awaitTermination()
    S.run_reduce_stream(spark, plan, os.path.join(landing, "*"), sink, ckpt, files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(sink)
    want = RD.apply_plan(events, plan, on_overflow="keep")
    assert got.columns == want.columns
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_total_carries_across_batches(spark, sf001, tmp_out):
    events = spark.read.parquet(os.path.join(sf001, "event_log.parquet"))
    landing = os.path.join(tmp_out, "landing")
    parts = events.randomSplit([0.25, 0.25, 0.5], seed=5)
    for i, part in enumerate(parts):
        _land(spark, part, landing, f"part-{i}")
    sink, ckpt = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "checkpoint")
    S.run_click_stream(spark, os.path.join(landing, "*"), sink, ckpt, files_per_trigger=1).awaitTermination()
    status = sorted(spark.read.parquet(os.path.join(sink, "batches")).collect(), key=lambda r: r.batch_id)
    assert len(status) == 3
    running = 0
    for r in status:
        running += r.n_clicks
        assert r.running_total == running
    assert running == CJ.click_events(events).count()
