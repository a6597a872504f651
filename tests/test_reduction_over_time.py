"""Plan histories, restarts and losses of reductions, against plans and values computed on their own."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.jobs import reduction
from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.operators.compare import columns_compared, reduction_losses, rows_differing
from tablewright.operators.restart import RestartableReduction, parts_by_day
from tablewright.plans.reduction import DEFAULT


def decisions(plan) -> dict:
    return {d.column_name: (d.action, d.out_type, None if d.kept_values is None else len(d.kept_values)) for d in plan.decisions}


def test_history_equals_a_plan_per_day(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/event_log.parquet")
    history = {}
    for r in reduction.plan_history_by_day(spark, sf0001).collect():
        history.setdefault(r.received_date, {})[r.column_name] = r
    days = sorted(history)
    assert len(days) == events.select(F.to_date("received_at")).distinct().count()
    for day in [days[0], days[3], days[len(days) // 2], days[-1]]:
        known = events.where(F.to_date("received_at") <= F.lit(day))
        got = {c: (r.action, r.out_type, r.n_kept) for c, r in history[day].items()}
        assert got == decisions(RD.fit_plan(P.profile(known))) and {r.n_rows for r in history[day].values()} == {known.count()}
    for before, day in zip([None, *days], days):
        for c, r in history[day].items():
            old = history[before][c] if before else r
            assert r.changed == ((r.action, r.out_type) != (old.action, old.out_type))


def test_history_of_changing_columns(spark):
    pick, rows = random.Random(6), []
    for day in range(1, 7):
        for i in range(90):
            rows.append((day, pick.choice([None, 1.5, 2.0]) if day > 2 else None, 10 ** day + i, f"v{pick.randrange(1 + day ** 2)}" if i else "OTHER", 0.0 if i else -0.0))
    df = spark.createDataFrame(rows, "day int, late double, grows long, word string, same double")
    settings = replace(DEFAULT, low_card_fraction=0.05, min_count=12, top_k=9)
    infos = C.columns_of(df)
    history = RD.plan_history(P.value_table(df, infos, keys={"batch": F.col("day")}), infos, "batch", settings)
    got = {(r.batch, r.column_name): (r.action, r.out_type, r.n_kept) for r in history.collect()}
    want = {(day, c): d for day in range(1, 7) for c, d in decisions(RD.fit_plan(P.profile(df.where(F.col("day") <= day)), settings)).items()}
    assert got == want and len({v[0] for (_, c), v in got.items() if c == "grows"}) > 1


def test_a_stopped_reduction_is_finished(spark, sf0001, tmp_out):
    events = spark.read.parquet(f"{sf0001}/event_log.parquet").repartition(3).withColumn("day", F.to_date("received_at"))
    parts = parts_by_day(events, "received_at", 5)
    counts = [events.where(p).count() for p in parts]
    assert len(parts) == 5 and sum(counts) == events.count() and min(counts) > 0
    job = RestartableReduction.begin(events, tmp_out + "/job", "these events", parts)
    last = events.where(parts[2]).agg(F.max("event_id")).first()[0]
    failing = events.withColumn("page", F.when(F.col("event_id") == last, F.raise_error(F.lit("stop")).cast("string")).otherwise(F.col("page")))
    with pytest.raises(Exception, match="stop"):
        job.write(failing)
    assert sorted(job.finished()) == [0, 1]
    again = RestartableReduction.begin(events, tmp_out + "/job", "these events", ["true"])
    assert again == job
    finished, before = again.write(events), job.finished()
    assert all(folder == before[part] for part, folder in again.finished().items())
    whole = RD.apply_plan(events, RD.fit_plan(P.profile(events)))
    assert finished.dtypes == whole.dtypes and rows_differing(finished, whole) == 0
    assert Counter(map(tuple, finished.select("event_id", "event_type", "value").fillna(-1.0).collect())) == Counter(map(tuple, whole.select("event_id", "event_type", "value").fillna(-1.0).collect()))
    with pytest.raises(ValueError, match="other input"):
        RestartableReduction.begin(events, tmp_out + "/job", "other events", parts)
    with pytest.raises(ValueError, match="settings"):
        RestartableReduction.begin(events, tmp_out + "/job", "these events", parts, replace(DEFAULT, top_k=3))


def test_differences_are_found(spark):
    one = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x int, y string")
    other = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "x int, y string")
    assert rows_differing(one, one) == 0 and rows_differing(one, other) == 2
    assert [tuple(r) for r in columns_compared(one, other).orderBy("position").collect()] == [("x", 0, "int", 3, 0, 2, False), ("y", 1, "string", 3, 1, 1, False)]
    assert all(r.same for r in columns_compared(one, one.orderBy(F.desc("x"))).collect())
    plan = columns_compared(one, other)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[pos#\d+, l#", plan)) == 1  # a task holds one table of values, not one per side


def test_losses_equal_a_comparison_row_by_row(spark, sf001):
    got = {r.column_name: r for r in reduction.reduction_loss_report(spark, sf001).collect()}
    wide = spark.read.parquet(f"{sf001}/features_wide.parquet")
    plan, source = RD.fit_plan(P.profile(wide)), wide.toPandas()
    assert len(got) == len(wide.columns)
    for d in plan.decisions:
        r, values = got[d.column_name], source[d.column_name]
        present, want = values.notna(), [0, 0, 0, None]
        if d.dropped:
            want[0] = present.sum()
        elif d.action == "category":
            want[:2] = (present & ~values.isin([*d.kept_values, "OTHER"])).sum(), (~present).sum()
        elif d.action == "float":
            x = values[present & np.isfinite(values)].to_numpy()
            written = x.astype(np.float32).astype(float)
            errors = abs(written - x)[x != 0] / abs(x[x != 0])
            want[2:] = (written != x).sum(), errors.max() if len(errors) else None
        assert [r.n_lost, r.n_filled, r.n_rounded, r.max_rel_error] == want, d.column_name
        assert r.out_type == d.out_type


def test_losses_of_small_columns(spark):
    rows = [(1e-50, "OTHER", "true"), (0.1, None, "false"), (None, "a", None), (float("nan"), "a", "true")] + [(-0.0, "a", "true")] * 60
    df = spark.createDataFrame(rows, "x double, c string, b string")
    plan = RD.fit_plan(P.profile(df), replace(DEFAULT, constant_threshold=None, low_card_fraction=0.5, booleans="exact"))
    got = {r.column_name: tuple(r)[1:] for r in reduction_losses(df, RD.apply_plan(df, plan), plan).collect()}
    assert got["x"] == ("float", 0, 0, 2, 1.0)
    assert got["c"] == ("string", 0, 1, 0, None) and got["b"] == ("boolean", 0, 0, 0, None)
