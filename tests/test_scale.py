"""Scale guards: profiling jobs do not grow with width; applying a plan has no shuffle and no Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.plans.reduction import DEFAULT, ColumnDecision, ReductionPlan


def _wide(spark, width):
    base = spark.range(500)
    cols = []
    for i in range(width):
        kind = i % 3
        if kind == 0:
            cols.append((F.col("id") % (i + 2)).alias(f"n{i}"))
        elif kind == 1:
            cols.append((F.col("id") / (i + 1)).cast("double").alias(f"d{i}"))
        else:
            cols.append(F.concat(F.lit("v"), (F.col("id") % 7).cast("string")).alias(f"s{i}"))
    return base.select(*cols)


def _count_jobs(spark, group, fn):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_profile_jobs_independent_of_width(spark):
    narrow = _count_jobs(spark, "profile-30", lambda: P.profile(_wide(spark, 30)).stats.collect())
    wide = _count_jobs(spark, "profile-300", lambda: P.profile(_wide(spark, 300)).stats.collect())
    assert narrow == wide


def test_fit_jobs_independent_of_width(spark):
    narrow = _count_jobs(spark, "fit-30", lambda: RD.fit_plan(_wide(spark, 30), DEFAULT))
    wide = _count_jobs(spark, "fit-300", lambda: RD.fit_plan(_wide(spark, 300), DEFAULT))
    assert narrow == wide


def test_apply_is_one_projection(spark):
    df = _wide(spark, 60)
    plan = RD.fit_plan(df, DEFAULT)
    explained = RD.apply_plan(df, plan)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in explained
    assert "EvalPython" not in explained and "ArrowEvalPython" not in explained


def test_top_values_limit_before_shuffle(spark):
    df = _wide(spark, 12)
    prof = P.profile(df)
    plan = P.top_values(prof.values, None)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _mixed(spark, width, rows=5000):
    exprs = []
    for i in range(width):
        kind = i % 4
        if kind == 0:
            exprs.append(f"id % {i + 3} AS n{i}")
        elif kind == 1:
            exprs.append(f"CAST(id AS DOUBLE) / {i + 1} AS d{i}")
        elif kind == 2:
            exprs.append(f"concat('v', CAST(id % 11 AS STRING)) AS s{i}")
        else:
            exprs.append(f"id % 2 = 0 AS b{i}")
    return spark.range(rows).selectExpr(*exprs)


def test_fourteen_hundred_columns(spark):
    # 1,400 mixed columns by 5,000 rows take the same number of jobs to profile and fit as 40 columns.
    narrow = _count_jobs(spark, "fit-40", lambda: RD.fit_plan(_mixed(spark, 40), DEFAULT))
    full = _count_jobs(spark, "fit-1400", lambda: RD.fit_plan(_mixed(spark, 1400), DEFAULT))
    assert full == narrow


def test_plans_with_hundreds_of_thousands_of_kept_values(spark, monkeypatch):
    pick = random.Random(3)
    names, kept = [f"c {i}" for i in range(1_400)], tuple(sorted(f"value {i}" for i in range(500)))
    rows = [tuple(pick.choice([None, "OTHER", "rare", *kept]) for _ in names) for _ in range(40)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in names)).withColumn("n", F.lit(5))
    decisions = [ColumnDecision(c, i, "string", "category", "string", kept_values=kept, n_other=1) for i, c in enumerate(names)]
    plan = ReductionPlan((*decisions, ColumnDecision("n", 1_400, "int", "tinyint", "tinyint")), 40)
    reduced = RD.apply_plan(df, plan)
    want = [tuple(v if v in set(kept) else "OTHER" for v in r) + (5,) for r in rows]
    assert sorted(map(tuple, reduced.collect())) == sorted(want)
    assert reduced.columns == [*names, "n"] and reduced.schema["c 7"].metadata["tablewright.kind"] == "category"
    assert reduced._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    few = ReductionPlan((*decisions[:3], plan.decisions[-1]), 40)
    small = df.select(*[f"`{c}`" for c in names[:3]], "n")
    literal = RD.apply_plan(small, few).collect()
    monkeypatch.setattr(RD, "MOST_LITERALS", 0)
    assert sorted(RD.apply_plan(small, few).collect()) == sorted(literal)


def test_wide_lookups_take_fewer_rows_at_once(spark, monkeypatch):
    monkeypatch.setattr(RD, "MOST_LITERALS", 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    names = [f"c{i}" for i in range(500)]
    plan = ReductionPlan(tuple(ColumnDecision(c, i, "string", "category", "string", kept_values=("a",), n_other=0) for i, c in enumerate(names)), 1)
    RD.apply_plan(spark.range(1).selectExpr(*[f"'a' AS {c}" for c in names]), plan)
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) * len(names) <= 500_000
