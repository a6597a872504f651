"""Reduction loses nothing outside its stated rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.operators.screen import screened_profile
from tablewright.plans.reduction import DEFAULT, ReductionSettings


def test_screen_follows_the_settings(spark):
    df = spark.range(20_000).select(F.concat(F.lit("v"), F.col("id") % 600).alias("level"), F.col("id").alias("n"))
    settings = ReductionSettings(low_card_fraction=0.05, min_count=10, top_k=1000)
    plan = RD.fit_plan(screened_profile(df, settings=settings), settings)
    assert plan == RD.fit_plan(P.profile(df), settings)
    assert len(plan.decision("level").kept_values) == 600
    with pytest.raises(ValueError, match="screened for other thresholds"):
        RD.fit_plan(screened_profile(df), settings)


def test_large_decimal_ids_are_distinct(spark):
    df = spark.range(1000).select((F.lit("12345678901234567890000").cast("decimal(30,0)") + F.col("id")).cast("decimal(30,0)").alias("id"))
    prof = P.profile(df)
    row = prof.stats.collect()[0]
    assert (row.n_distinct, row.mode_count, row.n_values_not_bool) == (1000, 1, 0)
    assert row.min_double == pytest.approx(1.2345678901234567e22)
    assert RD.fit_plan(prof).decision("id").action == "keep"


def test_float_overflow_on_new_data(spark):
    plan = RD.fit_plan(spark.range(100).select((F.col("id") / 7).alias("x")), DEFAULT)
    new = spark.createDataFrame([(1e300,), (float("inf"),), (float("nan"),), (0.5,), (None,)], "x double")
    got = [r.x for r in RD.apply_plan(new, plan, "null").collect()]
    assert got[0] is None and got[1] == float("inf") and got[2] != got[2] and got[3:] == [0.5, None]
    assert RD.apply_plan(new, plan, "keep").first().x == 1e300
    with pytest.raises(Exception, match="planned float range in column x"):
        RD.apply_plan(new, plan).collect()


def _write_csv(path: str, lines: list[str]) -> str:
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path
