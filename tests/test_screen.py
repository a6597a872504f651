"""Screened profiling: same decisions as the exact profile, fewer columns counted exactly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.operators import roles as R
from tablewright.operators.screen import screened_profile


@pytest.mark.parametrize("folder,table", [("sf0.01", "features_wide"), ("odd", "features_wide"), ("sf0.1", "features_wide"),
                                          ("sf0.01", "event_log"), ("sf0.01", "train_rows")])
def test_screened_decisions_equal_exact(spark, data_root, folder, table):
    df = spark.read.parquet(os.path.join(data_root, folder, f"{table}.parquet"))
    exact, screened = P.profile(df), screened_profile(df)
    assert RD.fit_plan(screened) == RD.fit_plan(exact)
    ex = {r.column_name: (r.kind, r.reason, r.in_summary) for r in R.role_frame(exact.stats, "y").collect()}
    sc = {r.column_name: (r.kind, r.reason, r.in_summary) for r in R.role_frame(screened.stats, "y").collect()}
    assert sc == ex


def test_screen_skips_spread_out_columns(spark):
    df = spark.range(20000).select(
        (F.col("id") % 7).alias("low"),
        (F.col("id") % 9000).cast("double").alias("spread"),
        F.col("id").alias("unique"),
    )
    prof = screened_profile(df)
    exact = {r.column_name: r.exact for r in prof.stats.collect()}
    assert exact == {"low": True, "spread": False, "unique": True}
    st = {r.column_name: r for r in prof.stats.collect()}
    assert abs(st["spread"].n_distinct - 9000) <= 0.05 * 9000 and st["spread"].mode_count is None
    assert st["spread"].min_double == 0.0 and st["spread"].max_double == 8999.0
