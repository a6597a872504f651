"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import profiling


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    exact = {r.column_name: r.n_distinct for r in profiling.distinct_profile(spark, tables_dir).collect()}
    approx = {r.column_name: r.n_distinct_approx for r in profiling.approx_distinct_profile(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for name, n in exact.items():
        if n <= 1:
            assert approx[name] == n, name
        else:
            assert abs(approx[name] - n) <= 0.05 * n, name


def test_frequent_values_within_bounds(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "event_log.parquet"))
    rows = events.count()
    got = profiling.approx_top_categories(spark, sf001).collect()
    for column in ("page", "user_id"):
        exact = {r.v: r["count"] for r in events.select(F.col(column).cast("string").alias("v"))
                 .filter("v IS NOT NULL").groupBy("v").count().collect()}
        reported = {r.value: r.n_approx for r in got if r.column_name == column}
        assert 0 < len(reported) <= 10
        for value, n in reported.items():
            assert abs(n - exact[value]) <= 0.005 * rows
        tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
        must = {v for v, n in exact.items() if n > tenth + 0.01 * rows}
        assert must <= set(reported)
    assert "42" in {r.value for r in got if r.column_name == "user_id"}
