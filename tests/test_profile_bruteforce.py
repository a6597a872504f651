"""Profile queries against a plain-Python count over every row of the wide table."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablewright.jobs import profiling, reduction, roles


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if isinstance(v, float):
        return v + 0.0
    if isinstance(v, list):
        return tuple(_key(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _key(x)) for k, x in v.items()))
    return v


def brute_profile(path: str) -> dict:
    table = pq.read_table(path)
    out = {}
    for pos, name in enumerate(table.column_names):
        values = table.column(name).to_pylist()
        present = [_key(v) for v in values if not _missing(v)]
        counts = Counter(present)
        nums = [v for v in present if isinstance(v, (int, float)) and not isinstance(v, bool)]
        out[name] = {
            "position": pos,
            "n_rows": len(values),
            "n_missing": len(values) - len(present),
            "n_distinct": len(counts),
            "mode_count": max(counts.values()) if counts else 0,
            "min": min(nums) if nums else None,
            "max": max(nums) if nums else None,
        }
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, brute_profile(os.path.join(tables_dir, "features_wide.parquet"))


def test_profile_table(spark, case):
    tables_dir, want = case
    rows = profiling.profile_table(spark, tables_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[r.column_name]
        assert (r.n_rows, r.n_missing, r.n_distinct, r.mode_count) == (w["n_rows"], w["n_missing"], w["n_distinct"], w["mode_count"]), r.column_name
        if r.spark_type in ("bigint", "int", "double"):
            assert r.min_value == (float(w["min"]) if w["min"] is not None else None), r.column_name
            assert r.max_value == (float(w["max"]) if w["max"] is not None else None), r.column_name


def test_null_profile(spark, case):
    tables_dir, want = case
    for r in profiling.null_profile(spark, tables_dir).collect():
        w = want[r.column_name]
        assert r.position == w["position"]
        assert r.n_missing + r.n_present == r.n_rows == w["n_rows"]
        assert r.missing_frac == w["n_missing"] / w["n_rows"]


def test_distinct_and_mode(spark, case):
    tables_dir, want = case
    for r in profiling.distinct_profile(spark, tables_dir).collect():
        w = want[r.column_name]
        assert r.n_distinct == w["n_distinct"]
        present = w["n_rows"] - w["n_missing"]
        assert r.ratio_present == (w["n_distinct"] / present if present else None)
    for r in profiling.modal_frequency(spark, tables_dir).collect():
        assert r.mode_count == want[r.column_name]["mode_count"]


def test_numeric_range_integers_exact(spark, case):
    tables_dir, want = case
    for r in profiling.numeric_range(spark, tables_dir).collect():
        w = want[r.column_name]
        if r.is_integer:
            assert (r.min_int, r.max_int) == (w["min"], w["max"])
            assert r.min_double is None and r.max_double is None
        else:
            assert (r.min_double, r.max_double) == (w["min"], w["max"])


def test_mostly_missing_threshold(spark, case):
    tables_dir, want = case
    got = {r.column_name for r in reduction.drop_mostly_missing(spark, tables_dir).collect()}
    assert got == {c for c, w in want.items() if w["n_rows"] and w["n_missing"] / w["n_rows"] >= 0.98}


def test_roles_constant_and_uniqueness(spark, case):
    tables_dir, want = case
    constants = {r.column_name for r in roles.detect_constant(spark, tables_dir).collect()}
    assert constants == {c for c, w in want.items() if w["n_distinct"] <= 1 and c != "y"}
    for r in roles.detect_id_by_uniqueness(spark, tables_dir).collect():
        w = want[r.column_name]
        nn = w["n_rows"] - w["n_missing"]
        assert r.id_by_uniqueness == (nn > 0 and w["n_distinct"] >= 0.98 * nn)
