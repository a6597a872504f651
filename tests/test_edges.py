"""Boundary fixtures built in the tests: integer limits, float edges, boolean spellings, ties, odd names, empty tables."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.operators import roles as R
from tablewright.plans.reduction import CHUNKED, DEFAULT, SAMPLED, ReductionSettings

NO_DROPS = ReductionSettings(missing_threshold=None, constant_threshold=None)

# (column, low, high, signed type, unsigned class)
INT_BOUNDS = [
    ("i8", -128, 127, "tinyint", None),
    ("i8_past", -129, 127, "smallint", None),
    ("u8", 0, 255, "smallint", "UInt8"),
    ("u8_past", 0, 256, "smallint", "UInt16"),
    ("i16", -32768, 32767, "smallint", None),
    ("i16_past", -32768, 32768, "int", None),
    ("u16", 0, 65535, "int", "UInt16"),
    ("u16_past", 0, 65536, "int", "UInt32"),
    ("i32", -2147483648, 2147483647, "int", None),
    ("i32_past", -2147483649, 2147483647, "bigint", None),
    ("u32", 0, 4294967295, "bigint", "UInt32"),
    ("u32_past", 0, 4294967296, "bigint", "UInt64"),
    ("i64", -9223372036854775808, 9223372036854775807, "bigint", None),
]


@pytest.fixture(scope="module")
def int_bounds(spark):
    cols = [name for name, *_ in INT_BOUNDS] + ["all_null"]
    rows = [tuple(lo for _, lo, *_ in INT_BOUNDS) + (None,), tuple(hi for _, _, hi, *_ in INT_BOUNDS) + (None,)]
    schema = ", ".join(f"{c} BIGINT" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_integer_narrowing(int_bounds):
    plan = RD.fit_plan(P.profile(int_bounds), NO_DROPS)
    for name, _, _, signed, _ in INT_BOUNDS:
        assert plan.decision(name).action == signed, name
    assert plan.decision("all_null").action == "bigint"


def test_unsigned_classes(int_bounds):
    plan = RD.fit_plan(P.profile(int_bounds), ReductionSettings(
        missing_threshold=None, constant_threshold=None, unsigned=True, all_missing_integer="keep"))
    for name, _, _, signed, uclass in INT_BOUNDS:
        d = plan.decision(name)
        assert (d.out_type, d.unsigned_class) == (signed, uclass), name
    assert plan.decision("all_null").action == "keep"
    assert plan.decision("all_null").unsigned_class is None


def test_narrowed_values_unchanged(int_bounds):
    plan = RD.fit_plan(P.profile(int_bounds), NO_DROPS)
    out = RD.apply_plan(int_bounds, plan)
    before = sorted(tuple(r) for r in int_bounds.collect())
    after = sorted(tuple(r) for r in out.collect())
    assert before == after


def test_overflow_on_new_data(spark, int_bounds):
    plan = RD.fit_plan(P.profile(int_bounds), NO_DROPS)
    new = spark.createDataFrame([(300,)], "i8 BIGINT")
    assert RD.apply_plan(new, plan, on_overflow="null").collect()[0].i8 is None
    with pytest.raises(Exception):
        RD.apply_plan(new, plan).collect()


def test_float_edges(spark):
    rows = [(float("nan"), 1.0), (float("inf"), 2.0), (float("-inf"), 3.0), (-0.0, 4.0), (0.0, 1e300),
            (16777217.0, None), (None, 5.0)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE")
    st = {r.column_name: r for r in P.profile(df).stats.collect()}
    assert st["a"].n_missing == 2 and st["a"].n_distinct == 4  # NaN and NULL missing; -0.0 equals 0.0
    assert st["a"].max_double == math.inf and st["a"].min_double == -math.inf
    assert st["a"].max_abs_finite == 16777217.0
    plan = RD.fit_plan(P.profile(df), NO_DROPS)
    assert plan.decision("a").action == "float"
    assert plan.decision("b").action == "keep"  # 1e300 would overflow single precision
    out = RD.apply_plan(df, plan).collect()
    assert math.isnan(out[0].a) and out[1].a == math.inf and out[5].a == 16777216.0 and out[6].a is None


def test_boolean_spellings(spark):
    rows = [("True", "TRUE", " true", "yes"), ("false", "False", "false", "no"), ("1", "0", "1", None),
            ("0", None, "0", "yes"), (None, "fAlSe", None, "no")]
    df = spark.createDataFrame(rows, "exact STRING, mixed STRING, padded STRING, words STRING")
    any_text = ReductionSettings(missing_threshold=None, constant_threshold=None, low_card_fraction=1.0)
    exact = RD.fit_plan(P.profile(df), any_text.with_booleans("exact"))
    assert [exact.decision(c).action for c in df.columns] == ["boolean", "category", "category", "category"]
    ci = RD.fit_plan(P.profile(df), any_text.with_booleans("ci"))
    assert [ci.decision(c).action for c in df.columns] == ["boolean", "boolean", "category", "category"]
    out = RD.apply_plan(df, ci).collect()
    assert [r.mixed for r in out] == [True, False, False, None, False]
    assert [r.exact for r in out] == [True, False, True, False, None]


def test_category_ties_and_min_count(spark):
    values = ["a"] * 60 + ["b"] * 60 + ["c"] * 60 + ["x"] * 50 + ["y"] * 49 + ["OTHER"] * 55 + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    prof = P.profile(df)
    top = {r.value: r.rank for r in P.top_values(prof.values, None, k=3, min_count=50).collect()}
    assert top == {"a": 1, "b": 2, "c": 3}  # three-way tie broken by value
    plan = RD.fit_plan(prof, ReductionSettings(low_card_fraction=0.5, top_k=500, min_count=50))
    d = plan.decision("v")
    assert d.kept_values == ("OTHER", "a", "b", "c", "x")
    counts = {r.v: r["count"] for r in RD.apply_plan(df, plan).groupBy("v").count().collect()}
    assert counts == {"a": 60, "b": 60, "c": 60, "x": 50, "OTHER": 55 + 49 + 3}


def test_single_commonest_when_none_reaches_min_count(spark):
    df = spark.createDataFrame([("p",), ("p",), ("q",)] * 3, "v STRING")
    top = P.top_values(P.profile(df).values, None).collect()
    assert [(r.value, r.n, r.rank) for r in top] == [("p", 6, 1)]


def test_odd_names(spark):
    # Names with spaces, dots, dashes and a backtick, as headers sometimes have.
    df = spark.createDataFrame([(1, 2, 3, "a", "b"), (4, 5, 6, "c", "d")], ["User ID", "user_id", "user.id", "e-mail", "we`ird"])
    st = {r.column_name: r for r in P.profile(df).stats.collect()}
    assert set(st) == set(df.columns) and all(r.n_rows == 2 for r in st.values())
    roles = {r.column_name: r.matched for r in R.role_frame(P.profile(df).stats).collect()}
    assert roles == {"User ID": "id", "user_id": None, "user.id": "id", "e-mail": None, "we`ird": None}
    out = RD.apply_plan(df, RD.fit_plan(P.profile(df), NO_DROPS))
    assert out.columns == df.columns and out.count() == 2


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "a BIGINT, b STRING, c DOUBLE")
    st = P.profile(empty).stats.collect()
    assert all((r.n_rows, r.n_missing, r.n_distinct, r.mode_count) == (0, 0, 0, 0) for r in st)
    plan = RD.fit_plan(P.profile(empty), DEFAULT)
    assert not any(d.dropped for d in plan.decisions)
    chunked = RD.fit_plan(P.profile(empty), CHUNKED, P.profile(empty).stats.select(
        "position", F.col("n_rows").alias("sample_rows"), F.col("n_distinct").alias("sample_distinct")))
    assert all(d.action == "drop_mostly_missing" for d in chunked.decisions)
    with pytest.raises(ValueError):
        RD.apply_plan(empty, chunked)
    one = spark.createDataFrame([(1, "x", 2.5)], "a BIGINT, b STRING, c DOUBLE")
    summary = R.role_frame(P.profile(one).stats).collect()
    assert all(r.is_constant for r in summary)


def test_sampled_counts_null_as_category_value(spark):
    # 100 rows, one present value plus NULLs: distinct 1 (2 with NULL) over 100 rows.
    rows = [("a",)] * 60 + [(None,)] * 40 + [("b",)] * 0
    df = spark.createDataFrame(rows, "v STRING")
    base = ReductionSettings(missing_threshold=None, constant_threshold=None, low_card_fraction=0.015)
    assert RD.fit_plan(P.profile(df), base).decision("v").action == "category"
    with_null = ReductionSettings(missing_threshold=None, constant_threshold=None, low_card_fraction=0.015,
                                  category_counts_null=True)
    assert RD.fit_plan(P.profile(df), with_null).decision("v").action == "keep"


def test_kept_values_with_quotes_and_control_characters(spark):
    # Made-up category texts that need escaping inside a SQL literal.
    texts = ["it's", "back\\slash", "new\nline", "tab\there", "ünïcödé", "quote\"d", "nul\x01l"]
    rows = [(t,) for t in texts for _ in range(60)] + [("rare",)]
    df = spark.createDataFrame(rows, "v STRING")
    plan = RD.fit_plan(P.profile(df), ReductionSettings(low_card_fraction=0.5))
    assert set(plan.decision("v").kept_values) == set(texts)
    counts = {r.v: r["count"] for r in RD.apply_plan(df, plan).groupBy("v").count().collect()}
    assert counts == {**{t: 60 for t in texts}, "OTHER": 1}


def test_integral_doubles_opt_in(spark):
    rows = [(1.0, 1.5), (300.0, 2.0), (float("nan"), 3.0), (None, None), (-0.0, 4.0)]
    df = spark.createDataFrame(rows, "whole DOUBLE, frac DOUBLE")
    prof = P.profile(df)
    assert RD.fit_plan(prof, NO_DROPS).decision("whole").action == "float"
    opted = ReductionSettings(missing_threshold=None, constant_threshold=None, integral_doubles=True)
    plan = RD.fit_plan(prof, opted)
    assert plan.decision("whole").action == "smallint" and plan.decision("frac").action == "float"
    out = RD.apply_plan(df, plan).collect()
    assert [r.whole for r in out] == [1, 300, None, None, 0]
    assert dict(RD.apply_plan(df, plan).dtypes)["whole"] == "smallint"


def test_other_types_profile_and_roles(spark):
    import datetime as dt
    from decimal import Decimal

    rows = [
        (dt.date(2024, 1, 1), Decimal("1.50"), dt.datetime(2024, 1, 1, 12, 0), bytearray(b"ab"), {"k": 1}),
        (dt.date(2024, 1, 2), Decimal("2.25"), dt.datetime(2024, 1, 2, 12, 0), bytearray(b"ab"), {"k": 2}),
        (dt.date(2024, 1, 2), None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "d DATE, m DECIMAL(10,2), t TIMESTAMP, b BINARY, mp MAP<STRING,INT>")
    st = {r.column_name: r for r in P.profile(df).stats.collect()}
    assert (st["d"].n_distinct, st["d"].mode_count) == (2, 2)
    assert (st["m"].n_distinct, st["m"].min_double, st["m"].max_double) == (2, 1.5, 2.25)
    assert (st["t"].n_missing, st["t"].n_distinct) == (1, 2)
    assert (st["b"].n_distinct, st["b"].n_missing) == (1, 1)
    assert (st["mp"].n_distinct, st["mp"].n_missing) == (2, 1)
    kinds = {r.column_name: r.kind for r in R.role_frame(P.profile(df).stats).collect() if r.in_summary}
    assert kinds["d"] == "datetime"  # two values in three present rows: not nearly unique
    assert kinds["m"] == "drop"  # two values in two present rows: ID-like by uniqueness
    plan = RD.fit_plan(P.profile(df), NO_DROPS)
    assert plan.decision("m").action == "keep" and plan.decision("d").action == "keep"
    assert RD.apply_plan(df, plan).count() == 3


def test_nested_values_are_compared_by_value(spark):
    schema = "a array<double>, s struct<x: float, y: array<double>>, m map<string, double>"
    rows = [([0.0], (0.0, [1.0, -0.0]), {"p": 0.0, "q": 1.0}), ([-0.0], (-0.0, [1.0, 0.0]), {"q": 1.0, "p": -0.0}), ([None], (None, None), {}), (None, None, None)]
    stats = {r.column_name: r for r in P.profile(spark.createDataFrame(rows, schema)).stats.collect()}
    assert {c: (r.n_distinct, r.n_missing, r.mode_count) for c, r in stats.items()} == {c: (2, 1, 2) for c in "asm"}


def test_long_texts_travel_as_digests(spark):
    long = ["é" * 200 + "a", "é" * 200 + "b", "z" * 256, "z" * 257]
    df = spark.createDataFrame([(v,) for v in long for _ in range(60)] + [("rare" * 100,)], "t string")
    prof = P.profile(df, shorten=True)
    assert max(len(r.s.encode()) for r in prof.values.collect()) <= 2 * 128 + 33
    assert prof.stats.first() == P.profile(df).stats.first()
    settings = replace(DEFAULT, low_card_fraction=0.5)
    plan = RD.fit_plan(prof, settings)
    assert plan == RD.fit_plan(P.profile(df), settings) and plan.decisions[0].kept_values == tuple(sorted(long))
