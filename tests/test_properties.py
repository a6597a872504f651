"""Property tests: reduction keeps rows and integer values, plans do not depend on partitioning, merged profiles equal the whole."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.plans.reduction import DEFAULT, ReductionSettings

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=-40000, max_value=40000)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "c", "OTHER", "", " a"])),
        st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32)),
    ),
    min_size=0,
    max_size=60,
)
SCHEMA = "i BIGINT, s STRING, f DOUBLE"
LOOSE = ReductionSettings(low_card_fraction=0.5, min_count=2)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(ROWS)
def test_reduction_keeps_rows_and_integers(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    plan = RD.fit_plan(df, LOOSE)
    if all(d.dropped for d in plan.decisions):
        return
    out = RD.apply_plan(df, plan)
    assert out.count() == len(rows)
    if "i" in out.columns:
        assert sorted((r.i is None, r.i or 0) for r in out.collect()) == sorted((v is None, v or 0) for v, _, _ in rows)


@SLOW
@given(ROWS)
def test_plan_independent_of_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    one = RD.fit_plan(df.repartition(1), DEFAULT)
    many = RD.fit_plan(df.repartition(7), DEFAULT)
    assert one == many


@SLOW
@given(ROWS, st.integers(min_value=0, max_value=60))
def test_merged_profiles_equal_whole(spark, rows, cut):
    df = spark.createDataFrame(rows, SCHEMA)
    infos = P.profile(df).infos
    left = spark.createDataFrame(rows[:cut], SCHEMA)
    right = spark.createDataFrame(rows[cut:], SCHEMA)
    merged = P.merge_value_tables([P.value_table(left, infos), P.value_table(right, infos)])
    whole = P.value_table(df, infos)
    assert sorted(((r.pos, r.l, r.d, r.s, r.n) for r in merged.collect()), key=str) == sorted(
        ((r.pos, r.l, r.d, r.s, r.n) for r in whole.collect()), key=str)
