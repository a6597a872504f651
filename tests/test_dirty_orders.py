"""The dirty-orders table: every rule's boundary on one table built from ``orders``.

Each column sits on or beside a threshold (exactly 0.98 missing, a mode of
exactly 0.995, a distinct ratio of exactly 0.10, integer ranges on the tinyint
bounds), so the expected decisions below pin the rules down exactly.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.operators import roles as R
from tablewright.plans.reduction import CHUNKED, DEFAULT, SAMPLED

DIRTY_ORDERS_SQL = """
SELECT
  o_orderkey AS id,
  o_custkey AS cust_id,
  o_totalprice AS price,
  CAST(o_orderkey % 4000 AS DOUBLE) / 8 AS amount,
  o_orderdate AS order_ts,
  o_orderstatus AS status,
  CASE WHEN o_orderkey % 50 = 0 THEN o_orderkey % 7 END AS mostly_null,
  CASE WHEN o_orderkey % 40 = 0 THEN o_orderkey % 7 END AS sparse_kept,
  CASE WHEN o_orderkey % 200 = 0 THEN 'b' ELSE 'a' END AS near_const,
  CASE WHEN o_orderkey % 2 = 0 THEN 'x' END AS const_half_null,
  CAST(7 AS BIGINT) AS const_num,
  CASE o_orderkey % 5 WHEN 0 THEN 'true' WHEN 1 THEN 'False' WHEN 2 THEN '1' WHEN 3 THEN '0' END AS flag_str,
  CASE WHEN o_orderkey % 2 = 0 THEN 'TRUE' ELSE 'FALSE' END AS flag_upper,
  o_orderkey % 256 - 128 AS i8_edge,
  o_orderkey % 256 AS u8_edge,
  o_orderkey * 1000000 AS big,
  CASE WHEN o_orderkey % 97 = 0 THEN NULL
       WHEN o_orderkey % 10 > 0 THEN 'head_' || CAST(o_orderkey % 3 AS STRING)
       ELSE 'tail_' || CAST(o_orderkey % 400 AS STRING) END AS long_tail,
  'note ' || CAST(o_custkey AS STRING) AS note,
  CAST(CASE WHEN o_orderkey % 4000 + (o_custkey % 7) * 400 > 3400 THEN 1 ELSE 0 END AS BIGINT) AS y
FROM orders
"""

# (column, nulls, distinct, mode count, default reduction, role)
EXPECTED = [
    ("id", 0, 15000, 1, "smallint", "drop"),
    ("cust_id", 0, 1500, 25, "smallint", "high_card_cat"),
    ("price", 0, 14999, 2, "float", "drop"),
    ("amount", 0, 4000, 4, "float", "continuous"),
    ("order_ts", 0, 2399, 16, "keep", "datetime"),
    ("status", 0, 3, 5088, "category", "categorical"),
    ("mostly_null", 14700, 7, 43, "drop_mostly_missing", "categorical"),
    ("sparse_kept", 14625, 7, 54, "tinyint", "categorical"),
    ("near_const", 0, 2, 14925, "drop_near_constant", "categorical"),
    ("const_half_null", 7500, 1, 7500, "drop_near_constant", None),
    ("const_num", 0, 1, 15000, "drop_near_constant", None),
    ("flag_str", 3000, 4, 3000, "category", "categorical"),
    ("flag_upper", 0, 2, 7500, "category", "categorical"),
    ("i8_edge", 0, 256, 59, "tinyint", "high_card_cat"),
    ("u8_edge", 0, 256, 59, "smallint", "high_card_cat"),
    ("big", 0, 15000, 1, "bigint", "drop"),
    ("long_tail", 155, 43, 4454, "category", "categorical"),
    ("note", 0, 1500, 25, "keep", "high_card_cat"),
    ("y", 0, 2, 8694, "tinyint", None),
]


@pytest.fixture(scope="module")
def dirty(spark, sf001):
    spark.read.parquet(os.path.join(sf001, "orders.parquet")).createOrReplaceTempView("orders")
    return spark.sql(DIRTY_ORDERS_SQL)


@pytest.fixture(scope="module")
def dirty_profile(dirty):
    return P.profile(dirty)


def test_profile_counts(dirty_profile):
    st = {r.column_name: r for r in dirty_profile.stats.collect()}
    for name, nulls, distinct, mode, _, _ in EXPECTED:
        r = st[name]
        assert (r.n_missing, r.n_distinct, r.mode_count) == (nulls, distinct, mode), name
        assert r.n_rows == 15000


def test_default_plan(dirty_profile):
    plan = RD.fit_plan(dirty_profile, DEFAULT)
    got = {d.column_name: d.action for d in plan.decisions}
    assert got == {name: action for name, _, _, _, action, _ in EXPECTED}
    # flag_str is text with the six boolean spellings, but typed input gets no boolean step.
    long_tail = plan.decision("long_tail")
    assert long_tail.kept_values == ("head_0", "head_1", "head_2")
    assert long_tail.levels == ("OTHER", "head_0", "head_1", "head_2")


def test_bucketed_long_tail(spark, dirty, dirty_profile):
    plan = RD.fit_plan(dirty_profile, DEFAULT)
    out = RD.apply_plan(dirty, plan)
    counts = {r.long_tail: r["count"] for r in out.groupBy("long_tail").count().collect()}
    assert counts == {"head_0": 4454, "head_1": 4453, "head_2": 4454, "OTHER": 1639}
    assert out.count() == 15000
    meta = out.schema["long_tail"].metadata
    assert meta["tablewright.levels"] == ["OTHER", "head_0", "head_1", "head_2"]


def test_roles(dirty_profile):
    roles = R.role_frame(dirty_profile.stats, "y").collect()
    kinds = {r.column_name: (r.kind if r.in_summary else None) for r in roles}
    assert kinds == {name: role for name, _, _, _, _, role in EXPECTED if name != "y"}
    info = R.infer_roles(dirty_profile, "y")
    assert "const_num" in info.id_like_or_constant and "const_half_null" in info.id_like_or_constant
    assert info.continuous == ["amount"]


def test_boolean_presets(dirty_profile):
    exact = {d.column_name: d.action for d in RD.fit_plan(dirty_profile, DEFAULT.with_booleans("exact")).decisions}
    assert exact["flag_str"] == "boolean" and exact["flag_upper"] == "category"
    ci = {d.column_name: d.action for d in RD.fit_plan(dirty_profile, DEFAULT.with_booleans("ci")).decisions}
    assert ci["flag_upper"] == "boolean"


def test_sampled_preset_unsigned(dirty_profile):
    plan = RD.fit_plan(dirty_profile, SAMPLED)
    assert plan.decision("u8_edge").unsigned_class == "UInt8"
    assert plan.decision("u8_edge").out_type == "smallint"
    assert plan.decision("i8_edge").unsigned_class is None


def test_chunked_keeps_numeric_constant(spark, dirty_profile):
    sample = dirty_profile.stats.select(
        "position", F.col("n_rows").alias("sample_rows"), F.col("n_distinct").alias("sample_distinct")
    )
    plan = RD.fit_plan(dirty_profile, CHUNKED, sample)
    assert plan.decision("const_num").action == "tinyint"
    assert plan.decision("near_const").action == "drop_near_constant"
    # Text mode / all rows: a half-NULL constant covers only half the rows, so it is kept as a category.
    assert plan.decision("const_half_null").action == "category"


def test_plan_json_round_trip(spark, dirty_profile, tmp_out):
    plan = RD.fit_plan(dirty_profile, DEFAULT)
    path = os.path.join(tmp_out, "plan")
    plan.save(spark, path)
    again = type(plan).load(spark, path)
    assert again == plan
