"""Sparse features, cross-validation and gaps in training data, against values computed without Spark."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tablewright.jobs import modelling
from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.operators.validation import cross_validate, ranked_auc
from tests.test_model import _newton


def dense(row) -> list[float]:
    out = [0.0] * row.size
    for i, v in zip(row.indices, row["values"]):
        out[i] = v
    return out


def same(a, b) -> bool:
    return len(a) == len(b) and all(x == y or (math.isnan(x) and math.isnan(y)) for x, y in zip(a, b))


def test_sparse_rows_of_the_wide_table(spark, sf001):
    matrix = modelling.wide_feature_matrix(spark, sf001)
    got = matrix.rows.collect()
    wide = spark.read.parquet(f"{sf001}/features_wide.parquet")
    plan = RD.fit_plan(P.profile(wide))
    source = wide.toPandas()
    skip = {"id", "user_id", "account", "y"}
    expected, names = [], []
    for d in plan.decisions:
        if d.action in ("tinyint", "smallint", "int", "bigint", "float") or (d.action == "keep" and d.in_type in ("boolean", "double")):
            if d.column_name not in skip:
                values = source[d.column_name].to_numpy(dtype=float, na_value=np.nan)
                expected.append(values.astype(np.float32).astype(float) if d.action == "float" else values)
                names.append(d.column_name)
    for d in plan.decisions:
        if d.action == "category":
            written = source[d.column_name].where(source[d.column_name].isin(d.kept_values), "OTHER")
            for level in sorted(written.unique())[1:]:
                expected.append((written == level).to_numpy(dtype=float))
                names.append(f"{d.column_name}_{level}")
    assert names == matrix.names
    want = sorted(zip(source["id"].tolist(), np.column_stack(expected).tolist()), key=lambda r: (r[0], str(r[1])))
    found = sorted(((r.id, dense(r)) for r in got), key=lambda r: (r[0], str(r[1])))
    assert len(found) == len(want) and all(a[0] == b[0] and same(a[1], b[1]) for a, b in zip(found, want))
    assert all(list(r.indices) == sorted(set(r.indices)) and 0.0 not in r["values"] and r.size == len(names) for r in got)


@pytest.mark.parametrize("values", [4, 10_000])
def test_auc_equals_all_pairs(spark, values):
    pick = random.Random(values)
    rows = [(g, pick.randrange(2), pick.randrange(values) / 7) for g in (1, 2) for _ in range(700)] + [(3, 1, 0.5)]
    got = {r.g: r.auc for r in ranked_auc(spark.createDataFrame(rows, "g int, y int, s double"), "g", "y", "s").collect()}
    for g in (1, 2):
        ones, zeros = (np.array([s for h, y, s in rows if h == g and y == label]) for label in (1, 0))
        wins = (ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2
        assert math.isclose(got[g], wins, rel_tol=1e-12)
    assert got[3] is None


def made_up_records(pick: random.Random, n: int):
    """Made-up training rows with gaps, an infinite value and a level that only one fold has."""
    for i in range(n):
        x = pick.gauss(0, 3)
        y = int(pick.random() < 1 / (1 + math.exp(-x)))
        kind = "rare" if i == 7 else pick.choice(["a", "b", None])
        yield i, y, pick.choice([x, x, x, x, None, math.nan]) if i != 11 else math.inf, kind


def test_cross_validation_equals_numpy(spark, tmp_out):
    rows = list(made_up_records(random.Random(8), 400))
    df = spark.createDataFrame(rows, "id long, y int, x double, kind string").repartition(3)
    got = {r.fold: r for r in cross_validate(df, "y", "id", ["x"], ["kind"], tmp_out).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for fold, r in got.items():
        train, test = [t for t in rows if t[0] % 5 != fold], [t for t in rows if t[0] % 5 == fold]
        finite = np.array([t[2] for t in train if t[2] is not None and math.isfinite(t[2])])
        levels = sorted({t[3] for t in train if t[3]}) + [None]

        def encode(part):
            x = [(t[2] - finite.mean()) / finite.std() if t[2] is not None and math.isfinite(t[2]) else 0.0 for t in part]
            return np.column_stack([x, *[[float(t[3] == v) for t in part] for v in levels]])

        w = _newton(encode(train), np.array([t[1] for t in train], float))
        p, y = 1 / (1 + np.exp(-(encode(test) @ w[:-1] + w[-1]))), np.array([t[1] for t in test])
        pairs = p[y == 1][:, None] - p[y == 0]
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert math.isclose(r.auc, (pairs > 1e-9).mean() + (abs(pairs) <= 1e-9).mean() / 2, abs_tol=2e-3)
        assert math.isclose(r.log_loss, -np.log(np.where(y == 1, p, 1 - p)).mean(), abs_tol=1e-4)
