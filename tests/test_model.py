"""The role-based logistic regression against a Newton solve of the same objective in NumPy."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq

from tablewright.jobs import modelling


def _design(df, continuous, categorical):
    cols, names = [], []
    for c in continuous:
        x = df[c].astype(float).to_numpy()
        sd = x.std()
        cols.append((x - x.mean()) / (sd if sd else 1.0))
        names.append(c)
    for c in categorical:
        s = df[c]
        present = s[s.notna()]
        levels = sorted(present.unique().tolist())
        for v in levels:
            cols.append((s == v).to_numpy(dtype=float))
            names.append(f"{c}={int(v) if isinstance(v, float) and v.is_integer() else v}")
        if s.isna().any():
            cols.append(s.isna().to_numpy(dtype=float))
            names.append(f"{c}=NULL")
    return np.column_stack(cols), names


def _newton(x, y, iters=50):
    n, k = x.shape
    a = np.column_stack([x, np.ones(n)])
    w = np.zeros(k + 1)
    pen = np.ones(k + 1)
    pen[-1] = 0.0  # the intercept is not penalised
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(a @ w)))
        grad = a.T @ (p - y) + pen * w
        hess = (a * (p * (1 - p))[:, None]).T @ a + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_coefficients_match_newton(spark, sf001):
    model = modelling.fit_training_model(spark, sf001)
    df = pq.read_table(os.path.join(sf001, "train_rows.parquet")).to_pandas()
    x, names = _design(df, model.continuous, model.categorical)
    assert names == model.feature_names
    w = _newton(x, df["target"].to_numpy(dtype=float))
    got = dict(model.coefficients())
    for name, value in zip(names + ["(intercept)"], w):
        assert math.isclose(got[name], value, abs_tol=2e-4), name


def test_scores_are_probabilities(spark, sf001):
    rows = modelling.score_role_logistic(spark, sf001).collect()
    assert len(rows) == pq.read_metadata(os.path.join(sf001, "score_rows.parquet")).num_rows
    assert all(0.0 < r.probability < 1.0 and r.prediction == int(r.probability > 0.5) for r in rows)


def test_scoring_uses_the_saved_training_model(spark, sf001):
    coefs = {r.feature: r.coefficient for r in modelling.train_role_logistic(spark, sf001).collect()}
    saved = modelling._saved_model(modelling._model_home(spark, sf001))
    assert saved is not None and dict(saved.coefficients()) == coefs
    scored = modelling.score_role_logistic(spark, sf001)
    assert scored.count() == pq.read_metadata(os.path.join(sf001, "score_rows.parquet")).num_rows
