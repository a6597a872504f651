"""Writing Parquet, projecting columns, samples of violations and dummies, each against the source table."""

from __future__ import annotations

import pandas as pd

from tablewright.jobs import checks, modelling, reduction, roles


def test_written_files_hold_every_row(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/features_wide.parquet").count()
    files = reduction.parquet_write(spark, sf0001).collect()
    assert sum(f.n_rows for f in files) == n and all(f.file_size > 0 for f in files)
    parts = reduction.parquet_write_parts(spark, sf0001, max_rows=17).collect()
    assert sum(f.n_rows for f in parts) == n and max(f.n_rows for f in parts) == 17 and len(parts) >= n // 17


def test_projection_has_the_model_features(spark, sf0001):
    selected = [r.column_name for r in roles.select_model_features(spark, sf0001).orderBy("position").collect()]
    projected = roles.project_columns(spark, sf0001)
    wide = spark.read.parquet(f"{sf0001}/features_wide.parquet")
    assert projected.columns == [*selected, "y"] and selected
    assert projected.exceptAll(wide.select(*projected.columns)).isEmpty() and projected.count() == wide.count()


def test_violations_are_real_and_all_counted(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_log.parquet").where("user_id IS NULL").select("event_id").toPandas()
    sample = checks.violation_sample(spark, sf001).collect()
    assert len(sample) == min(10, len(events)) and {r.n_offending for r in sample} == {len(events)}
    assert {r.event_id for r in sample} <= set(events["event_id"])


def test_dummies_equal_pandas(spark, sf0001):
    train = pd.read_parquet(f"{sf0001}/train_rows.parquet")
    got = modelling.design_matrix_dummies(spark, sf0001).toPandas().sort_values("row_number").reset_index(drop=True)
    assert got["row_number"].tolist() == list(range(len(train))) and got["label"].tolist() == train["target"].tolist()
    for c in ("cat_varA", "cat_varB"):
        for level in sorted(train[c].dropna().unique())[1:]:
            assert got[f"{c}_{level}"].tolist() == (train[c] == level).astype(float).tolist()
    assert len(got.columns) == 4 + sum(train[c].nunique() - 1 for c in ("cat_varA", "cat_varB"))
