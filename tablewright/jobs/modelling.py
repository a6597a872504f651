"""Modelling jobs: scaling, one-hot encoding, feature vectors, dummies and a role-based logistic regression."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.jobs.reduction import reduce_features
from tablewright.jobs.tables import read_table, table_path
from tablewright.operators import features as FE
from tablewright.operators import profile as P
from tablewright.operators import roles as R
from tablewright.operators.validation import cross_validate
from tablewright.session import work_path
from tablewright.sources.files import file_row_number

NUMERIC = ["num_var1", "num_var2"]
CATEGORIES = ["cat_varA", "cat_varB"]
TARGET = "target"
KEY = "row_id"


def _train_score(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "train_rows"), read_table(spark, tables_dir, "score_rows")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric features of the rows to score, standardised with the training means and population deviations."""
    train, score = _train_score(spark, tables_dir)
    scaler = FE.fit_scaler(train, NUMERIC)
    return score.select(C.qcol(KEY), *[scaler.expression(c).alias(f"{c}_scaled") for c in NUMERIC])


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row to score and category column: the index of its training level (NULL when unseen) and the level count."""
    train, score = _train_score(spark, tables_dir)
    levels = FE.fit_levels(train, CATEGORIES)
    parts = [
        F.struct(F.lit(c).alias("column_name"), levels[c].index_of(C.qcol(c)).alias("hot_index"),
                 F.lit(levels[c].size).alias("n_levels"))
        for c in CATEGORIES
    ]
    return score.select(C.qcol(KEY), F.inline(F.array(*parts)))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature vector per row to score: scaled numerics, then the category indicators in level order."""
    train, score = _train_score(spark, tables_dir)
    scaler = FE.fit_scaler(train, NUMERIC)
    levels = FE.fit_levels(train, CATEGORIES)
    elems = [scaler.expression(c) for c in NUMERIC]
    for c in CATEGORIES:
        elems.extend(levels[c].indicators(C.qcol(c)))
    return score.select(C.qcol(KEY), F.array(*[e.cast("double") for e in elems]).alias("features"))


def design_matrix(df: DataFrame, target: str, text_columns: list[str]) -> DataFrame:
    """Drop-first FLOAT indicators of the text columns after the other columns, label as TINYINT, rows numbered."""
    levels = FE.fit_levels(df, text_columns)
    numbered = file_row_number(df)
    others = [c for c in df.columns if c not in text_columns and c != target]
    ind = []
    for c in text_columns:
        lv = levels[c]
        for v in lv.values[1:]:
            ind.append(F.when(C.qcol(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).cast("float").alias(f"{c}_{v}"))
    return numbered.select("row_number", C.qcol(target).cast("tinyint").alias("label"), *[C.qcol(c) for c in others], *ind)


def design_matrix_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced training columns as a drop-first indicator design matrix with an 8-bit label."""
    train = spark.read.parquet(table_path(tables_dir, "train_rows")).select(TARGET, *NUMERIC, *CATEGORIES)
    return design_matrix(train, TARGET, CATEGORIES)


def fit_training_model(spark: SparkSession, tables_dir: str) -> FE.RoleModel:
    """Infer roles on the training rows and fit the scaled, one-hot logistic regression on all of them."""
    train = read_table(spark, tables_dir, "train_rows")
    roles = R.infer_roles(P.profile(train, shorten=True), TARGET)
    return FE.fit_role_model(train, TARGET, roles.continuous, roles.categorical)


def _model_home(spark: SparkSession, tables_dir: str) -> str:
    """Where the model fitted on this training table lives: keyed by the training files' paths, sizes and times.

    The fingerprint comes from file metadata only, so a scoring job finds the
    model its training job saved, and a changed training table gets a new model.
    """
    import hashlib

    from tablewright.session import checkpoint_root

    files = (
        spark.read.parquet(table_path(tables_dir, "train_rows"))
        .select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"),
                F.col("_metadata.file_modification_time").cast("string").alias("t"))
        .distinct()
        .orderBy("p")
        .collect()
    )
    digest = hashlib.sha256("|".join(f"{r.p}:{r.s}:{r.t}" for r in files).encode()).hexdigest()[:24]
    return f"{checkpoint_root(spark).rstrip('/')}/tablewright/role_models/{digest}"


def _saved_model(path: str) -> FE.RoleModel | None:
    """The model at ``path``, or None if nothing was saved there."""
    try:
        return FE.RoleModel.load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def train_role_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the role-based logistic regression (feature, coefficient); the model is saved for scoring."""
    model = fit_training_model(spark, tables_dir)
    model.save(_model_home(spark, tables_dir))
    return spark.createDataFrame(model.coefficients(), "feature STRING, coefficient DOUBLE")


def score_role_logistic(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability of target = 1 and predicted class for each row to score.

    Uses the model saved by :func:`train_role_logistic` for this training table
    (or ``model_path``); fits and saves it first when there is none.
    """
    path = model_path or _model_home(spark, tables_dir)
    model = _saved_model(path)
    if model is None:
        fit_training_model(spark, tables_dir).save(path)
        model = FE.RoleModel.load(path)
    score = read_table(spark, tables_dir, "score_rows")
    return model.score(score, KEY)


#: Columns of the wide table that identify a record, and its label.
WIDE_KEYS, WIDE_TARGET = ("id", "user_id", "account"), "y"


def wide_feature_matrix(spark: SparkSession, tables_dir: str) -> FE.SparseMatrix:
    """The reduced wide table as sparse rows: numbers and booleans first, then drop-first category indicators."""
    result = reduce_features(spark, tables_dir)
    reduced = spark.read.parquet(result.path)
    infos = [i for i in C.columns_of(reduced) if i.name not in (*WIDE_KEYS, WIDE_TARGET)]
    numbers = [i.name for i in infos if i.is_numeric or i.family == C.BOOLEAN]
    levels = {d.column_name: list(d.levels) for d in result.plan.decisions if d.action == "category"}
    keep = [F.col("id").cast("long").alias("id"), F.col(WIDE_TARGET).cast("tinyint").alias("label")]
    return FE.sparse_matrix(reduced, numbers, levels, keep)


def sparse_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse rows of the reduced wide table; the metadata of ``indices`` names the feature at every position."""
    matrix = wide_feature_matrix(spark, tables_dir)
    return matrix.rows.withMetadata("indices", {"tablewright.features": matrix.names})


def cross_validate_wide_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and log-loss per fold of the logistic model that predicts ``y`` from the wide table's features."""
    wide = read_table(spark, tables_dir, "features_wide")
    roles = R.infer_roles(P.profile(wide, shorten=True), WIDE_TARGET)
    used = wide.select("id", WIDE_TARGET, *[C.qcol(c) for c in (*roles.continuous, *roles.categorical)])
    return cross_validate(used, WIDE_TARGET, "id", roles.continuous, roles.categorical, work_path(spark, "cross_validation"))


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests.

STANDARD_SCALE_SQL = """
WITH s AS (
  SELECT avg(num_var1) AS m1, coalesce(nullif(stddev_pop(num_var1), 0), 1) AS s1,
         avg(num_var2) AS m2, coalesce(nullif(stddev_pop(num_var2), 0), 1) AS s2
  FROM train_rows)
SELECT row_id, (num_var1 - m1) / s1 AS num_var1_scaled, (num_var2 - m2) / s2 AS num_var2_scaled
FROM score_rows CROSS JOIN s
"""

ONE_HOT_ENCODE_SQL = """
WITH lv AS (
  SELECT DISTINCT 'cat_varA' AS column_name, cat_varA AS value FROM train_rows
  UNION ALL SELECT DISTINCT 'cat_varB', cat_varB FROM train_rows),
ix AS (
  SELECT column_name, value,
         (row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) - 1)::INTEGER AS hot_index,
         (count(*) OVER (PARTITION BY column_name))::INTEGER AS n_levels
  FROM lv),
n AS (SELECT DISTINCT column_name, n_levels FROM ix),
s AS (FROM (SELECT row_id, cat_varA, cat_varB FROM score_rows)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (cat_varA, cat_varB)))
SELECT s.row_id, s.column_name, ix.hot_index, n.n_levels
FROM s JOIN n ON n.column_name = s.column_name
LEFT JOIN ix ON ix.column_name = s.column_name AND ix.value IS NOT DISTINCT FROM s.value
"""

ASSEMBLE_FEATURES_SQL = """
WITH s AS (
  SELECT avg(num_var1) AS m1, coalesce(nullif(stddev_pop(num_var1), 0), 1) AS s1,
         avg(num_var2) AS m2, coalesce(nullif(stddev_pop(num_var2), 0), 1) AS s2
  FROM train_rows),
la AS (SELECT list(v ORDER BY v ASC NULLS LAST) AS lv FROM (SELECT DISTINCT cat_varA AS v FROM train_rows)),
lb AS (SELECT list(v ORDER BY v ASC NULLS LAST) AS lv FROM (SELECT DISTINCT cat_varB AS v FROM train_rows))
SELECT row_id,
       [CAST((num_var1 - m1) / s1 AS DOUBLE), CAST((num_var2 - m2) / s2 AS DOUBLE)]
       || list_transform(la.lv, lambda x: CASE WHEN x IS NOT DISTINCT FROM cat_varA THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
       || list_transform(lb.lv, lambda x: CASE WHEN x IS NOT DISTINCT FROM cat_varB THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
       AS features
FROM score_rows CROSS JOIN s CROSS JOIN la CROSS JOIN lb
"""
