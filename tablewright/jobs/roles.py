"""Role-inference jobs: which columns are identifiers, constants, categories or continuous measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.jobs.profiling import EVENT_LONG_CTE, WIDE_LONG_CTE
from tablewright.jobs.tables import read_table
from tablewright.operators import profile as P
from tablewright.operators import roles as R

TARGET = "y"


def _roles(spark: SparkSession, tables_dir: str, table: str = "features_wide", target: str | None = TARGET,
           settings: R.RoleSettings = R.RoleSettings()) -> DataFrame:
    prof = P.profile(read_table(spark, tables_dir, table), shorten=True)
    return R.role_frame(prof.stats, target, settings)


def infer_feature_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role summary of every non-constant column of the wide table, target ``y`` left out."""
    return R.summary_frame(_roles(spark, tables_dir))


def feature_summary_with_constants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role summary with constant columns analysed like any other column."""
    return R.summary_frame(_roles(spark, tables_dir, settings=R.RoleSettings(drop_constant=False)))


def feature_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four sorted role lists of the wide table as (list_name, column_name, position)."""
    return R.lists_frame(_roles(spark, tables_dir))


def detect_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with at most one distinct present value (all-missing included)."""
    return _roles(spark, tables_dir).filter("is_constant").select("column_name", "n_unique", F.lit("constant").alias("reason"))


def detect_id_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the wide tables whose names hold an identifier word."""
    rows = []
    for table in ("features_wide", "wide_raw"):
        df = read_table(spark, tables_dir, table)
        rows.extend((table, name) for name in df.columns)
    names = spark.createDataFrame(rows, "table_name STRING, column_name STRING")
    m = R.id_name_match(F.col("column_name"))
    return names.select("table_name", "column_name", m.isNotNull().alias("id_by_name"), m.alias("matched"))


def detect_id_by_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-constant columns whose present values are nearly all different."""
    return _roles(spark, tables_dir).filter(~F.col("is_constant")).select(
        "column_name", "n_unique", "n_present", "id_by_uniqueness"
    )


def numeric_as_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-identifier numeric columns with few distinct values, marked as categorical candidates."""
    r = _roles(spark, tables_dir)
    return r.filter(F.col("is_numeric") & ~F.col("is_constant") & ~F.col("id_like")).select(
        "column_name", "n_unique", "ratio", "num_as_cat"
    )


def split_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical candidates split into high-cardinality and ordinary categorical."""
    return _roles(spark, tables_dir).filter("is_candidate").select("column_name", "n_unique", F.col("kind"))


def detect_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-identifier numeric columns that are not categorical candidates."""
    return _roles(spark, tables_dir).filter(F.col("kind") == "continuous").select("column_name")


def select_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature columns: continuous (sorted) then categorical (sorted), with positions."""
    r = _roles(spark, tables_dir).filter(F.col("kind").isin("continuous", "categorical"))
    rank = F.when(F.col("kind") == "continuous", 0).otherwise(1)
    # One row per column: a global ordering of this small frame is cheap.
    w = Window.orderBy(rank, F.col("column_name"))
    return r.select((F.row_number().over(w) - 1).cast("int").alias("position"), "column_name", F.col("kind").alias("role"))


def model_feature_rows(spark: SparkSession, tables_dir: str, target: str = TARGET) -> DataFrame:
    """The rows of the wide table restricted to the model's feature columns plus the target."""
    df = read_table(spark, tables_dir, "features_wide")
    roles = R.infer_roles(P.profile(df, shorten=True), target)
    return df.select(*[C.qcol(c) for c in roles.model_features()], C.qcol(target))


def infer_event_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role summary of the event table's columns, with no target."""
    return R.summary_frame(_roles(spark, tables_dir, table="event_log", target=None))


def split_target(spark: SparkSession, tables_dir: str, target: str = TARGET) -> DataFrame:
    """Each row's id with the label narrowed to an 8-bit integer."""
    df = read_table(spark, tables_dir, "features_wide")
    if target not in df.columns:
        raise ValueError(f"the table has no target column {target!r}")
    return df.select(F.col("id"), C.qcol(target).cast("tinyint").alias("label"))


def feature_columns(df: DataFrame, target: str = TARGET) -> list[str]:
    """Every column except the target, in table order (unchanged when the target is absent)."""
    return [c for c in df.columns if c != target]


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests.

DETECT_ID_BY_NAME_SQL = """
SELECT table_name, column_name,
       regexp_extract(lower(column_name), '\\b(id|uuid|guid|ssn|account|email)\\b', 1) <> '' AS id_by_name,
       nullif(regexp_extract(lower(column_name), '\\b(id|uuid|guid|ssn|account|email)\\b', 1), '') AS matched
FROM information_schema.columns
WHERE table_name IN ('features_wide', 'wide_raw')
"""

INFER_FEATURE_ROLES_SQL = "WITH " + WIDE_LONG_CTE + r""",
b AS (
  SELECT st.column_name, ty.dtype, ty.data_type, n_distinct AS u, n_rows - n_missing AS nn,
         regexp_matches(lower(st.column_name), '\b(id|uuid|guid|ssn|account|email)\b') AS by_name,
         ty.data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT') AS is_numeric
  FROM st JOIN ty USING (column_name)
  WHERE st.column_name <> 'y' AND n_distinct > 1),
r AS (
  SELECT *, by_name OR (nn > 0 AND u::DOUBLE >= 0.98::DOUBLE * nn) AS id_like FROM b),
c AS (
  SELECT *, is_numeric AND NOT id_like AND (u <= 20 OR (nn > 0 AND u::DOUBLE / nn <= 0.1::DOUBLE)) AS num_as_cat FROM r),
k AS (
  SELECT *, NOT id_like AND (data_type IN ('VARCHAR', 'BOOLEAN') OR num_as_cat) AS cand,
         u >= 50 OR (nn > 0 AND u::DOUBLE / nn >= 0.2::DOUBLE) AS high FROM c)
SELECT column_name AS "column", dtype, u::BIGINT AS n_unique, CASE WHEN nn > 0 THEN u::DOUBLE / nn END AS pct_unique,
       CASE WHEN cand AND high THEN 'high_card_cat' WHEN cand THEN 'categorical'
            WHEN is_numeric AND NOT id_like AND NOT num_as_cat THEN 'continuous'
            WHEN data_type IN ('TIMESTAMP', 'DATE', 'TIMESTAMP WITH TIME ZONE') AND NOT id_like THEN 'datetime'
            WHEN id_like THEN 'drop' ELSE 'other' END AS suggested_kind,
       CASE WHEN id_like THEN 'id-like' ELSE '' END AS reason
FROM k
"""


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table projected to the model's feature columns plus the target (columns kept by name)."""
    return model_feature_rows(spark, tables_dir)


def _role_rules_sql(drop_constant: bool, long: str = WIDE_LONG_CTE, target: str = "y") -> str:
    """SQL CTEs applying the role rules to a table's column statistics (the target left out)."""
    considered = "u > 1" if drop_constant else "true"
    return "WITH " + long + rf""",
b AS (
  SELECT st.column_name, ty.dtype, ty.data_type, n_distinct AS u, n_rows - n_missing AS nn, n_distinct <= 1 AS is_constant,
         {considered} AS considered,
         regexp_matches(lower(st.column_name), '\b(id|uuid|guid|ssn|account|email)\b') AS by_name,
         ty.data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT') AS is_numeric
  FROM st JOIN ty USING (column_name)
  WHERE st.column_name <> '{target}'),
r AS (
  SELECT *, nn > 0 AND u::DOUBLE >= 0.98::DOUBLE * nn AS by_unique,
         considered AND (by_name OR (nn > 0 AND u::DOUBLE >= 0.98::DOUBLE * nn)) AS id_like FROM b),
c AS (
  SELECT *, is_numeric AND considered AND NOT id_like AND (u <= 20 OR (nn > 0 AND u::DOUBLE / nn <= 0.1::DOUBLE)) AS num_as_cat
  FROM r),
k AS (
  SELECT *, considered AND NOT id_like AND (data_type IN ('VARCHAR', 'BOOLEAN') OR num_as_cat) AS cand,
         u >= 50 OR (nn > 0 AND u::DOUBLE / nn >= 0.2::DOUBLE) AS high FROM c),
f AS (
  SELECT *, CASE WHEN cand AND high THEN 'high_card_cat' WHEN cand THEN 'categorical'
                 WHEN considered AND is_numeric AND NOT id_like AND NOT num_as_cat THEN 'continuous'
                 WHEN considered AND data_type IN ('TIMESTAMP', 'DATE', 'TIMESTAMP WITH TIME ZONE') AND NOT id_like THEN 'datetime'
                 WHEN id_like OR is_constant THEN 'drop' ELSE 'other' END AS kind,
            CASE WHEN id_like THEN 'id-like' WHEN is_constant THEN 'constant' ELSE '' END AS reason,
            CASE WHEN nn > 0 THEN u::DOUBLE / nn END AS ratio
  FROM k)
"""


ROLE_RULES_CTE = _role_rules_sql(drop_constant=True)
ROLE_RULES_WITH_CONSTANTS_CTE = _role_rules_sql(drop_constant=False)

DETECT_CONSTANT_SQL = ROLE_RULES_CTE + """
SELECT column_name, u::BIGINT AS n_unique, 'constant' AS reason FROM f WHERE is_constant
"""

DETECT_ID_BY_UNIQUENESS_SQL = ROLE_RULES_CTE + """
SELECT column_name, u::BIGINT AS n_unique, nn::BIGINT AS n_present, by_unique AS id_by_uniqueness FROM f WHERE NOT is_constant
"""

NUMERIC_AS_CATEGORICAL_SQL = ROLE_RULES_CTE + """
SELECT column_name, u::BIGINT AS n_unique, ratio, num_as_cat FROM f WHERE is_numeric AND considered AND NOT id_like
"""

SPLIT_CARDINALITY_SQL = ROLE_RULES_CTE + """
SELECT column_name, u::BIGINT AS n_unique, kind FROM f WHERE cand
"""

DETECT_CONTINUOUS_SQL = ROLE_RULES_CTE + """
SELECT column_name FROM f WHERE kind = 'continuous'
"""

FEATURE_LISTS_SQL = ROLE_RULES_CTE + """,
m AS (
  SELECT 'categorical' AS list_name, column_name FROM f WHERE kind = 'categorical'
  UNION ALL SELECT 'high_cardinality', column_name FROM f WHERE kind = 'high_card_cat'
  UNION ALL SELECT 'continuous', column_name FROM f WHERE kind = 'continuous'
  UNION ALL SELECT 'id_like_or_constant', column_name FROM f WHERE id_like OR is_constant)
SELECT list_name, column_name, (row_number() OVER (PARTITION BY list_name ORDER BY column_name) - 1)::INTEGER AS position FROM m
"""

SELECT_MODEL_FEATURES_SQL = ROLE_RULES_CTE + """
SELECT (row_number() OVER (ORDER BY CASE kind WHEN 'continuous' THEN 0 ELSE 1 END, column_name) - 1)::INTEGER AS position,
       column_name, kind AS role
FROM f WHERE kind IN ('continuous', 'categorical')
"""

FEATURE_SUMMARY_WITH_CONSTANTS_SQL = ROLE_RULES_WITH_CONSTANTS_CTE + """
SELECT column_name AS "column", dtype, u::BIGINT AS n_unique, ratio AS pct_unique, kind AS suggested_kind, reason FROM f
"""

INFER_EVENT_ROLES_SQL = _role_rules_sql(True, EVENT_LONG_CTE, "") + """
SELECT column_name AS "column", dtype, u::BIGINT AS n_unique, ratio AS pct_unique, kind AS suggested_kind, reason
FROM f WHERE considered
"""

SPLIT_TARGET_SQL = """
SELECT id, CAST(y AS TINYINT) AS label FROM features_wide
"""
