"""Profiling jobs over a folder of tables: shapes, missing values, ranges, distinct counts, value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.jobs.tables import RAW_TABLES, read_table
from tablewright.operators import profile as P

EVENT_VALUE_COLUMNS = ["user_id", "session_id", "event_type", "device", "country", "page"]
EVENT_BATCH_COLUMNS = ["event_type", "device", "country"]


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (repeated rows included) and top-level columns of each raw table, in one job."""
    parts = []
    for name in RAW_TABLES:
        df = read_table(spark, tables_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.col("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def features_profile(spark: SparkSession, tables_dir: str, table: str = "features_wide") -> P.TableProfile:
    return P.profile(read_table(spark, tables_dir, table), shorten=True)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (NULL, or NaN in floating columns) and present counts per column of the wide table."""
    st = P.simple_stats(read_table(spark, tables_dir, "features_wide"))
    return st.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        "n_rows",
        "n_missing",
        "n_present",
        _ratio(F.col("n_missing"), F.col("n_rows")).alias("missing_frac"),
    )


def numeric_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact integer extremes and double extremes (NaN skipped, infinities kept) of numeric columns."""
    st = P.simple_stats(read_table(spark, tables_dir, "features_wide"))
    return st.filter(F.col("family").isin(C.INTEGER, C.FLOATING)).select(
        "column_name",
        (F.col("family") == C.INTEGER).alias("is_integer"),
        "min_int",
        "max_int",
        "min_double",
        "max_double",
    )


def distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct present values per column and their ratio to all rows and to present rows."""
    st = features_profile(spark, tables_dir).stats
    return st.select(
        "column_name",
        "n_distinct",
        _ratio(F.col("n_distinct"), F.col("n_rows")).alias("ratio_rows"),
        _ratio(F.col("n_distinct"), F.col("n_present")).alias("ratio_present"),
    )


def modal_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of the commonest present value per column."""
    st = features_profile(spark, tables_dir).stats
    return st.select(
        "column_name",
        "mode_count",
        _ratio(F.col("mode_count"), F.col("n_rows")).alias("share_rows"),
        _ratio(F.col("mode_count"), F.col("n_present")).alias("share_present"),
    )


def profile_columns(stats: DataFrame) -> DataFrame:
    """The whole-table profile columns from per-column statistics."""
    return stats.select(
        "column_name",
        "spark_type",
        "n_rows",
        "n_missing",
        "n_distinct",
        "mode_count",
        F.coalesce(F.col("min_int").cast("double"), F.col("min_double")).alias("min_value"),
        F.coalesce(F.col("max_int").cast("double"), F.col("max_double")).alias("max_value"),
    )


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, rows, missing, distinct, modal count and numeric range of every column of the wide table."""
    return profile_columns(features_profile(spark, tables_dir).stats)


def value_frequencies(df: DataFrame, columns: list[str], keep_missing: bool = False) -> DataFrame:
    """``(column_name, value, n)``: rows per value of each listed column, values as text."""
    infos = C.columns_of(df, columns)
    values = P.value_table(df, infos)
    meta = F.broadcast(P.info_frame(df.sparkSession, infos))
    j = values.join(meta, values.pos == meta.position)
    if not keep_missing:
        j = j.filter(F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull())
    return j.select("column_name", P.render_value(F.col("family"), F.col("spark_type")).alias("value"), "n")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every present value of the event columns (accounts, sessions, types, devices, countries, pages)."""
    return value_frequencies(read_table(spark, tables_dir, "event_log"), EVENT_VALUE_COLUMNS)


def capped_category_counts(spark: SparkSession, tables_dir: str, cap: int = 10_000) -> DataFrame:
    """Exact value counts of text columns with at most ``cap`` distinct values; larger ones flagged high-cardinality."""
    df = read_table(spark, tables_dir, "features_wide")
    text = [f.name for f in df.schema.fields if C.family_of(f.dataType) == C.STRING]
    prof = P.profile(df, text)
    flagged = prof.stats.select("position", "column_name", (F.col("n_distinct") > cap).alias("high_card"))
    present = prof.values.filter(F.col("s").isNotNull())
    kept = flagged.filter(~F.col("high_card"))
    counted = present.join(F.broadcast(kept), present.pos == kept.position).select(
        "column_name", F.col("s").alias("value"), "n", "high_card"
    )
    over = flagged.filter("high_card").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(None).cast("bigint").alias("n"), "high_card"
    )
    return counted.unionByName(over)


def profile_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts of event columns per received day (NULL kept), merged into whole-table counts."""
    df = read_table(spark, tables_dir, "event_log")
    infos = C.columns_of(df, EVENT_BATCH_COLUMNS)
    # The UTC calendar day, whatever the session time zone.
    day = F.floor(F.unix_micros(F.col("received_at")) / F.lit(86_400_000_000)).cast("int")
    batch = {"batch_date": F.date_from_unix_date(day).cast("string")}
    per_batch = P.value_table(df, infos, keys=batch)
    merged = P.merge_value_tables(per_batch, ["batch_date"])
    meta = F.broadcast(P.info_frame(spark, infos))
    j = merged.join(meta, merged.pos == meta.position)
    return j.select("column_name", P.render_value(F.col("family"), F.col("spark_type")).alias("value"), "n", "n_batches")


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type families of the wide table's columns: numeric, stringlike (text and boolean), boolean, datetime."""
    df = read_table(spark, tables_dir, "features_wide")
    rows = []
    for info in C.columns_of(df):
        fams = []
        if info.family in C.NUMERIC_FAMILIES:
            fams.append("numeric")
        if info.family in (C.STRING, C.BOOLEAN):
            fams.append("stringlike")
        if info.family == C.BOOLEAN:
            fams.append("boolean")
        if info.family == C.DATETIME:
            fams.append("datetime")
        rows.extend((info.name, f) for f in fams)
    return spark.createDataFrame(rows, "column_name STRING, family STRING")


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct present values of every wide-table column, in bounded memory."""
    from tablewright.operators.approx import approx_distinct

    return approx_distinct(read_table(spark, tables_dir, "features_wide"))


def approx_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent pages and accounts of the event table, with approximate counts."""
    from tablewright.operators.approx import approx_top_values

    return approx_top_values(read_table(spark, tables_dir, "event_log"), ["page", "user_id"], k=10)


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests.

TABLE_SHAPE_SQL = """
SELECT t.table_name,
       (CASE t.table_name
          WHEN 'event_log' THEN (SELECT count(*) FROM event_log)
          WHEN 'features_wide' THEN (SELECT count(*) FROM features_wide)
          WHEN 'wide_raw' THEN (SELECT count(*) FROM wide_raw)
          WHEN 'train_rows' THEN (SELECT count(*) FROM train_rows)
          WHEN 'score_rows' THEN (SELECT count(*) FROM score_rows)
          WHEN 'source_rows' THEN (SELECT count(*) FROM source_rows) END)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns c WHERE c.table_name = t.table_name)::INTEGER AS n_columns
FROM (VALUES ('event_log'), ('features_wide'), ('wide_raw'), ('train_rows'), ('score_rows'), ('source_rows')) t(table_name)
"""

VALUE_COUNTS_SQL = """
WITH t AS (SELECT CAST(user_id AS VARCHAR) AS user_id, session_id, event_type, device, country, page FROM event_log),
l AS (FROM t UNPIVOT (value FOR column_name IN (user_id, session_id, event_type, device, country, page)))
SELECT column_name, value, count(*)::BIGINT AS n FROM l GROUP BY column_name, value
"""

PROFILE_MERGE_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS d, event_type, device, country FROM event_log),
l AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (event_type, device, country))),
b AS (SELECT d, column_name, value, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, value, sum(n)::BIGINT AS n, count(*)::BIGINT AS n_batches FROM b GROUP BY column_name, value
"""

CAPPED_CATEGORY_COUNTS_SQL = """
WITH l AS (FROM (SELECT COLUMNS('^(email|user_code|cat_[0-9]+|const_half_null|near_const)$') FROM features_wide)
           UNPIVOT (value FOR column_name IN (COLUMNS(*)))),
vc AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL),
d AS (SELECT column_name, count(*) AS n_distinct FROM vc GROUP BY column_name)
SELECT vc.column_name, vc.value, vc.n::BIGINT AS n, false AS high_card
FROM vc JOIN d USING (column_name) WHERE d.n_distinct <= 10000
UNION ALL
SELECT column_name, NULL, NULL, true FROM d WHERE n_distinct > 10000
"""

def long_cte(table: str, doubles: str) -> str:
    """SQL CTEs t, l, vc, st, ty: a table as (column_name, value text) rows with NULL kept, value counts,
    per-column statistics and Spark type names.

    NaN is missing (tested through its text, which no engine folds away), -0.0 is 0.0,
    nested values compare by their whole text. ``doubles`` is a regex naming the DOUBLE columns.
    """
    return f"""
t AS (
  SELECT COLUMNS(lambda c: NOT regexp_matches(c, '{doubles}'))::VARCHAR,
         CASE WHEN lower(CAST(COLUMNS('{doubles}') AS VARCHAR)) IN ('nan', '-nan') THEN NULL
              ELSE CAST(COLUMNS('{doubles}') + 0.0 AS VARCHAR) END
  FROM {table}),
l AS (FROM t UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
vc AS (SELECT column_name, v, count(*) AS n FROM l GROUP BY ALL),
st AS (SELECT column_name, sum(n) AS n_rows, coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS n_missing,
              count(v) AS n_distinct, coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS mode_count
       FROM vc GROUP BY column_name),
ty AS (SELECT column_name, ordinal_position - 1 AS position, data_type,
              CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                             WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                             WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                             WHEN 'FLOAT[]' THEN 'array<float>'
                             WHEN 'STRUCT(lat DOUBLE, lon DOUBLE)' THEN 'struct<lat:double,lon:double>' END AS dtype
       FROM information_schema.columns WHERE table_name = '{table}')
"""


WIDE_LONG_CTE = long_cte("features_wide", "^(amt_[0-9]+|score_[0-9]+|all_null)$")
EVENT_LONG_CTE = long_cte("event_log", "^value$")

NULL_PROFILE_SQL = "WITH " + WIDE_LONG_CTE + """
SELECT st.column_name, ty.position::INTEGER AS position, n_rows::BIGINT AS n_rows, n_missing::BIGINT AS n_missing,
       (n_rows - n_missing)::BIGINT AS n_present, n_missing::DOUBLE / n_rows AS missing_frac
FROM st JOIN ty USING (column_name)
"""

DISTINCT_PROFILE_SQL = "WITH " + WIDE_LONG_CTE + """
SELECT column_name, n_distinct::BIGINT AS n_distinct, n_distinct::DOUBLE / n_rows AS ratio_rows,
       CASE WHEN n_rows > n_missing THEN n_distinct::DOUBLE / (n_rows - n_missing) END AS ratio_present
FROM st
"""

MODAL_FREQUENCY_SQL = "WITH " + WIDE_LONG_CTE + """
SELECT column_name, mode_count::BIGINT AS mode_count, mode_count::DOUBLE / n_rows AS share_rows,
       CASE WHEN n_rows > n_missing THEN mode_count::DOUBLE / (n_rows - n_missing) END AS share_present
FROM st
"""


EVENT_SCAN_COLUMNS = ["event_id", "user_id", "event_type", "received_at"]


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table read with a column subset: only these columns are read from storage."""
    from tablewright.sources.parquet import read_parquet
    from tablewright.jobs.tables import table_path

    return read_parquet(spark, table_path(tables_dir, "event_log"), EVENT_SCAN_COLUMNS)


def filter_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a present amount (neither NULL nor NaN), the rows a value statistic counts."""
    events = read_table(spark, tables_dir, "event_log")
    info = C.columns_of(events, ["value"])[0]
    return events.filter(~C.is_missing(info))


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-type frequencies ordered by count (descending), ties by value, as a ranked report."""
    counts = value_frequencies(read_table(spark, tables_dir, "event_log"), ["event_type"])
    return counts.orderBy(F.desc("n"), F.asc("value"))

PARQUET_SCAN_SQL = """
SELECT event_id, user_id, event_type, received_at FROM event_log
"""

FILTER_NON_NULL_SQL = """
SELECT * FROM event_log WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')
"""

SORT_ROWS_SQL = """
SELECT 'event_type' AS column_name, event_type AS value, count(*)::BIGINT AS n
FROM event_log WHERE event_type IS NOT NULL GROUP BY event_type ORDER BY n DESC, value ASC
"""

# Typed ranges of the wide table's integer and double columns (NaN skipped through its text).
WIDE_RANGES_CTE = """
ints AS (FROM (SELECT COLUMNS('^(id|user_id|account|cnt_[0-9]+|const_num|y)$')::BIGINT FROM features_wide)
         UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))),
irange AS (SELECT column_name, min(x) AS min_int, max(x) AS max_int FROM ints GROUP BY column_name),
dbls AS (FROM (SELECT COLUMNS('^(amt_[0-9]+|score_[0-9]+|all_null)$') FROM features_wide)
         UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))),
drange AS (SELECT column_name,
                  min(x) FILTER (WHERE lower(CAST(x AS VARCHAR)) NOT IN ('nan', '-nan')) AS min_double,
                  max(x) FILTER (WHERE lower(CAST(x AS VARCHAR)) NOT IN ('nan', '-nan')) AS max_double,
                  max(abs(x)) FILTER (WHERE lower(CAST(x AS VARCHAR)) NOT IN ('nan', '-nan', 'inf', '-inf')) AS max_abs_finite,
                  bool_and(x = floor(x) AND lower(CAST(x AS VARCHAR)) NOT IN ('inf', '-inf')
                           AND x >= -9223372036854775808.0 AND x < 9223372036854775808.0)
                    FILTER (WHERE lower(CAST(x AS VARCHAR)) NOT IN ('nan', '-nan')) AS all_whole
           FROM dbls GROUP BY column_name)
"""

NUMERIC_RANGE_SQL = "WITH " + WIDE_RANGES_CTE + """
SELECT column_name, true AS is_integer, min_int, max_int, NULL::DOUBLE AS min_double, NULL::DOUBLE AS max_double FROM irange
UNION ALL
SELECT column_name, false, NULL::BIGINT, NULL::BIGINT, min_double, max_double FROM drange
"""

PROFILE_TABLE_SQL = "WITH " + WIDE_LONG_CTE + ", " + WIDE_RANGES_CTE + """
SELECT st.column_name, ty.dtype AS spark_type, n_rows::BIGINT AS n_rows, n_missing::BIGINT AS n_missing,
       n_distinct::BIGINT AS n_distinct, mode_count::BIGINT AS mode_count,
       coalesce(CAST(min_int AS DOUBLE), min_double) AS min_value, coalesce(CAST(max_int AS DOUBLE), max_double) AS max_value
FROM st JOIN ty USING (column_name) LEFT JOIN irange USING (column_name) LEFT JOIN drange USING (column_name)
"""

SELECT_BY_TYPE_SQL = """
WITH c AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'features_wide')
SELECT column_name, 'numeric' AS family FROM c
  WHERE data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%'
UNION ALL SELECT column_name, 'stringlike' FROM c WHERE data_type IN ('VARCHAR', 'BOOLEAN')
UNION ALL SELECT column_name, 'boolean' FROM c WHERE data_type = 'BOOLEAN'
UNION ALL SELECT column_name, 'datetime' FROM c WHERE data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE')
"""
