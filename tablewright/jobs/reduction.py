"""Reduction jobs: each rule on its own, the fitted plan, its application and the compact Parquet output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.functions.tokens import OTHER
from tablewright.jobs.profiling import EVENT_LONG_CTE, WIDE_LONG_CTE, WIDE_RANGES_CTE, long_cte
from tablewright.jobs.tables import read_table, table_path
from tablewright.operators import profile as P
from tablewright.operators import reduce as RD
from tablewright.operators import roles as R
from tablewright.operators.compare import columns_compared, reduction_losses, rows_differing
from tablewright.operators.reduce_csv import input_digest
from tablewright.operators.restart import DAY_MICROS, RestartableReduction, parts_by_day
from tablewright.plans.reduction import DEFAULT, ReductionPlan, ReductionSettings
from tablewright.session import work_path
from tablewright.sources.parquet import file_rows, write_parquet

log = logging.getLogger(__name__)

DECISION_COLUMNS = ["column_name", "position", "action", "out_type", "n_distinct"]
PARTS_MAX_ROWS = 5_000


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "features_wide")


def _stats(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return P.profile(_wide(spark, tables_dir), columns, shorten=True).stats


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if C.family_of(f.dataType) == C.STRING]


def drop_mostly_missing(spark: SparkSession, tables_dir: str, threshold: float | None = 0.98) -> DataFrame:
    """Columns to drop because at least ``threshold`` of all rows are missing."""
    st = P.simple_stats(_wide(spark, tables_dir))
    frac = F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows").cast("double"))
    out = st.select("column_name", frac.alias("missing_frac"), F.lit("mostly_missing").alias("reason"))
    if not threshold:
        return out.limit(0)
    return out.filter((F.col("missing_frac").isNotNull()) & (F.col("missing_frac") >= F.lit(float(threshold))))


def drop_near_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns (any type) whose commonest present value covers at least 99.5 % of present rows."""
    st = _stats(spark, tables_dir)
    dec = RD.decision_frame(st, DEFAULT)
    share = F.try_divide(F.col("mode_count").cast("double"), F.col("n_present").cast("double"))
    j = dec.filter(F.col("action") == "drop_near_constant").select("position").join(st, "position")
    return j.select("column_name", share.alias("share"), F.lit("near_constant").alias("reason"))


def drop_near_constant_text(spark: SparkSession, tables_dir: str, threshold: float = 0.995) -> DataFrame:
    """Text columns whose commonest value covers at least 99.5 % of all rows (NULL rows in the divisor)."""
    df = _wide(spark, tables_dir)
    st = P.profile(df, _text_columns(df)).stats
    share = F.try_divide(F.col("mode_count").cast("double"), F.col("n_rows").cast("double"))
    return st.select("column_name", share.alias("share"), F.lit("near_constant").alias("reason")).filter(
        F.col("share") >= F.lit(threshold)
    )


def _integer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _wide(spark, tables_dir)
    cols = [f.name for f in df.schema.fields if C.family_of(f.dataType) == C.INTEGER]
    return P.simple_stats(df, cols)


def downcast_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest signed integer type holding each integer column's range (bigint when empty)."""
    st = _integer_stats(spark, tables_dir)
    mn, mx = F.col("min_int"), F.col("max_int")
    target = F.when(mn.isNull(), F.lit("bigint")).otherwise(RD.narrowest_int_type(mn, mx))
    return st.select("column_name", "min_int", "max_int", target.alias("target_type"))


def downcast_unsigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsigned class of non-negative integer columns and the signed type that stores them."""
    st = _integer_stats(spark, tables_dir)
    mn, mx = F.col("min_int"), F.col("max_int")
    return st.select(
        "column_name", "min_int", "max_int", RD.unsigned_class(mn, mx).alias("unsigned_class"),
        F.when(mn.isNotNull(), RD.narrowest_int_type(mn, mx)).alias("storage_type"),
    )


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "double"]


def downcast_floats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double columns narrowed to float unless a finite value would overflow single precision."""
    df = _wide(spark, tables_dir)
    st = P.simple_stats(df, _double_columns(df))
    target = F.when(F.col("max_abs_finite") > F.lit(C.flt_max()), "double").otherwise("float")
    return st.select("column_name", "max_abs_finite", target.alias("target_type"))


def normalize_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double columns whose present values are all finite whole numbers in the 64-bit range.

    These are the columns the opt-in ``integral_doubles`` rule turns into integers.
    """
    df = _wide(spark, tables_dir)
    st = P.simple_stats(df, _double_columns(df))
    return st.select("column_name", ((F.col("n_present") > 0) & (F.col("n_values_not_whole") == 0)).alias("converts"))


def _text_profile(spark: SparkSession, tables_dir: str) -> P.TableProfile:
    df = _wide(spark, tables_dir)
    return P.profile(df, _text_columns(df))


def _low_card(stats: DataFrame, fraction: float = 0.01) -> DataFrame:
    ratio = F.try_divide(F.col("n_distinct").cast("double"), F.col("n_rows").cast("double"))
    return stats.select(
        "position", "column_name", "n_distinct", ratio.alias("ratio"),
        ((F.col("n_distinct") > 0) & F.coalesce(ratio <= F.lit(fraction), F.lit(False))).alias("low_card"),
    )


def classify_text_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns marked low-cardinality when distinct values are at most 1 % of all rows."""
    return _low_card(_text_profile(spark, tables_dir).stats).drop("position")


def top_k_categories(spark: SparkSession, tables_dir: str, k: int = 500, min_count: int = 50) -> DataFrame:
    """Kept categories of every text column: the 500 commonest values with count >= 50, else the commonest."""
    prof = _text_profile(spark, tables_dir)
    top = P.top_values(prof.values, None, k, min_count)
    meta = F.broadcast(P.info_frame(spark, prof.infos))
    return top.join(meta, top.pos == meta.position).select("column_name", "value", "n", F.col("rank").cast("int"))


def bucketed_counts(prof: P.TableProfile, k: int = 500, min_count: int = 50, fraction: float = 0.01) -> DataFrame:
    """Value counts of low-cardinality text columns after bucketing: (pos, column_name, value, n).

    Values outside the kept categories, and NULL, become OTHER; computed from the
    value table alone, without another scan of the data.
    """
    low = _low_card(prof.stats, fraction).filter("low_card").select("position", "column_name")
    vals = prof.values.join(F.broadcast(low), prof.values.pos == low.position)
    kept = P.top_values(prof.values, None, k, min_count).select(
        F.col("pos").alias("k_pos"), F.col("value").alias("k_value")
    )
    j = vals.join(kept, (vals.pos == kept.k_pos) & (vals.s == kept.k_value), "left")
    bucket = F.coalesce(F.col("k_value"), F.lit(OTHER))
    return j.groupBy("pos", "column_name", bucket.alias("value")).agg(F.sum("n").alias("n"))


def bucket_rare_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts of low-cardinality text columns after rare values and NULL become OTHER."""
    return bucketed_counts(_text_profile(spark, tables_dir)).select("column_name", "value", "n")


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted levels and 0-based integer codes of every bucketed category column.

    As a side output, the bucketed columns are written with their levels in the
    column metadata (see :func:`write_encoded_categories`).
    """
    write_encoded_categories(spark, tables_dir, work_path(spark, "encode_categories"))
    counts = bucketed_counts(_text_profile(spark, tables_dir))
    w = Window.partitionBy("pos").orderBy("value")
    return counts.select("column_name", F.col("value").alias("level"), (F.row_number().over(w) - 1).cast("int").alias("code"), "n")


def write_encoded_categories(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame | None:
    """Write the wide table's bucketed category columns with their levels in the field metadata.

    Returns the written table, or None when no text column is low-cardinality.
    """
    df = _wide(spark, tables_dir)
    plan = RD.fit_plan(P.profile(df, _text_columns(df)), ReductionSettings(missing_threshold=None, constant_threshold=None))
    cats = [d.column_name for d in plan.decisions if d.action == "category"]
    if not cats:
        return None
    write_parquet(RD.apply_plan(df.select(*[C.qcol(c) for c in cats]), plan), out_path)
    return spark.read.parquet(out_path)


def _fit_default(spark: SparkSession, df: DataFrame) -> ReductionPlan:
    return RD.fit_plan(df, DEFAULT)


def reduction_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default plan fitted on the wide table, saved as a small JSON file and returned as rows."""
    plan = _fit_default(spark, _wide(spark, tables_dir))
    plan.save(spark, work_path(spark, "reduction_plan"))
    return plan.to_frame(spark).select(
        "column_name", "position", "action", "out_type", "kept_values", "n_rows_profiled"
    )


def apply_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table with the default plan applied: columns dropped, narrowed, converted and bucketed."""
    df = _wide(spark, tables_dir)
    plan = _fit_default(spark, df)
    return RD.apply_plan(df, plan)


def reduce_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> RD.ReductionResult:
    """Reduce the wide table with the default rules and write it as zstd Parquet."""
    out_path = out_path or work_path(spark, "reduce_features_parquet")
    return RD.reduce_table(
        _wide(spark, tables_dir), out_path, DEFAULT, input_path=table_path(tables_dir, "features_wide")
    )


def reduce_features_screened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default reduction of the wide table fitted on a screened profile.

    Columns far from every threshold are judged from sketches, so only the rest
    are counted value by value; the decisions equal those of the exact profile.
    ``exact_counted`` tells which columns were counted exactly.
    """
    from tablewright.operators.screen import screened_profile

    df = _wide(spark, tables_dir)
    prof = screened_profile(df)
    counted = {r.column_name: r.exact for r in prof.stats.select("column_name", "exact").collect()}
    result = RD.reduce_table(df, work_path(spark, "reduce_features_screened"), DEFAULT, prof=prof,
                             input_path=table_path(tables_dir, "features_wide"))
    flags = spark.createDataFrame(list(counted.items()), "column_name STRING, exact_counted BOOLEAN")
    return result.plan.to_frame(spark).select(*DECISION_COLUMNS).join(flags, "column_name")


def reduce_features_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decision per column of the wide table after reducing it to compact Parquet."""
    result = reduce_features(spark, tables_dir)
    return result.plan.to_frame(spark).select(*DECISION_COLUMNS)


def reduction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape before and after and counts of each kind of decision of the default reduction."""
    result = reduce_features(spark, tables_dir)
    return spark.createDataFrame(result.report_rows(), "metric STRING, value BIGINT")


def parquet_write_parts(spark: SparkSession, tables_dir: str, max_rows: int = PARTS_MAX_ROWS) -> DataFrame:
    """Write the wide table as zstd Parquet files of at most ``max_rows`` rows; rows per written file."""
    out = work_path(spark, "parquet_write_parts")
    write_parquet(_wide(spark, tables_dir), out, max_records_per_file=max_rows)
    return file_rows(spark, out).select("file_name", "n_rows")


def parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide table as zstd (level 6) Parquet, one file per Spark partition; report the files' rows and bytes."""
    out = work_path(spark, "parquet_write")
    write_parquet(_wide(spark, tables_dir), out)
    return file_rows(spark, out)


def apply_plan_new_data(spark: SparkSession, tables_dir: str, on_overflow: str = "null") -> DataFrame:
    """Fit the default plan on the training rows, apply it to the rows to score, and count overflows and OTHERs."""
    train = read_table(spark, tables_dir, "train_rows")
    score = read_table(spark, tables_dir, "score_rows")
    plan = _fit_default(spark, train)
    exprs = []
    for f in score.schema.fields:
        c = C.qcol(f.name)
        d = plan.decision(f.name)
        out_type = f.dataType.simpleString() if d is None else d.out_type
        overflow = F.lit(0).cast("bigint")
        other = F.lit(0).cast("bigint")
        if d is not None and d.action in ("tinyint", "smallint", "int", "bigint"):
            lo, hi = RD._int_bounds(d.action)
            overflow = F.count(F.when(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))), F.lit(1)))
        if d is not None and d.action == "category":
            other = F.count(F.when(~F.coalesce(c.isin(*d.kept_values) & (c != OTHER), F.lit(False)), F.lit(1)))
        exprs.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(out_type).alias("out_type"),
                              overflow.alias("n_overflow"), other.alias("n_other")))
    write_parquet(RD.apply_plan(score, plan, on_overflow), work_path(spark, "apply_plan_new_data"))
    return score.agg(F.array(*exprs).alias("cols")).select(F.inline("cols"))


# Logical bytes of one present value by Spark type; text and arrays are measured per value.
FIXED_WIDTHS = {
    "tinyint": 1, "boolean": 1, "smallint": 2, "int": 4, "float": 4, "date": 4,
    "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
}


def _value_bytes(field) -> F.Column:
    c = C.qcol(field.name)
    t = field.dataType
    name = t.simpleString()
    if name in FIXED_WIDTHS:
        present = c.isNotNull() & ~F.isnan(c) if name in ("float", "double") else c.isNotNull()
        return F.when(present, F.lit(FIXED_WIDTHS[name]))
    if C.family_of(t) == C.STRING:
        return F.octet_length(c)
    if name.startswith("array<"):
        elem = t.elementType.simpleString()
        return F.when(c.isNotNull(), F.size(c) * F.lit(FIXED_WIDTHS.get(elem, 8)))
    if name.startswith("struct<"):
        width = sum(FIXED_WIDTHS.get(x.dataType.simpleString(), 8) for x in t.fields)
        return F.when(c.isNotNull(), F.lit(width))
    return F.when(c.isNotNull(), F.lit(8))


def logical_bytes(df: DataFrame) -> dict[str, int]:
    """Logical bytes of every column in one aggregation (NULL and NaN count 0)."""
    row = df.agg(*[F.coalesce(F.sum(_value_bytes(f)), F.lit(0)).cast("bigint").alias(f"b{i}")
                   for i, f in enumerate(df.schema.fields)]).collect()[0]
    return {f.name: int(row[i]) for i, f in enumerate(df.schema.fields)}


def size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical bytes per column before and after the default reduction, plus a total row.

    The on-disk bytes of the input and output files are logged with the result.
    """
    df = _wide(spark, tables_dir)
    result = reduce_features(spark, tables_dir)
    before = logical_bytes(df)
    after = logical_bytes(spark.read.parquet(result.path))
    rows = [(name, before[name], after.get(name, 0)) for name in df.columns]
    rows.append(("(total)", sum(r[1] for r in rows), sum(r[2] for r in rows)))
    log.info("size_estimate: input %s bytes on disk, output %s bytes on disk", result.bytes_before, result.bytes_after)
    return spark.createDataFrame(rows, "column_name STRING, bytes_before BIGINT, bytes_after BIGINT")


def reduce_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decision per column of the event table after reducing it to compact Parquet."""
    events = read_table(spark, tables_dir, "event_log")
    result = RD.reduce_table(events, work_path(spark, "reduce_event_log"), DEFAULT,
                             input_path=table_path(tables_dir, "event_log"))
    return result.plan.to_frame(spark).select(*DECISION_COLUMNS)


def roles_of_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature roles of the reduced wide table (target ``y``)."""
    result = reduce_features(spark, tables_dir)
    reduced = spark.read.parquet(result.path)
    return R.summary_frame(R.role_frame(P.profile(reduced, shorten=True).stats, "y"))


def reduce_wide(df: DataFrame, out_path: str) -> DataFrame:
    """One decision per column after reducing ``df``, with the number of values that a category column keeps and
    the number of its rows written as OTHER.
    """
    plan = RD.reduce_table(df, out_path, DEFAULT).plan.to_frame(df.sparkSession)
    return plan.select(*DECISION_COLUMNS, F.when(F.col("kept_values").isNotNull(), F.size("kept_values")).cast("bigint").alias("n_kept"), "n_other")


def plan_history_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table's reduction plan after each day of events, and where it differs from the day before.

    The events are counted once, by day; the plan after the last day is saved for later use.
    """
    events = read_table(spark, tables_dir, "event_log")
    infos, work = C.columns_of(events), work_path(spark, "plan_history")
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("received_at")) / F.lit(DAY_MICROS)).cast("int"))  # in UTC
    write_parquet(P.value_table(events, infos, keys={"received_date": day}), f"{work}/daily", level=1)
    daily = spark.read.parquet(f"{work}/daily")
    merged = P.merge_value_tables(daily, ["received_date"]).drop("n_batches")
    RD.fit_plan(P.TableProfile(infos, merged, P.stats_from_values(merged, infos))).save(spark, f"{work}/latest_plan")
    return RD.plan_history(daily, infos, "received_date")


def reduction_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the wide table: the values that its reduction dropped, merged, filled or rounded."""
    result = reduce_features(spark, tables_dir)
    return reduction_losses(_wide(spark, tables_dir), spark.read.parquet(result.path), result.plan)


def begin_event_reduction(spark: SparkSession, tables_dir: str, home: str) -> RestartableReduction:
    """The restartable reduction of the event table that is kept under ``home``."""
    events = read_table(spark, tables_dir, "event_log")
    mark = input_digest(spark, table_path(tables_dir, "event_log"))
    return RestartableReduction.begin(events, home, mark, parts_by_day(events, "received_at"))


def finish_event_reduction(spark: SparkSession, tables_dir: str, home: str) -> DataFrame:
    """Finish the stopped reduction of the event table under ``home`` and compare it with one that never stopped.

    One row per column written. It is an error if a whole row isn't there as often as in the other output.
    """
    finished = begin_event_reduction(spark, tables_dir, home).write(read_table(spark, tables_dir, "event_log"))
    whole = RD.reduce_table(read_table(spark, tables_dir, "event_log"), work_path(spark, "reduce_event_log"))
    whole = spark.read.parquet(whole.path)
    if finished.dtypes != whole.dtypes or rows_differing(finished, whole):
        raise ValueError(f"the output finished in {home} differs from that of an uninterrupted run")
    return columns_compared(finished, whole)


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests.
# The text columns of the wide table, NULL kept, as (column_name, value) rows.
_WIDE_TEXT_LONG = """
l AS (FROM (SELECT COLUMNS('^(email|user_code|cat_[0-9]+|const_half_null|near_const)$') FROM features_wide)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
vc AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL),
st AS (SELECT column_name, sum(n) AS n_rows, count(value) AS n_distinct, max(n) FILTER (WHERE value IS NOT NULL) AS mode_count
       FROM vc GROUP BY column_name),
ranked AS (SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rank
           FROM vc WHERE value IS NOT NULL),
kept AS (SELECT * FROM ranked WHERE rank <= 500 AND (n >= 50 OR rank = 1))
"""

TOP_K_CATEGORIES_SQL = "WITH " + _WIDE_TEXT_LONG + """
SELECT column_name, value, n::BIGINT AS n, rank::INTEGER AS rank FROM kept
"""

CLASSIFY_TEXT_CARDINALITY_SQL = "WITH " + _WIDE_TEXT_LONG + """
SELECT column_name, n_distinct::BIGINT AS n_distinct, n_distinct::DOUBLE / n_rows AS ratio,
       n_distinct > 0 AND n_distinct::DOUBLE / n_rows <= 0.01 AS low_card
FROM st
"""

BUCKET_RARE_CATEGORIES_SQL = "WITH " + _WIDE_TEXT_LONG + """,
low AS (SELECT column_name FROM st WHERE n_distinct > 0 AND n_distinct::DOUBLE / n_rows <= 0.01)
SELECT vc.column_name, coalesce(kept.value, 'OTHER') AS value, sum(vc.n)::BIGINT AS n
FROM vc JOIN low USING (column_name)
LEFT JOIN kept ON kept.column_name = vc.column_name AND kept.value = vc.value
GROUP BY ALL
"""

DROP_NEAR_CONSTANT_TEXT_SQL = "WITH " + _WIDE_TEXT_LONG + """
SELECT column_name, mode_count::DOUBLE / n_rows AS share, 'near_constant' AS reason
FROM st WHERE mode_count::DOUBLE / n_rows >= 0.995
"""

DOWNCAST_INTEGERS_SQL = """
WITH l AS (FROM (SELECT COLUMNS('^(id|user_id|account|cnt_[0-9]+|const_num|y)$')::BIGINT FROM features_wide)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
r AS (SELECT column_name, min(v) AS min_int, max(v) AS max_int FROM l GROUP BY column_name)
SELECT column_name, min_int, max_int,
       CASE WHEN min_int IS NULL THEN 'bigint'
            WHEN min_int >= -128 AND max_int <= 127 THEN 'tinyint'
            WHEN min_int >= -32768 AND max_int <= 32767 THEN 'smallint'
            WHEN min_int >= -2147483648 AND max_int <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM r
"""

def _decisions_cte(long: str, table: str, ints: str | None, doubles: str | None) -> str:
    """SQL CTEs ending in ``a``: the default reduction decision of every column of ``table``."""
    parts = ["WITH " + long]
    if ints:
        parts.append(f""",
ints AS (FROM (SELECT COLUMNS('{ints}')::BIGINT FROM {table})
         UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))),
irange AS (SELECT column_name, min(x) AS mn, max(x) AS mx FROM ints GROUP BY column_name)""")
    else:
        parts.append(""",
irange AS (SELECT NULL::VARCHAR AS column_name, NULL::BIGINT AS mn, NULL::BIGINT AS mx WHERE false)""")
    if doubles:
        parts.append(f""",
dbls AS (FROM (SELECT COLUMNS('{doubles}') FROM {table})
         UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))),
drange AS (SELECT column_name,
                  max(abs(x)) FILTER (WHERE lower(CAST(x AS VARCHAR)) NOT IN ('nan', '-nan', 'inf', '-inf')) AS max_abs
           FROM dbls GROUP BY column_name)""")
    else:
        parts.append(""",
drange AS (SELECT NULL::VARCHAR AS column_name, NULL::DOUBLE AS max_abs WHERE false)""")
    parts.append(""",
a AS (
  SELECT st.column_name, ty.position, ty.dtype, st.n_distinct, st.n_rows,
         CASE WHEN n_rows > 0 AND n_missing::DOUBLE / n_rows >= 0.98::DOUBLE THEN 'drop_mostly_missing'
              WHEN n_rows > n_missing AND mode_count::DOUBLE / (n_rows - n_missing) >= 0.995::DOUBLE THEN 'drop_near_constant'
              WHEN ty.data_type IN ('BIGINT', 'INTEGER') THEN
                CASE WHEN mn IS NULL THEN 'bigint'
                     WHEN mn >= -128 AND mx <= 127 THEN 'tinyint'
                     WHEN mn >= -32768 AND mx <= 32767 THEN 'smallint'
                     WHEN mn >= -2147483648 AND mx <= 2147483647 THEN 'int'
                     ELSE 'bigint' END
              WHEN ty.data_type = 'DOUBLE' THEN CASE WHEN max_abs > 3.4028234663852886e38 THEN 'keep' ELSE 'float' END
              WHEN ty.data_type = 'VARCHAR' AND n_distinct > 0 AND n_distinct::DOUBLE / n_rows <= 0.01::DOUBLE THEN 'category'
              ELSE 'keep' END AS action
  FROM st JOIN ty USING (column_name) LEFT JOIN irange USING (column_name) LEFT JOIN drange USING (column_name))
""")
    return "".join(parts)


_DECISIONS_SELECT = """
SELECT column_name, position::INTEGER AS position, action,
       CASE WHEN action LIKE 'drop_%' THEN NULL
            WHEN action IN ('tinyint', 'smallint', 'int', 'bigint', 'float') THEN action
            WHEN action = 'category' THEN 'string' ELSE dtype END AS out_type,
       CASE WHEN action = 'category' THEN n_distinct::BIGINT END AS n_distinct
FROM a
"""

WIDE_DECISIONS_CTE = _decisions_cte(WIDE_LONG_CTE, "features_wide", "^(id|user_id|account|cnt_[0-9]+|const_num|y)$",
                                    "^(amt_[0-9]+|score_[0-9]+|all_null)$")

REDUCE_FEATURES_PARQUET_SQL = WIDE_DECISIONS_CTE + _DECISIONS_SELECT

REDUCE_EVENT_LOG_SQL = _decisions_cte(EVENT_LONG_CTE, "event_log", "^(event_id|user_id)$", "^value$") + _DECISIONS_SELECT

REDUCTION_REPORT_SQL = WIDE_DECISIONS_CTE + """,
c AS (SELECT count(*) AS columns_before, count(*) FILTER (WHERE action NOT LIKE 'drop_%') AS columns_after,
             count(*) FILTER (WHERE action = 'drop_mostly_missing') AS dropped_mostly_missing,
             count(*) FILTER (WHERE action = 'drop_near_constant') AS dropped_near_constant,
             count(*) FILTER (WHERE action IN ('tinyint', 'smallint', 'int', 'bigint')) AS downcast_integer,
             count(*) FILTER (WHERE action = 'float') AS downcast_float,
             count(*) FILTER (WHERE action = 'category') AS categorical,
             0 AS boolean,
             count(*) FILTER (WHERE action = 'keep') AS kept_unchanged,
             (SELECT count(*) FROM features_wide) AS "rows"
      FROM a)
SELECT metric, value::BIGINT AS value FROM c
UNPIVOT (value FOR metric IN ("rows", columns_before, columns_after, dropped_mostly_missing, dropped_near_constant,
                              downcast_integer, downcast_float, categorical, boolean, kept_unchanged))
"""

DROP_MOSTLY_MISSING_SQL = "WITH " + WIDE_LONG_CTE + """
SELECT column_name, n_missing::DOUBLE / n_rows AS missing_frac, 'mostly_missing' AS reason
FROM st WHERE n_rows > 0 AND n_missing::DOUBLE / n_rows >= 0.98::DOUBLE
"""

DROP_NEAR_CONSTANT_SQL = "WITH " + WIDE_LONG_CTE + """
SELECT column_name, mode_count::DOUBLE / (n_rows - n_missing) AS share, 'near_constant' AS reason
FROM st
WHERE NOT (n_rows > 0 AND n_missing::DOUBLE / n_rows >= 0.98::DOUBLE)
  AND n_rows > n_missing AND mode_count::DOUBLE / (n_rows - n_missing) >= 0.995::DOUBLE
"""

DOWNCAST_UNSIGNED_SQL = "WITH " + WIDE_RANGES_CTE + """
SELECT column_name, min_int, max_int,
       CASE WHEN min_int >= 0 THEN CASE WHEN max_int <= 255 THEN 'UInt8' WHEN max_int <= 65535 THEN 'UInt16'
                                        WHEN max_int <= 4294967295 THEN 'UInt32' ELSE 'UInt64' END END AS unsigned_class,
       CASE WHEN min_int IS NULL THEN NULL
            WHEN min_int >= -128 AND max_int <= 127 THEN 'tinyint'
            WHEN min_int >= -32768 AND max_int <= 32767 THEN 'smallint'
            WHEN min_int >= -2147483648 AND max_int <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS storage_type
FROM irange
"""

DOWNCAST_FLOATS_SQL = "WITH " + WIDE_RANGES_CTE + """
SELECT column_name, max_abs_finite,
       CASE WHEN max_abs_finite > 3.4028234663852886e38 THEN 'double' ELSE 'float' END AS target_type
FROM drange
"""

NORMALIZE_TYPES_SQL = "WITH " + WIDE_RANGES_CTE + """
SELECT column_name, coalesce(all_whole, false) AS converts FROM drange
"""

ENCODE_CATEGORIES_SQL = "WITH " + _WIDE_TEXT_LONG + """,
low AS (SELECT column_name FROM st WHERE n_distinct > 0 AND n_distinct::DOUBLE / n_rows <= 0.01),
b AS (SELECT vc.column_name, coalesce(kept.value, 'OTHER') AS level, sum(vc.n) AS n
      FROM vc JOIN low USING (column_name)
      LEFT JOIN kept ON kept.column_name = vc.column_name AND kept.value = vc.value
      GROUP BY ALL)
SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INTEGER AS code, n::BIGINT AS n
FROM b
"""

REDUCTION_PLAN_SQL = WIDE_DECISIONS_CTE + """,
ranked AS (SELECT column_name, v AS value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v ASC) AS rank
           FROM vc WHERE v IS NOT NULL),
kept AS (SELECT column_name, list(value ORDER BY value) AS kept_values
         FROM ranked WHERE rank <= 500 AND (n >= 50 OR rank = 1) GROUP BY column_name)
SELECT a.column_name, position::INTEGER AS position, action,
       CASE WHEN action LIKE 'drop_%' THEN NULL
            WHEN action IN ('tinyint', 'smallint', 'int', 'bigint', 'float') THEN action
            WHEN action = 'category' THEN 'string' ELSE dtype END AS out_type,
       CASE WHEN action = 'category' THEN kept.kept_values END AS kept_values,
       n_rows::BIGINT AS n_rows_profiled
FROM a LEFT JOIN kept USING (column_name)
"""

_TRAIN_DECISIONS_CTE = _decisions_cte(long_cte("train_rows", "^num_var1$"), "train_rows", "^(target|num_var2)$", "^num_var1$")

APPLY_PLAN_NEW_DATA_SQL = _TRAIN_DECISIONS_CTE + """,
ranked AS (SELECT column_name, v AS value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v ASC) AS rank
           FROM vc WHERE v IS NOT NULL),
kept AS (SELECT column_name, list(value) AS kept_values FROM ranked WHERE rank <= 500 AND (n >= 50 OR rank = 1)
         GROUP BY column_name),
sl AS (FROM (SELECT CAST(num_var1 AS VARCHAR) AS num_var1, CAST(num_var2 AS VARCHAR) AS num_var2, cat_varA, cat_varB
             FROM score_rows)
       UNPIVOT INCLUDE NULLS (v FOR column_name IN (num_var1, num_var2, cat_varA, cat_varB))),
j AS (SELECT sl.column_name, sl.v, a.action, kept.kept_values,
             CASE a.action WHEN 'tinyint' THEN 127 WHEN 'smallint' THEN 32767 WHEN 'int' THEN 2147483647 END AS hi,
             CASE a.action WHEN 'tinyint' THEN -128 WHEN 'smallint' THEN -32768 WHEN 'int' THEN -2147483648 END AS lo
      FROM sl JOIN a USING (column_name) LEFT JOIN kept USING (column_name))
SELECT 'row_id' AS column_name, 'bigint' AS out_type, 0::BIGINT AS n_overflow, 0::BIGINT AS n_other
UNION ALL
SELECT j.column_name,
       CASE WHEN any_value(action) LIKE 'drop_%' THEN NULL
            WHEN any_value(action) IN ('tinyint', 'smallint', 'int', 'bigint', 'float') THEN any_value(action)
            WHEN any_value(action) = 'category' THEN 'string' ELSE any_value(a2.dtype) END,
       count(*) FILTER (WHERE hi IS NOT NULL AND v IS NOT NULL AND (TRY_CAST(v AS BIGINT) > hi OR TRY_CAST(v AS BIGINT) < lo))::BIGINT,
       count(*) FILTER (WHERE action = 'category' AND NOT coalesce(list_contains(kept_values, v), false))::BIGINT
FROM j JOIN (SELECT column_name, dtype FROM a) a2 USING (column_name)
GROUP BY j.column_name
"""

SIZE_ESTIMATE_SQL = WIDE_DECISIONS_CTE + """,
ranked AS (SELECT column_name, v AS value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v ASC) AS rank
           FROM vc WHERE v IS NOT NULL),
kept AS (SELECT column_name, value FROM ranked WHERE rank <= 500 AND (n >= 50 OR rank = 1)),
textb AS (SELECT vc.column_name, sum(strlen(vc.v) * vc.n) AS b_before,
                 sum(strlen(coalesce(kept.value, 'OTHER')) * vc.n) AS b_bucketed
          FROM vc JOIN ty USING (column_name)
          LEFT JOIN kept ON kept.column_name = vc.column_name AND kept.value = vc.v
          WHERE ty.data_type = 'VARCHAR' GROUP BY vc.column_name),
b AS (
  SELECT a.column_name, a.action, st.n_rows - st.n_missing AS nn,
         CASE WHEN a.dtype = 'string' THEN coalesce(textb.b_before, 0)
              WHEN a.dtype = 'array<float>' THEN (SELECT 4 * coalesce(sum(len(emb)), 0) FROM features_wide)
              ELSE (st.n_rows - st.n_missing) * CASE a.dtype WHEN 'bigint' THEN 8 WHEN 'int' THEN 4 WHEN 'double' THEN 8
                                                           WHEN 'boolean' THEN 1 WHEN 'timestamp_ntz' THEN 8
                                                           WHEN 'struct<lat:double,lon:double>' THEN 16 END END AS bytes_before,
         textb.b_bucketed
  FROM a JOIN st USING (column_name) LEFT JOIN textb USING (column_name)),
r AS (
  SELECT column_name, bytes_before,
         CASE WHEN action LIKE 'drop_%' THEN 0
              WHEN action = 'tinyint' THEN nn
              WHEN action = 'smallint' THEN 2 * nn
              WHEN action IN ('int', 'float') THEN 4 * nn
              WHEN action = 'bigint' THEN 8 * nn
              WHEN action = 'category' THEN b_bucketed
              ELSE bytes_before END AS bytes_after
  FROM b)
SELECT column_name, bytes_before::BIGINT AS bytes_before, bytes_after::BIGINT AS bytes_after FROM r
UNION ALL
SELECT '(total)', sum(bytes_before)::BIGINT, sum(bytes_after)::BIGINT FROM r
"""

ROLES_OF_REDUCED_SQL = WIDE_DECISIONS_CTE + r""",
ranked AS (SELECT column_name, v AS value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v ASC) AS rank
           FROM vc WHERE v IS NOT NULL),
kept AS (SELECT column_name, value FROM ranked WHERE rank <= 500 AND (n >= 50 OR rank = 1)),
f32 AS (FROM (SELECT CASE WHEN lower(CAST(COLUMNS('^(amt_[0-9]+|score_[0-9]+|all_null)$') AS VARCHAR)) IN ('nan', '-nan') THEN NULL
                          ELSE CAST(CAST(COLUMNS('^(amt_[0-9]+|score_[0-9]+|all_null)$') AS FLOAT) + CAST(0.0 AS FLOAT) AS VARCHAR) END
              FROM features_wide)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
f32c AS (SELECT column_name, v, count(*) AS n FROM f32 GROUP BY ALL),
red AS (
  SELECT a.column_name, a.action, vc.v AS v0, vc.n
  FROM a JOIN vc USING (column_name) WHERE a.action NOT LIKE 'drop_%' AND a.action <> 'float'),
rv AS (
  SELECT red.column_name, CASE WHEN red.action = 'category' THEN coalesce(kept.value, 'OTHER') ELSE red.v0 END AS v, red.n
  FROM red LEFT JOIN kept ON kept.column_name = red.column_name AND kept.value = red.v0
  UNION ALL
  SELECT f32c.column_name, f32c.v, f32c.n FROM f32c JOIN a USING (column_name) WHERE a.action = 'float'),
rst AS (SELECT column_name, count(DISTINCT v) AS u, coalesce(sum(n) FILTER (WHERE v IS NOT NULL), 0) AS nn
        FROM rv GROUP BY column_name),
b AS (
  SELECT rst.column_name, u, nn,
         CASE WHEN a.action LIKE 'drop_%' THEN NULL
              WHEN a.action IN ('tinyint', 'smallint', 'int', 'bigint', 'float') THEN a.action
              WHEN a.action = 'category' THEN 'string' ELSE a.dtype END AS dtype,
         regexp_matches(lower(rst.column_name), '\b(id|uuid|guid|ssn|account|email)\b') AS by_name
  FROM rst JOIN a USING (column_name)
  WHERE rst.column_name <> 'y' AND u > 1),
c AS (
  SELECT *, dtype IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double') AS is_numeric,
         by_name OR (nn > 0 AND u::DOUBLE >= 0.98::DOUBLE * nn) AS id_like FROM b),
d AS (
  SELECT *, is_numeric AND NOT id_like AND (u <= 20 OR (nn > 0 AND u::DOUBLE / nn <= 0.1::DOUBLE)) AS num_as_cat FROM c),
k AS (
  SELECT *, NOT id_like AND (dtype IN ('string', 'boolean') OR num_as_cat) AS cand,
         u >= 50 OR (nn > 0 AND u::DOUBLE / nn >= 0.2::DOUBLE) AS high FROM d)
SELECT column_name AS "column", dtype, u::BIGINT AS n_unique, CASE WHEN nn > 0 THEN u::DOUBLE / nn END AS pct_unique,
       CASE WHEN cand AND high THEN 'high_card_cat' WHEN cand THEN 'categorical'
            WHEN is_numeric AND NOT id_like AND NOT num_as_cat THEN 'continuous'
            WHEN dtype IN ('timestamp_ntz', 'timestamp', 'date') AND NOT id_like THEN 'datetime'
            WHEN id_like THEN 'drop' ELSE 'other' END AS suggested_kind,
       CASE WHEN id_like THEN 'id-like' ELSE '' END AS reason
FROM k
"""
