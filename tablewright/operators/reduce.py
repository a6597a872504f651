"""Table reduction: fit a plan from a profile, apply it in one projection, write compact Parquet.

Fitting is two small actions over one persisted value table: the per-column
decisions (one row per column) and the kept categories of the columns chosen for
bucketing (at most ``top_k`` rows per such column). Applying is a single
``select`` with no shuffle and no Python UDF, so it streams through partitions
and also works on a stream.

Decision order (first match wins): mostly missing, near constant, text to
boolean, integer narrowing, double to float, low-cardinality text to category,
keep.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.functions.tokens import BOOL_FALSE, BOOL_FALSE_CI, BOOL_TRUE, BOOL_TRUE_CI, OTHER
from tablewright.operators.profile import TableProfile, profile, running_stats, top_values, whole_texts
from tablewright.plans.reduction import (
    DEFAULT,
    INTEGER_TYPES,
    SIGNED_RANGES,
    UNSIGNED_MAX,
    ColumnDecision,
    ReductionPlan,
    ReductionSettings,
)

log = logging.getLogger(__name__)


def narrowest_int_type(mn: Column, mx: Column) -> Column:
    """The narrowest signed type whose range holds ``[mn, mx]``, bounds inclusive."""
    expr = None
    for name, lo, hi in SIGNED_RANGES[:-1]:
        cond = (mn >= F.lit(lo)) & (mx <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("bigint"))


def unsigned_class(mn: Column, mx: Column) -> Column:
    """UInt8/16/32/64 for a non-negative range, NULL otherwise."""
    expr = None
    for name, hi in UNSIGNED_MAX:
        cond = mx <= F.lit(hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(mn >= 0, expr.otherwise(F.lit("UInt64")))


def decision_frame(stats: DataFrame, settings: ReductionSettings = DEFAULT, sample_stats: DataFrame | None = None, keep: tuple = ()) -> DataFrame:
    """One decision row per row of ``stats``: the columns ``keep``, action, out_type, unsigned_class, n_distinct.

    ``sample_stats`` (position, sample_rows, sample_distinct) is required when
    the settings decide low cardinality on a sample.
    """
    s = stats
    if settings.category_sample_rows is not None:
        if sample_stats is None:
            raise ValueError("these settings decide categories on a sample: pass sample_stats")
        s = s.join(F.broadcast(sample_stats), "position", "left")
    n = F.col("n_rows").cast("double")
    miss = F.col("n_missing").cast("double")
    present = F.col("n_present")
    mode = F.col("mode_count").cast("double")
    u = F.col("n_distinct")
    family = F.col("family")
    is_text = family == C.STRING

    if settings.missing_threshold:
        mostly_missing = F.coalesce(F.try_divide(miss, n) >= F.lit(float(settings.missing_threshold)), F.lit(False))
        if settings.empty_is_missing:
            mostly_missing = mostly_missing | (F.col("n_rows") == 0)
    else:
        mostly_missing = F.lit(False)

    if settings.constant_threshold:
        denom = present.cast("double") if settings.constant_denominator == "present" else n
        near_const = (present > 0) & F.coalesce(F.try_divide(mode, denom) >= F.lit(float(settings.constant_threshold)), F.lit(False))
        if settings.constant_scope == "text":
            near_const = near_const & is_text
    else:
        near_const = F.lit(False)

    if settings.booleans == "exact":
        to_bool = is_text & (F.col("n_values_not_bool") == 0)
    elif settings.booleans == "ci":
        to_bool = is_text & (F.col("n_values_not_bool_ci") == 0)
    else:
        to_bool = F.lit(False)

    mn, mx = F.col("min_int"), F.col("max_int")
    int_type = F.when(mn.isNull(), F.lit(settings.all_missing_integer)).otherwise(narrowest_int_type(mn, mx))
    is_int = family == C.INTEGER
    is_double = F.col("spark_type") == "double"
    overflow_float = F.col("max_abs_finite") > F.lit(C.flt_max())

    distinct_for_test = u + (F.when(F.col("n_missing") > 0, 1).otherwise(0) if settings.category_counts_null else F.lit(0))
    if settings.category_sample_rows is not None:
        low_card = F.coalesce(
            F.try_divide(F.col("sample_distinct").cast("double"), F.col("sample_rows").cast("double")) <= F.lit(settings.low_card_fraction),
            F.lit(False),
        )
    else:
        low_card = F.coalesce(F.try_divide(distinct_for_test.cast("double"), n) <= F.lit(settings.low_card_fraction), F.lit(False))
    if settings.max_tracked_categories is not None:
        low_card = low_card & (u <= settings.max_tracked_categories)
    is_category = is_text & (u > 0) & low_card

    if settings.integral_doubles:
        whole = is_double & (present > 0) & (F.col("n_values_not_whole") == 0)
        whole_type = narrowest_int_type(F.col("min_double"), F.col("max_double"))
    else:
        whole, whole_type = F.lit(False), F.lit(None).cast("string")
    action = (
        F.when(mostly_missing, "drop_mostly_missing")
        .when(near_const, "drop_near_constant")
        .when(to_bool, "boolean")
        .when(is_int, int_type)
        .when(whole, whole_type)
        .when(is_double & ~overflow_float, "float")
        .when(is_category, "category")
        .otherwise("keep")
    )
    out_type = (
        F.when(action.isin("drop_mostly_missing", "drop_near_constant"), F.lit(None).cast("string"))
        .when(action.isin(*INTEGER_TYPES, "float", "boolean"), action)
        .when(action == "category", F.lit("string"))
        .otherwise(F.col("spark_type"))
    )
    uclass = (
        F.when(is_int & ~action.isin("drop_mostly_missing", "drop_near_constant"), unsigned_class(mn, mx))
        if settings.unsigned
        else F.lit(None).cast("string")
    )
    return s.select(
        *keep,
        "position",
        "column_name",
        "spark_type",
        "family",
        "n_rows",
        action.alias("action"),
        out_type.alias("out_type"),
        uclass.alias("unsigned_class"),
        F.when(action == "category", u).alias("n_distinct"),
    )


def _thresholds(settings: ReductionSettings) -> tuple:
    """The settings that decide which columns need exact counts."""
    return settings.constant_threshold, settings.low_card_fraction, settings.category_sample_rows


def fit_plan(
    prof: TableProfile | DataFrame,
    settings: ReductionSettings = DEFAULT,
    sample_stats: DataFrame | None = None,
) -> ReductionPlan:
    """Fit a reduction plan: two actions over one persisted profile, results bounded by columns x top_k.

    A screened profile serves only the thresholds it was made for; others raise ValueError,
    since columns without exact counts could be decided wrongly.
    """
    if isinstance(prof, DataFrame):
        prof = profile(prof, shorten=True)
    if prof.screened_for is not None and _thresholds(prof.screened_for) != _thresholds(settings):
        raise ValueError("the profile was screened for other thresholds: pass these settings to screened_profile")
    with prof.persisted():
        rows = decision_frame(prof.stats, settings, sample_stats).collect()
        categories = [r.position for r in rows if r.action == "category"]
        kept: dict[int, list[tuple[str, int]]] = {p: [] for p in categories}
        if categories:
            for r in top_values(prof.values, categories, settings.top_k, settings.min_count).collect():
                kept[r.pos].append((r.value, r.n))
            if prof.source is not None:
                names = {r.position: r.column_name for r in rows}
                texts = whole_texts(prof.source, {names[p]: [v for v, _ in found] for p, found in kept.items()})
                kept = {p: [(texts.get((names[p], v), v), n) for v, n in found] for p, found in kept.items()}
    n_rows = max((r.n_rows for r in rows), default=0)
    decisions = []
    for r in sorted(rows, key=lambda r: r.position):
        kv = None
        n_other = None
        if r.action == "category":
            values = kept[r.position]
            kv = tuple(sorted(v for v, _ in values))
            n_other = int(r.n_rows - sum(c for v, c in values if v != OTHER))
        decisions.append(
            ColumnDecision(
                column_name=r.column_name,
                position=int(r.position),
                in_type=r.spark_type,
                action=r.action,
                out_type=r.out_type,
                unsigned_class=r.unsigned_class,
                n_distinct=int(r.n_distinct) if r.n_distinct is not None else None,
                kept_values=kv,
                n_other=n_other,
            )
        )
    return ReductionPlan(tuple(decisions), int(n_rows), settings)


def plan_history(batches: DataFrame, infos: list[C.ColumnInfo], batch: str, settings: ReductionSettings = DEFAULT) -> DataFrame:
    """What a plan fitted after each batch would decide, per column, and whether that differs from the batch before.

    ``batches`` is a value table with the ordering column ``batch``. ``n_kept`` is the number of
    values that a category column keeps. Returns (batch, column_name, n_rows, action, out_type, n_kept, changed).
    """
    stats = running_stats(batches, infos, batch, settings.min_count)
    plans = decision_frame(stats, settings, keep=(batch, "n_frequent"))
    n_kept = F.greatest(F.lit(1), F.least(F.lit(settings.top_k), F.col("n_frequent")))
    before = Window.partitionBy("position").orderBy(batch)
    same = [F.col(c).eqNullSafe(F.lag(c).over(before)) for c in ("action", "out_type")]
    changed = (F.row_number().over(before) > 1) & ~(same[0] & same[1])
    return plans.select(batch, "column_name", "n_rows", "action", "out_type",
                        F.when(F.col("action") == "category", n_kept).cast("bigint").alias("n_kept"), changed.alias("changed"))


def _int_bounds(type_name: str) -> tuple[int, int]:
    for name, lo, hi in SIGNED_RANGES:
        if name == type_name:
            return lo, hi
    raise ValueError(type_name)


def column_sql(d: ColumnDecision, on_overflow: str = "error", boolean_mode: str | None = None) -> str:
    """SQL text of the applied value of one column under decision ``d``.

    Built as text so a wide plan (hundreds of columns, up to ``top_k`` kept values
    each) is one parse per column rather than one JVM call per literal.
    """
    c = C.sql_ident(d.column_name)
    if on_overflow == "keep" and (d.action in INTEGER_TYPES or d.action == "float"):
        return c
    if d.action in INTEGER_TYPES and d.in_type in ("double", "float"):
        # Whole-number doubles: NaN is missing; the rest narrow like integers.
        c = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    if d.action in INTEGER_TYPES:
        lo, hi = _int_bounds(d.action)
        inside = f"({c} >= {lo} AND {c} <= {hi})"
        if on_overflow == "null":
            return f"CASE WHEN {inside} THEN CAST({c} AS {d.action}) END"
        msg = C.sql_string(f"value out of the planned {d.action} range in column {d.column_name}: ")
        return (
            f"CASE WHEN {c} IS NULL OR {inside} THEN CAST({c} AS {d.action}) "
            f"ELSE CAST(raise_error(concat({msg}, CAST({c} AS STRING))) AS {d.action}) END"
        )
    if d.action == "float":
        too_large = f"abs({c}) > {C.flt_max()!r}D AND abs({c}) < double('infinity')"
        if on_overflow == "null":
            return f"CASE WHEN {too_large} THEN NULL ELSE CAST({c} AS FLOAT) END"
        msg = C.sql_string(f"value out of the planned float range in column {d.column_name}: ")
        return f"CASE WHEN {too_large} THEN CAST(raise_error(concat({msg}, CAST({c} AS STRING))) AS FLOAT) ELSE CAST({c} AS FLOAT) END"
    if d.action == "boolean":
        if d.in_type != "string":
            return f"CAST({c} AS BOOLEAN)"
        key = f"lower({c})" if boolean_mode == "ci" else c
        true_t, false_t = (BOOL_TRUE_CI, BOOL_FALSE_CI) if boolean_mode == "ci" else (BOOL_TRUE, BOOL_FALSE)
        trues = ", ".join(C.sql_string(t) for t in true_t)
        falses = ", ".join(C.sql_string(t) for t in false_t)
        return f"CASE WHEN {key} IN ({trues}) THEN true WHEN {key} IN ({falses}) THEN false END"
    if d.action == "category":
        kept = ", ".join(C.sql_string(v) for v in d.kept_values or ())
        if not kept:
            return f"{C.sql_string(OTHER)}"
        return f"CASE WHEN {c} IN ({kept}) THEN {c} ELSE {C.sql_string(OTHER)} END"
    return c


def column_metadata(d: ColumnDecision) -> dict:
    """Field metadata recording a category's levels and an integer's unsigned class."""
    meta: dict = {}
    if d.action == "category":
        meta["tablewright.levels"] = list(d.levels or ())
        meta["tablewright.kind"] = "category"
    if d.unsigned_class is not None:
        meta["tablewright.unsigned_class"] = d.unsigned_class
    return meta


#: Kept values that a plan may have in all before they are looked up instead of being written into the query.
MOST_LITERALS = 20_000
#: Looked-up values that a worker holds at once; bounds its memory however wide the table is.
CELLS_AT_ONCE = 500_000
#: The column that holds all looked-up categories of a row for a moment.
LOOKED_UP = "__tablewright_categories"


def _bucketed(df: DataFrame, decisions: dict[str, ColumnDecision]) -> tuple[DataFrame, dict[str, Column]]:
    """For plans with very many kept values: ``df`` with its category columns looked up, and where each of them is.

    A query can't hold hundreds of thousands of literals. The kept values, at most ``top_k`` per column,
    are sent to the workers once, and each column is compared with its own in whole Arrow batches. The wider the
    table, the fewer rows the session puts into a batch.
    """
    import pyarrow as pa

    kept = {f.name: decisions[f.name].kept_values for f in df.schema.fields if f.name in decisions and decisions[f.name].action == "category"}
    if sum(map(len, kept.values())) <= MOST_LITERALS:
        return df, {}
    setting, rows_at_once = "spark.sql.execution.arrow.maxRecordsPerBatch", max(CELLS_AT_ONCE // len(kept), 1)
    if not 0 < int(df.sparkSession.conf.get(setting)) <= rows_at_once:
        df.sparkSession.conf.set(setting, str(rows_at_once))
    lookup = df.sparkSession.sparkContext.broadcast([pa.array(values, pa.string()) for values in kept.values()])

    def bucket(rows):
        import pyarrow.compute as pc

        columns = [pc.if_else(pc.is_in(column, value_set=values.cast(column.type)), column, OTHER) for column, values in zip(rows.flatten(), lookup.value)]
        return pa.StructArray.from_arrays(columns, names)

    names = [f"c{i}" for i in range(len(kept))]
    found = F.arrow_udf(bucket, ", ".join(f"{n} string" for n in names))
    df = df.withColumn(LOOKED_UP, found(F.struct(*[C.qcol(c).cast("string") for c in kept])))
    return df, {c: F.col(f"{LOOKED_UP}.{n}") for c, n in zip(kept, names)}


def apply_plan(df: DataFrame, plan: ReductionPlan, on_overflow: str = "error") -> DataFrame:
    """Apply ``plan`` to ``df`` in one projection, keeping every row and the column order.

    Columns not in the plan pass through unchanged; planned columns absent from
    ``df`` are skipped. ``on_overflow`` is ``error`` (a number outside its planned
    range fails the job), ``null`` (it becomes NULL) or ``keep`` (numbers keep their
    input type, so that every later value fits).
    """
    if on_overflow not in ("error", "null", "keep"):
        raise ValueError("on_overflow must be 'error', 'null' or 'keep'")
    exprs = []
    decisions = {d.column_name: d for d in plan.decisions}
    df, bucketed = _bucketed(df, decisions)
    for field in df.schema.fields:
        if field.name == LOOKED_UP:
            continue
        c = C.qcol(field.name)
        d = decisions.get(field.name)
        if d is None:
            exprs.append(c)
            continue
        if d.dropped:
            continue
        value = bucketed.get(field.name)
        if value is None:
            value = F.expr(column_sql(d, on_overflow, plan.settings.booleans))
        meta = column_metadata(d)
        exprs.append(value.alias(field.name, metadata=meta) if meta else value.alias(field.name))
    if not exprs:
        raise ValueError("the plan drops every column; there is nothing to write")
    return df.select(*exprs)


@dataclass(frozen=True)
class ReductionResult:
    """What a reduction did: the plan, where it wrote, and the shape and bytes before and after."""

    plan: ReductionPlan
    path: str
    rows: int
    columns_before: int
    columns_after: int
    bytes_before: int | None
    bytes_after: int | None

    def files(self, spark) -> DataFrame:
        """(file_name, n_rows, file_size) of every written file, read from file metadata."""
        from tablewright.sources.parquet import file_rows

        return file_rows(spark, self.path)

    def report_rows(self) -> list[tuple[str, int]]:
        """Counts per decision kind (each column counted under one action) and the shape."""
        counts = {
            "dropped_mostly_missing": 0,
            "dropped_near_constant": 0,
            "downcast_integer": 0,
            "downcast_float": 0,
            "categorical": 0,
            "boolean": 0,
            "kept_unchanged": 0,
        }
        for d in self.plan.decisions:
            if d.action == "drop_mostly_missing":
                counts["dropped_mostly_missing"] += 1
            elif d.action == "drop_near_constant":
                counts["dropped_near_constant"] += 1
            elif d.action in INTEGER_TYPES:
                counts["downcast_integer"] += 1
            elif d.action == "float":
                counts["downcast_float"] += 1
            elif d.action == "category":
                counts["categorical"] += 1
            elif d.action == "boolean":
                counts["boolean"] += 1
            else:
                counts["kept_unchanged"] += 1
        rows = [("rows", self.rows), ("columns_before", self.columns_before), ("columns_after", self.columns_after)]
        return rows + list(counts.items())


def reduce_table(
    df: DataFrame,
    out_path: str,
    settings: ReductionSettings = DEFAULT,
    prof: TableProfile | None = None,
    plan: ReductionPlan | None = None,
    sample_stats: DataFrame | None = None,
    single_file: bool = False,
    max_records_per_file: int | None = None,
    input_path: str | None = None,
    on_overflow: str = "error",
) -> ReductionResult:
    """Profile, plan, apply and write: the whole reduction of one table.

    The input is scanned once for the profile (its value table persisted for the
    two fitting actions) and once for the write. ``input_path`` (a Parquet path)
    lets the result report the input's bytes on disk.
    """
    from tablewright.sources.parquet import bytes_on_disk, file_rows, write_parquet

    if plan is None:
        plan = fit_plan(prof if prof is not None else profile(df, shorten=True), settings, sample_stats)
    reduced = apply_plan(df, plan, on_overflow)
    write_parquet(
        reduced,
        out_path,
        codec=settings.parquet_codec,
        level=settings.parquet_level,
        single_file=single_file,
        max_records_per_file=max_records_per_file,
    )
    spark = df.sparkSession
    files = file_rows(spark, out_path).agg(F.sum("n_rows").alias("rows"), F.sum("file_size").alias("bytes")).collect()[0]
    bytes_before = bytes_on_disk(spark, input_path) if input_path else None
    return ReductionResult(
        plan=plan,
        path=out_path,
        rows=int(files.rows or 0),
        columns_before=len(df.columns),
        columns_after=len(reduced.columns),
        bytes_before=bytes_before,
        bytes_after=int(files.bytes or 0),
    )
