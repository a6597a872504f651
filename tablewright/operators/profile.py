"""Whole-table profiling in one scan and two aggregations.

Almost every rule of the reduction and role steps reads one long table: for each
column position and value, the number of rows holding it, with "missing" kept as
a value of its own. Rows, missing counts, distinct counts, the modal count,
numeric ranges, boolean-token tests and the kept categories all follow from it.

The long table is built with one ``posexplode`` per slot type (64-bit integer,
double, text), so each branch reads only its own Parquet columns, and then one
``groupBy(pos, value).count()``. Spark's partial aggregation collapses repeated
values before the shuffle, so a value held by a third of all rows (a hot account
id) costs one record per map task, not one per row. The per-column statistics are
a second aggregation over the (much smaller) value table, keyed by position only.
The number of Spark jobs does not depend on the number of columns.

Slot encoding of the value table ``(pos, l, d, s, n)``:

* integers, booleans, dates (days) and zoned timestamps (microseconds) -> ``l``;
* floating values -> ``d``, with NaN as missing and ``-0.0`` as ``0.0``;
* decimal values -> ``s`` as exact text, which tells large ids apart, and ``d`` for ranges;
* text -> ``s``; timestamps without zone are compared by their text in ``s``, and
  arrays, maps and structs by a digest of theirs, so that embeddings never travel as keys.
  Long texts can be shortened to their beginning and a digest (see :func:`profile`).

A row whose three slots are NULL is the "missing" value of its column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import columns as C
from tablewright.functions.tokens import BOOL_TOKENS, BOOL_TOKENS_CI
from tablewright.plans.reduction import ReductionSettings

VALUE_SCHEMA = "pos INT, l BIGINT, d DOUBLE, s STRING, n BIGINT"


def _slot_of(info: C.ColumnInfo) -> str:
    if info.family in (C.INTEGER, C.BOOLEAN):
        return "l"
    if info.family == C.DATETIME and not isinstance(info.data_type, T.TimestampNTZType):
        return "l"
    if info.family == C.FLOATING:
        return "d"
    return "decimal" if info.family == C.DECIMAL else "s"


def _comparable_sql(value: str, data_type: T.DataType, depth: int = 0) -> str:
    """SQL text of a nested value in which equal values have equal texts: no -0.0, and map entries in order."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return f"({value} + CAST(0 AS {data_type.simpleString()}))"
    if isinstance(data_type, T.ArrayType):
        x = f"x{depth}"
        return f"transform({value}, {x} -> {_comparable_sql(x, data_type.elementType, depth + 1)})"
    if isinstance(data_type, T.StructType):
        fields = ", ".join(f"{C.sql_string(f'f{i}')}, {_comparable_sql(f'{value}.{C.sql_ident(f.name)}', f.dataType, depth)}" for i, f in enumerate(data_type.fields))
        return f"CASE WHEN {value} IS NOT NULL THEN named_struct({fields}) END" if fields else value
    if isinstance(data_type, T.MapType):
        x = f"x{depth}"
        sides = [f"transform(map_{side}({value}), {x} -> {_comparable_sql(x, t, depth + 1)})" for side, t in (("keys", data_type.keyType), ("values", data_type.valueType))]
        return f"array_sort(transform(arrays_zip({', '.join(sides)}), e -> to_json(e)))"
    return value


def _encode_sql(info: C.ColumnInfo, nan_is_null: bool = True) -> str:
    """SQL text of a column's present value in its comparable encoding (NULL when missing).

    Expressions are built as SQL text so a table of thousands of columns costs
    one parse per branch instead of several JVM calls per column.
    """
    c = C.sql_ident(info.name)
    dt = info.data_type
    if info.family in (C.INTEGER, C.BOOLEAN):
        return f"CAST({c} AS BIGINT)"
    if isinstance(dt, T.DateType):
        return f"CAST(unix_date({c}) AS BIGINT)"
    if isinstance(dt, T.TimestampType):
        return f"unix_micros({c})"
    if info.family == C.FLOATING:
        d = f"CAST({c} AS DOUBLE)"
        if nan_is_null:
            return f"CASE WHEN isnan({d}) THEN NULL ELSE {d} + 0.0 END"
        return f"{d} + 0.0"
    if info.family == C.STRING:
        return f"CAST({c} AS STRING)"
    if info.family == C.NESTED:
        return f"CASE WHEN {c} IS NOT NULL THEN md5(to_json({_comparable_sql(c, dt)})) END"
    if isinstance(dt, T.BinaryType):
        return f"hex({c})"
    return f"CAST({c} AS STRING)"


def _encode(info: C.ColumnInfo, nan_is_null: bool) -> Column:
    return F.expr(_encode_sql(info, nan_is_null))


def encode_value(info: C.ColumnInfo, nan_is_null: bool = True) -> Column:
    """A column's present value in its comparable encoding (NULL when missing)."""
    return _encode(info, nan_is_null)


def encode_sql(info: C.ColumnInfo, nan_is_null: bool = True) -> str:
    """SQL text of :func:`encode_value`."""
    return _encode_sql(info, nan_is_null)


def render_value(family_col: Column, type_col: Column) -> Column:
    """Text of a value-table row given its column's family and Spark type string.

    Integers are plain decimal, booleans ``true``/``false``, dates ``yyyy-MM-dd``,
    zoned timestamps in the session time zone; missing values render as NULL.
    """
    return (
        F.when(family_col == C.INTEGER, F.col("l").cast("string"))
        .when(family_col == C.BOOLEAN, F.when(F.col("l") == 1, F.lit("true")).when(F.col("l") == 0, F.lit("false")))
        .when(type_col == "date", F.date_from_unix_date(F.col("l").cast("int")).cast("string"))
        .when(type_col == "timestamp", F.timestamp_micros(F.col("l")).cast("string"))
        .when(F.col("d").isNotNull() & F.col("s").isNull(), F.col("d").cast("string"))
        .otherwise(F.col("s"))
    )


#: Bytes up to which a text is a key of its own, and characters that a shortened one keeps, so that its order stays.
LONG_TEXT, KEPT_START = 256, 128
#: What stands between the beginning and the digest of a shortened text.
CUT = "\0"


def shortened_sql(text: str) -> str:
    """SQL text that replaces a long text by its beginning and a digest of the whole."""
    return f"CASE WHEN octet_length({text}) > {LONG_TEXT} THEN concat(left({text}, {KEPT_START}), char(0), md5({text})) ELSE {text} END"


def whole_texts(source: DataFrame, found: dict[str, list[str]]) -> dict[tuple[str, str], str]:
    """The texts behind shortened ones: by column name and shortened text. Only columns that have any are read."""
    parts = []
    for name, texts in found.items():
        if cut := [t for t in texts if CUT in t]:
            c = C.sql_ident(name)
            rows = source.select(F.lit(name).alias("name"), F.expr(shortened_sql(c)).alias("short"), C.qcol(name).alias("text"))
            parts.append(rows.where(F.col("short").isin(cut)).groupBy("name", "short").agg(F.min("text").alias("text")))
    return {(r.name, r.short): r.text for r in reduce(DataFrame.union, parts).collect()} if parts else {}


def long_values(
    df: DataFrame, infos: list[C.ColumnInfo], nan_is_null: bool = True, keys: dict[str, Column] | None = None, shorten: bool = False
) -> DataFrame:
    """Every cell of the listed columns as a row ``(keys..., pos, l, d, s)``, before any counting."""
    keys = keys or {}
    spark = df.sparkSession
    if not infos:
        key_schema = "".join(f"`{k}` STRING, " for k in keys)
        return spark.createDataFrame([], key_schema + VALUE_SCHEMA)
    branches = []
    for slot, spark_type in (("l", "bigint"), ("d", "double"), ("s", "string"), ("decimal", "string")):
        group = [i for i in infos if _slot_of(i) == slot]
        if not group:
            continue
        positions = F.expr("array(" + ", ".join(str(i.position) for i in group) + ")")
        encoded = [shortened_sql(_encode_sql(i)) if shorten and i.family == C.STRING else _encode_sql(i, nan_is_null) for i in group]
        values = F.expr("array(" + ", ".join(f"CAST({e} AS {spark_type})" for e in encoded) + ")")
        exploded = df.select(*[e.alias(k) for k, e in keys.items()], F.posexplode(values).alias("i", "v"))
        slots = {name: F.lit(None).cast(t) for name, t in (("l", "bigint"), ("d", "double"), ("s", "string"))}
        if slot == "decimal":
            slots |= {"s": F.col("v"), "d": F.col("v").cast("double")}
        else:
            slots[slot] = F.col("v")
        branches.append(
            exploded.select(
                *[F.col(f"`{k}`") for k in keys],
                F.element_at(positions, F.col("i") + 1).cast("int").alias("pos"),
                slots["l"].alias("l"),
                slots["d"].alias("d"),
                slots["s"].alias("s"),
            )
        )
    longs = branches[0]
    for b in branches[1:]:
        longs = longs.unionByName(b)
    return longs


def value_table(
    df: DataFrame, infos: list[C.ColumnInfo], nan_is_null: bool = True, keys: dict[str, Column] | None = None, shorten: bool = False
) -> DataFrame:
    """Frequency of every value of every listed column, missing kept as a value.

    Returns ``(pos, l, d, s, n)``; see the module docstring for the slot encoding.
    ``keys`` (name -> expression) adds grouping columns in front, e.g. a batch date,
    giving one value table per key in the same pass. ``shorten`` cuts long texts (see :func:`shortened_sql`).
    """
    keys = keys or {}
    longs = long_values(df, infos, nan_is_null, keys, shorten)
    return longs.groupBy(*[F.col(f"`{k}`") for k in keys], "pos", "l", "d", "s").agg(F.count(F.lit(1)).alias("n"))


def merge_value_tables(tables: list[DataFrame] | DataFrame, batch_keys: list[str] | None = None) -> DataFrame:
    """Merge partial value tables into one: counts add per (pos, value).

    Either a list of value tables (one per batch) or one table whose ``batch_keys``
    columns name the batch. Returns ``(pos, l, d, s, n, n_batches)`` where
    ``n_batches`` is the number of batches holding the value. Distinct counts and
    modes are re-derived from the merged table, never added.
    """
    if isinstance(tables, DataFrame):
        merged = tables.drop(*(batch_keys or []))
        src = merged.withColumn("_one", F.lit(1))
    else:
        parts = [t.select("pos", "l", "d", "s", "n").withColumn("_one", F.lit(1)) for t in tables]
        src = parts[0]
        for p in parts[1:]:
            src = src.unionByName(p)
    return src.groupBy("pos", "l", "d", "s").agg(F.sum("n").alias("n"), F.sum("_one").cast("bigint").alias("n_batches"))


def info_frame(spark: SparkSession, infos: list[C.ColumnInfo]) -> DataFrame:
    """One row per column: position, name, Spark type string and family.

    Its size is the number of columns of a schema, so it is always safe to broadcast.
    """
    rows = [(i.position, i.name, i.spark_type, i.family) for i in infos]
    return spark.createDataFrame(rows, "position INT, column_name STRING, spark_type STRING, family STRING")


def _whole(d: Column) -> Column:
    """A finite whole number inside the signed 64-bit range."""
    return (F.abs(d) < F.lit(float("inf"))) & (d == F.floor(d)) & (d >= F.lit(-9223372036854775808.0)) & (
        d < F.lit(9223372036854775808.0)
    )


def _missing() -> Column:
    return F.col("l").isNull() & F.col("d").isNull() & F.col("s").isNull()


def stats_from_values(values: DataFrame, infos: list[C.ColumnInfo]) -> DataFrame:
    """Per-column statistics from a value table.

    Columns: position, column_name, spark_type, family, n_rows, n_missing,
    n_present, n_distinct, mode_count, min_int, max_int, min_double, max_double,
    max_abs_finite, n_values_not_whole, n_values_not_bool, n_values_not_bool_ci.
    ``n_values_not_whole`` counts distinct present doubles that are not finite whole
    numbers in the 64-bit range; the last two count distinct present texts outside
    the boolean spellings (exact, and ignoring case).
    """
    missing = _missing()
    present = ~missing
    text = F.when(F.col("d").isNull(), F.col("s"))
    agg = values.groupBy("pos").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(F.lit(0))).alias("n_missing"),
        F.count(F.when(present, F.lit(1))).alias("n_distinct"),
        F.max(F.when(present, F.col("n"))).alias("mode_count"),
        F.min("l").alias("_min_l"),
        F.max("l").alias("_max_l"),
        F.min("d").alias("_min_d"),
        F.max("d").alias("_max_d"),
        F.max(F.when(F.abs("d") < F.lit(float("inf")), F.abs("d"))).alias("max_abs_finite"),
        F.count(F.when(F.col("d").isNotNull() & ~_whole(F.col("d")), F.lit(1))).alias("n_values_not_whole"),
        F.count(F.when(~text.isin(*BOOL_TOKENS), F.lit(1))).alias("n_values_not_bool"),
        F.count(F.when(~F.lower(text).isin(*BOOL_TOKENS_CI), F.lit(1))).alias("n_values_not_bool_ci"),
    )
    # Both sides hold one row per column; the aggregate is the broadcast side of the outer join.
    return _described(F.broadcast(agg), infos)


def _described(agg: DataFrame, infos: list[C.ColumnInfo], keys: tuple = ()) -> DataFrame:
    """Statistics by position with the columns' names and types; a column without any has zeros."""
    meta = info_frame(agg.sparkSession, infos)
    j = meta.join(agg, meta.position == F.col("pos"), "left")
    is_int = F.col("family") == C.INTEGER
    is_dbl = F.col("family").isin(C.FLOATING, C.DECIMAL)
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    n_missing = F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint")
    return j.select(
        *keys,
        "position",
        "column_name",
        "spark_type",
        "family",
        n_rows.alias("n_rows"),
        n_missing.alias("n_missing"),
        (n_rows - n_missing).alias("n_present"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.col("mode_count"), F.lit(0)).cast("bigint").alias("mode_count"),
        F.when(is_int, F.col("_min_l")).alias("min_int"),
        F.when(is_int, F.col("_max_l")).alias("max_int"),
        F.when(is_dbl, F.col("_min_d")).alias("min_double"),
        F.when(is_dbl, F.col("_max_d")).alias("max_double"),
        F.when(is_dbl, F.col("max_abs_finite")).alias("max_abs_finite"),
        F.coalesce(F.col("n_values_not_whole"), F.lit(0)).cast("bigint").alias("n_values_not_whole"),
        F.coalesce(F.col("n_values_not_bool"), F.lit(0)).cast("bigint").alias("n_values_not_bool"),
        F.coalesce(F.col("n_values_not_bool_ci"), F.lit(0)).cast("bigint").alias("n_values_not_bool_ci"),
    )


def running_stats(batches: DataFrame, infos: list[C.ColumnInfo], batch: str, min_count: int = 50) -> DataFrame:
    """The statistics of :func:`stats_from_values` after each batch, over all rows up to it.

    ``batches`` is a value table with a column ``batch`` that orders the batches (see ``keys`` of
    :func:`value_table`). A value's count only grows, so the batches in which a value occurs tell
    when it was new, when it reached ``min_count`` (``n_frequent`` counts these) and whether it became the
    mode. Earlier batches aren't profiled again.
    """
    value = Window.partitionBy("pos", "l", "d", "s").orderBy(batch)
    missing, text = _missing(), F.when(F.col("d").isNull(), F.col("s"))
    grown = batches.withColumn("so_far", F.sum("n").over(value)).withColumn("new", (F.row_number().over(value) == 1) & ~missing)
    reached = ~missing & (F.col("so_far") >= min_count) & (F.col("so_far") - F.col("n") < min_count)
    added = {
        "n_rows": F.sum("n"),
        "n_missing": F.sum(F.when(missing, F.col("n")).otherwise(F.lit(0))),
        "n_distinct": F.count_if("new"),
        "n_frequent": F.count_if(reached),
        "n_values_not_whole": F.count_if(F.col("new") & F.col("d").isNotNull() & ~_whole(F.col("d"))),
        "n_values_not_bool": F.count_if(F.col("new") & ~text.isin(*BOOL_TOKENS)),
        "n_values_not_bool_ci": F.count_if(F.col("new") & ~F.lower(text).isin(*BOOL_TOKENS_CI)),
    }
    largest = {
        "mode_count": F.max(F.when(~missing, F.col("so_far"))),
        "_max_l": F.max("l"),
        "_max_d": F.max("d"),
        "max_abs_finite": F.max(F.when(F.abs("d") < F.lit(float("inf")), F.abs("d"))),
    }
    smallest = {"_min_l": F.min("l"), "_min_d": F.min("d")}
    per_batch = grown.groupBy(batch, "pos").agg(*[e.alias(c) for c, e in (added | largest | smallest).items()])
    until = Window.partitionBy("pos").orderBy(batch)
    totals = [F.sum(c).over(until) for c in added] + [F.max(c).over(until) for c in largest] + [F.min(c).over(until) for c in smallest]
    running = per_batch.select(batch, "pos", *[t.alias(c) for c, t in zip([*added, *largest, *smallest], totals)])
    return _described(running, infos, (batch, "n_frequent")).where(F.col(batch).isNotNull())


def cell_table(df: DataFrame, infos: list[C.ColumnInfo], shorten: bool = False) -> DataFrame:
    """A value table with one row per cell, for aggregates that needn't know which cells are equal or count them later."""
    return long_values(df, infos, shorten=shorten).withColumn("n", F.lit(1))


def simple_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The statistics of :func:`stats_from_values` that need no value counts, from one aggregation by column.

    Its shuffle is one small row per column and map task, however many values there are.
    ``n_distinct`` and ``mode_count`` are left out; the ``n_values_not_...`` columns count rows.
    """
    infos = C.columns_of(df, columns)
    return stats_from_values(cell_table(df, infos), infos).drop("n_distinct", "mode_count")


@dataclass
class TableProfile:
    """The value table and per-column statistics of one table.

    ``values`` and ``stats`` are lazy. Use :meth:`persisted` around several
    actions on the same profile so the scan and first shuffle run once.
    """

    infos: list[C.ColumnInfo]
    values: DataFrame
    stats: DataFrame
    #: The settings whose decisions a screened profile supports; None if all columns are counted exactly.
    screened_for: ReductionSettings | None = None
    #: Where the texts behind shortened values can be found; None if texts are whole.
    source: DataFrame | None = None

    def persisted(self) -> "_Persisted":
        return _Persisted(self)

    def info(self, name: str) -> C.ColumnInfo:
        for i in self.infos:
            if i.name == name:
                return i
        raise KeyError(name)


class _Persisted:
    def __init__(self, profile: TableProfile):
        self.profile = profile

    def __enter__(self) -> TableProfile:
        self.profile.values.persist(StorageLevel.MEMORY_AND_DISK)
        return self.profile

    def __exit__(self, *exc) -> None:
        self.profile.values.unpersist()


def profile(df: DataFrame, columns: list[str] | None = None, nan_is_null: bool = True, shorten: bool = False) -> TableProfile:
    """Profile ``df`` (or the named columns): value table and per-column statistics.

    With ``shorten``, long texts travel as their beginning and a digest. All statistics stay the same;
    the texts of kept categories are looked up when a plan is fitted. Values that are equally
    frequent and begin with the same 128 characters then rank in order of their digests.
    """
    infos = C.columns_of(df, columns)
    values = value_table(df, infos, nan_is_null=nan_is_null, shorten=shorten)
    return TableProfile(infos, values, stats_from_values(values, infos), source=df if shorten else None)


def top_values(values: DataFrame, positions: list[int] | None = None, k: int = 500, min_count: int = 50) -> DataFrame:
    """Kept categories of text columns: the ``k`` commonest present values with count >= ``min_count``.

    If no value of a column reaches ``min_count``, only its commonest value is kept.
    Ties rank by value ascending in code-point order. The row-number filter is
    planned as a per-partition group limit before the shuffle, so at most ``k``
    rows per column and map task cross the network.

    Returns ``(pos, value, n, rank)``.
    """
    present = values.filter(F.col("s").isNotNull() & F.col("d").isNull())
    if positions is not None:
        present = present.filter(F.col("pos").isin(*positions)) if positions else present.limit(0)
    w = Window.partitionBy("pos").orderBy(F.desc("n"), F.asc("s"))
    ranked = present.select("pos", F.col("s").alias("value"), "n", F.row_number().over(w).alias("rank"))
    return ranked.filter((F.col("rank") <= k) & ((F.col("n") >= min_count) | (F.col("rank") == 1)))