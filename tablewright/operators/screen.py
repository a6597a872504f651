"""Screened profiling: exact value counts only for the columns whose decisions depend on them.

Exact profiling shuffles one record per distinct value of every column, so a
nearly unique column moves about its own size across the network. Most rules,
though, only ask which side of a threshold a column's distinct ratio lies on.
The screened profile answers that first from fixed-size sketches:

1. **Sketch pass** -- one scan and one aggregation by column position with
   map-side partial aggregates only: row, present and missing counts, exact
   numeric ranges, a count of texts outside the boolean spellings, and a
   HyperLogLog++ estimate ``u~`` of the distinct present values. Its shuffle is
   one fixed-size buffer per column and map task, whatever the data.
2. **Selection** -- a column needs exact counts when any threshold lies within
   a relative ``margin`` of its estimate: the distinct ratios of the role
   rules (0.98, 0.20, 0.10 of present rows), the absolute counts 20 and 50, and
   the limits of the reduction settings: the low-cardinality share of all rows and the
   near-constant bound (a mode covering 99.5 % of present rows allows at most
   ``1 + 0.005 * nn`` distinct values).
   Text columns that may be low-cardinality are always counted exactly, since
   their kept categories need exact counts.
3. **Exact pass** -- the ordinary value table over the selected columns only.

For the other columns the statistics carry the estimate as ``n_distinct`` and a
NULL ``mode_count`` (their mode is provably below the near-constant bound), and
``exact`` is false. With the default 1 % relative standard deviation and a 5 %
margin every decision is five standard deviations away from flipping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.functions.tokens import BOOL_TOKENS, BOOL_TOKENS_CI
from tablewright.operators.profile import TableProfile, _whole, long_values, stats_from_values, value_table
from tablewright.plans.reduction import DEFAULT, ReductionSettings

RATIO_OF_PRESENT = (0.98, 0.20, 0.10)
COUNT_LIMITS = (20, 50)

STATS_SCHEMA = (
    "position INT, column_name STRING, spark_type STRING, family STRING, n_rows BIGINT, n_missing BIGINT, "
    "n_present BIGINT, n_distinct BIGINT, mode_count BIGINT, min_int BIGINT, max_int BIGINT, min_double DOUBLE, "
    "max_double DOUBLE, max_abs_finite DOUBLE, n_values_not_whole BIGINT, n_values_not_bool BIGINT, n_values_not_bool_ci BIGINT"
)


def sketch_stats(df: DataFrame, infos: list[C.ColumnInfo], rsd: float = 0.01) -> DataFrame:
    """Per column: rows, missing, exact ranges, distinct estimate; only fixed-size partial aggregates."""
    longs = long_values(df, infos)
    present = F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull()
    h = F.when(present, F.xxhash64("l", "d", "s"))
    s = F.when(F.col("d").isNull(), F.col("s"))
    return longs.groupBy("pos").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~present, F.lit(1))).alias("n_missing"),
        F.approx_count_distinct(h, rsd).alias("u_est"),
        F.min("l").alias("min_l"),
        F.max("l").alias("max_l"),
        F.min("d").alias("min_d"),
        F.max("d").alias("max_d"),
        F.max(F.when(F.abs("d") < F.lit(float("inf")), F.abs("d"))).alias("max_abs_finite"),
        F.count(F.when(F.col("d").isNotNull() & ~_whole(F.col("d")), F.lit(1))).alias("not_whole"),
        F.count(F.when(s.isNotNull() & ~s.isin(*BOOL_TOKENS), F.lit(1))).alias("not_bool"),
        F.count(F.when(s.isNotNull() & ~F.lower(s).isin(*BOOL_TOKENS_CI), F.lit(1))).alias("not_bool_ci"),
    )


def needs_exact(family: str, n_rows: int, n_present: int, u_est: int, margin: float, settings: ReductionSettings = DEFAULT) -> bool:
    """True when a rule threshold lies within ``margin`` (relative) of the estimate, or the column may be a category."""
    if n_present == 0:
        return False
    lo, hi = u_est * (1 - margin), u_est * (1 + margin)
    if settings.constant_threshold and lo <= 1 + (1 - settings.constant_threshold) * max(n_present, n_rows):
        return True
    if family == C.STRING and settings.category_sample_rows is not None:
        return True  # the first rows may make any text a category
    for limit in COUNT_LIMITS:
        if lo <= limit <= hi or hi < limit:
            return True
    for t in RATIO_OF_PRESENT:
        if lo <= t * n_present <= hi:
            return True
    if lo <= settings.low_card_fraction * n_rows + 1:
        return True
    return family == C.BOOLEAN


def screened_profile(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01, margin: float = 0.05,
                     settings: ReductionSettings = DEFAULT) -> TableProfile:
    """A profile whose value table holds only the columns near a decision threshold of ``settings``.

    The statistics have one row per column as in :func:`profile`; columns counted
    from sketches have an estimated ``n_distinct`` and a NULL ``mode_count``. The
    number of Spark jobs does not depend on the number of columns.
    """
    spark = df.sparkSession
    infos = C.columns_of(df, columns)
    sketches = {r.pos: r for r in sketch_stats(df, infos, rsd).collect()}
    exact, approx_rows = [], []
    for info in infos:
        r = sketches.get(info.position)
        n_rows = int(r.n_rows) if r else 0
        n_missing = int(r.n_missing) if r else 0
        u_est = int(r.u_est) if r else 0
        if needs_exact(info.family, n_rows, n_rows - n_missing, u_est, margin, settings):
            exact.append(info)
            continue
        is_int = info.family == C.INTEGER
        is_dbl = info.family in (C.FLOATING, C.DECIMAL)
        approx_rows.append((
            info.position, info.name, info.spark_type, info.family, n_rows, n_missing, n_rows - n_missing,
            u_est, 0 if n_rows == n_missing else None,
            r.min_l if is_int else None, r.max_l if is_int else None,
            r.min_d if is_dbl else None, r.max_d if is_dbl else None, r.max_abs_finite if is_dbl else None,
            int(r.not_whole), int(r.not_bool), int(r.not_bool_ci),
        ))
    values = value_table(df, exact)
    stats = stats_from_values(values, exact).withColumn("exact", F.lit(True))
    if approx_rows:
        approx = spark.createDataFrame(approx_rows, STATS_SCHEMA).withColumn("exact", F.lit(False))
        stats = stats.unionByName(approx)
    return TableProfile(infos, values, stats, settings)
