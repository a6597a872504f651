"""Comparing tables as multisets, whole rows or column by column, without matching rows one by one.

The values of both tables are counted in one aggregation, so a task holds each of its values once.
Values that are frequent are counted before the shuffle, so they cost one record per task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.functions.tokens import OTHER
from tablewright.operators import profile as P
from tablewright.operators.reduce import apply_plan
from tablewright.plans.reduction import ReductionPlan

VALUE = ["pos", "l", "d", "s"]


def rows_differing(one: DataFrame, other: DataFrame) -> int:
    """How many distinct rows don't occur equally often in both tables; columns are matched by place.

    Rows are compared by 128 bits of hashes, so the shuffle doesn't carry their texts.
    """
    def marked(df: DataFrame, sign: int) -> DataFrame:
        cells = [C.qcol(c) for c in df.columns]
        return df.select(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit(1), *reversed(cells)).alias("b"), F.lit(sign).alias("n"))

    return marked(one, 1).union(marked(other, -1)).groupBy("a", "b").agg(F.sum("n").alias("n")).where("n != 0").count()


def columns_compared(df: DataFrame, other: DataFrame) -> DataFrame:
    """Per column of ``df``: type, rows, missing and distinct present values, and whether ``other`` has every value as often.

    Both tables have the same columns. Returns (column_name, position, out_type, n_rows, n_missing, n_distinct, same).
    """
    infos = C.columns_of(df)
    values = P.cell_table(df, infos, shorten=True).withColumn("m", F.lit(0)).union(P.cell_table(other, C.columns_of(other), shorten=True).select(*VALUE, F.lit(0), "n"))
    values = values.groupBy(*VALUE).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    present = F.coalesce(F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull(), F.lit(False))
    stats = values.groupBy("pos").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count_if(present & (F.col("n") > 0)).alias("n_distinct"), F.bool_and(F.col("n") == F.col("m")).alias("same"))
    names = P.info_frame(df.sparkSession, infos)
    joined = names.join(F.broadcast(stats), names.position == stats.pos, "left")  # one row per column
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return joined.select("column_name", "position", F.col("spark_type").alias("out_type"), count("n_rows"), count("n_missing"), count("n_distinct"),
                         F.coalesce("same", F.lit(True)).alias("same"))


def reduction_losses(source: DataFrame, reduced: DataFrame, plan: ReductionPlan) -> DataFrame:
    """What a reduction changed, per source column: values gone, missing values filled, and numbers rounded.

    ``reduced`` is the written table as read back. A source value counts as kept as often as the column read
    back has it: categories under their own text, numbers narrowed to float as the float next to them.
    Returns (column_name, out_type, n_lost, n_filled, n_rounded, max_rel_error).
    """
    # Conversions that lose nothing are applied first, so that both sides have the same encoding.
    lossy = {d.column_name: d for d in plan.decisions if d.dropped or d.action in ("category", "float")}
    exact = replace(plan, decisions=tuple(d for d in plan.decisions if d.column_name not in lossy))
    infos = C.columns_of(source)
    floats, dropped, categories = ([i.position for i in infos if test(lossy.get(i.name))] for test in (
        lambda d: d is not None and d.action == "float", lambda d: d is not None and d.dropped, lambda d: d is not None and d.action == "category"))
    value = F.col("d")
    written = F.when(F.col("pos").isin(floats), value.cast("float").cast("double")).otherwise(value)
    finite = F.abs(value) < F.lit(float("inf"))
    error = F.when(finite & (value != 0) & F.col("pos").isin(floats), F.abs(F.col("w") - value) / F.abs(value))
    typed = apply_plan(source, exact)
    before = P.cell_table(typed, C.columns_of(typed), shorten=True).withColumn("w", written)
    before = before.select("pos", "l", F.col("w").alias("d"), "s", "n", F.lit(0).alias("kept"),
                           F.when(finite & (F.col("w") != value), F.col("n")).otherwise(0).alias("rounded"), error.alias("error"))
    places = {i.name: i.position for i in infos}
    read_back = [replace(i, position=places[i.name]) for i in C.columns_of(reduced)]
    after = P.cell_table(reduced, read_back, shorten=True).select(*VALUE, F.lit(0), "n", F.lit(0), F.lit(None).cast("double"))
    values = before.union(after).groupBy(*VALUE).agg(*[F.sum(c).alias(c) for c in ("n", "kept", "rounded")], F.max("error").alias("error"))

    present = F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull()
    gone = F.greatest(F.col("n") - F.col("kept"), F.lit(0))
    other = F.col("pos").isin(categories) & (F.col("s") == OTHER)
    losses = values.groupBy("pos").agg(
        F.sum(F.when(present & ~F.coalesce(other, F.lit(False)), gone)).alias("n_lost"),
        F.sum(F.when(~present & ~F.col("pos").isin(dropped), gone)).alias("n_filled"),
        F.sum("rounded").alias("n_rounded"), F.max("error").alias("max_rel_error"))
    types = {i.name: i.spark_type for i in C.columns_of(reduced)}
    names = source.sparkSession.createDataFrame([(i.position, i.name, types.get(i.name)) for i in infos], "position int, column_name string, out_type string")
    joined = names.join(F.broadcast(losses), names.position == losses.pos, "left")  # one row per column
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return joined.select("column_name", "out_type", count("n_lost"), count("n_filled"), count("n_rounded"), "max_rel_error")
