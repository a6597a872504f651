"""How well a fitted classifier does on rows it hasn't seen: exact AUC, log-loss and cross-validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.operators.features import fit_role_model
from tablewright.sources.parquet import write_parquet

#: Ranges of scores that are ranked in tasks of their own.
RANGES = 200


def ranked_auc(scores: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """(group, auc): the share of all pairs of a row with label 1 and one with label 0 where the first has the
    higher score, ties counting half. NULL if a group lacks a label.

    Equal scores are counted together first. The distinct ones are ranked within ranges of about equal size,
    and the ranges' totals give what lies below each, so no task has to rank a whole group.
    """
    counts = scores.groupBy(group, score).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    steps = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    bounds = counts.groupBy(group).agg(F.percentile_approx(score, steps, 10_000).alias("bounds"))
    counts = counts.join(F.broadcast(bounds), group)  # one row per group
    counts = counts.withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col(score)))).drop("bounds")
    below = F.sum(F.col("zeros").cast("double"))
    within = Window.partitionBy(group, "range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("ones") * (F.coalesce(below.over(within), F.lit(0.0)) + F.col("zeros") / 2)
    totals = counts.withColumn("won", won).groupBy(group, "range").agg(F.sum("won").alias("won"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("won", F.col("won") + F.col("ones") * F.coalesce(below.over(before), F.lit(0.0)))
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return totals.groupBy(group).agg(F.try_divide(F.sum("won"), pairs).alias("auc"))


def log_loss(label: Column, margin: Column) -> Column:
    """Minus the logarithm of the true class's probability, from the logarithm of the odds, for any size of it."""
    wrong = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))


def cross_validate(df: DataFrame, target: str, key: str, continuous: list[str], categorical: list[str], work_dir: str, folds: int = 5) -> DataFrame:
    """(fold, n_train, n_test, auc, log_loss) of the role-based logistic model for every fold with rows to test.

    A row belongs to the fold that its integer key leaves as the remainder, so copies of a record are
    never in training and test at once. Means, deviations and levels are learnt from a fold's training rows
    alone. Missing and infinite values of continuous features count as the mean. A fold without
    training rows of both classes is an error. ``work_dir`` holds the scores of all folds.
    """
    fold = F.pmod(C.qcol(key), F.lit(folds)).cast("int")
    sizes = {r.fold: r["count"] for r in df.groupBy(fold.alias("fold")).count().collect()}
    scored = []
    for k in sorted(f for f in sizes if f is not None):
        train = df.where(~fold.eqNullSafe(F.lit(k)))
        model = fit_role_model(train, target, continuous, categorical, gaps="mean")
        keep = [F.lit(k).alias("fold"), F.lit(sum(sizes.values()) - sizes[k]).cast("long").alias("n_train"), C.qcol(target).cast("int").alias("label")]
        scored.append(model.margins(df.where(fold == k), keep))
    if not scored:
        return df.sparkSession.createDataFrame([], "fold int, n_train long, n_test long, auc double, log_loss double")
    write_parquet(reduce(DataFrame.union, scored), f"{work_dir}/scores", mode="error")
    scores = df.sparkSession.read.parquet(f"{work_dir}/scores")
    losses = scores.groupBy("fold", "n_train").agg(F.count(F.lit(1)).alias("n_test"), F.avg(log_loss(F.col("label"), F.col("margin"))).alias("log_loss"))
    return losses.join(ranked_auc(scores, "fold", "label", "margin"), "fold").select("fold", "n_train", "n_test", "auc", "log_loss")
