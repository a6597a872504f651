"""A reduction that can be stopped at any time and finished later, without doing or losing anything twice.

The plan and a list of parts are saved before the first row is written. Each part is written to a
folder of its own, which is entered in a list once it is complete; only listed folders belong to the output.
What a stopped run left of an unfinished part is never read, and the next run writes that part anew.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.operators.profile import profile
from tablewright.operators.reduce import apply_plan, fit_plan
from tablewright.plans.reduction import DEFAULT, ReductionPlan, ReductionSettings
from tablewright.sources.parquet import write_parquet

DAY_MICROS = 86_400_000_000


def parts_by_day(df: DataFrame, column: str, parts: int = 8) -> list[str]:
    """SQL conditions that divide ``df`` by the UTC days of a timestamp column into parts of about equal size.

    Every row meets exactly one condition. They are ranges, so a scan skips files and row groups of other days.
    """
    day = F.floor(F.unix_micros(C.qcol(column)) / F.lit(DAY_MICROS))
    days = sorted((r.day, r["count"]) for r in df.groupBy(day.alias("day")).count().where("day is not null").collect())
    total, seen, cuts = sum(n for _, n in days), 0, []
    for d, n in days:
        if seen and seen * parts >= total * (len(cuts) + 1):
            cuts.append(f"timestamp_micros({d * DAY_MICROS})")
        seen += n
    name = C.sql_ident(column)
    if not cuts:
        return ["true"]
    middle = [f"{name} >= {a} AND {name} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{name} < {cuts[0]} OR {name} IS NULL", *middle, f"{name} >= {cuts[-1]}"]


@dataclass(frozen=True)
class RestartableReduction:
    """A reduction whose plan, parts and finished folders are kept under ``home`` on shared storage."""

    spark: SparkSession
    home: str
    plan: ReductionPlan
    parts: tuple

    @staticmethod
    def begin(df: DataFrame, home: str, fitted_on: str, parts: list[str], settings: ReductionSettings = DEFAULT) -> "RestartableReduction":
        """Fit and save the plan for ``df``, or take up the saved one.

        ``fitted_on`` identifies the input. A saved plan for other input or settings is refused with a
        ValueError, since its finished parts wouldn't fit. ``parts`` are conditions as :func:`parts_by_day` makes them.
        """
        spark = df.sparkSession
        saved = _read(spark, f"{home}/plan")
        if saved is None:
            write_parquet(spark.createDataFrame(list(enumerate(parts)), "part int, condition string").coalesce(1), f"{home}/parts")
            plan = replace(fit_plan(profile(df), settings), fitted_on=fitted_on)
            plan.save(spark, f"{home}/plan")
        else:
            plan = ReductionPlan.from_json("".join(r.value for r in saved.collect()))
            if plan.fitted_on != fitted_on or plan.settings != settings:
                raise ValueError(f"the plan saved in {home} was made for other input or settings")
        conditions = [r.condition for r in spark.read.parquet(f"{home}/parts").orderBy("part").collect()]
        return RestartableReduction(spark, home, plan, tuple(conditions))

    def finished(self) -> dict[int, str]:
        """The folder of every part that is complete."""
        listed = _read(self.spark, f"{self.home}/finished", "parquet")
        return {} if listed is None else {r.part: r.folder for r in listed.collect()}

    def write(self, df: DataFrame) -> DataFrame:
        """Write the parts that aren't finished yet and return the whole reduced table as read back."""
        done = self.finished()
        for part, condition in enumerate(self.parts):
            if part not in done:
                folder = f"{self.home}/data/{part:05d}-{uuid.uuid4().hex}"
                settings = self.plan.settings
                write_parquet(apply_plan(df.where(condition), self.plan), folder, settings.parquet_codec, settings.parquet_level)
                entry = self.spark.createDataFrame([(part, folder)], "part int, folder string").coalesce(1)
                write_parquet(entry, f"{self.home}/finished", mode="append")
        return self.spark.read.parquet(*[folder for _, folder in sorted(self.finished().items())])


def _read(spark: SparkSession, path: str, kind: str = "text") -> DataFrame | None:
    """What was written to ``path``, or None if nothing was or its write was interrupted."""
    try:
        found = spark.read.format(kind).load(path)
        return None if found.isEmpty() else found
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
