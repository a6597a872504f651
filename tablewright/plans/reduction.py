"""Reduction settings and the frozen reduction plan.

A plan holds one decision per input column. It is fitted once on a table's
profile and can be saved as a small JSON file, loaded elsewhere and applied to
new data without looking at the data it was fitted on.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

DROP_ACTIONS = ("drop_mostly_missing", "drop_near_constant")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Signed integer ranges, narrowest first.
SIGNED_RANGES = (
    ("tinyint", -128, 127),
    ("smallint", -32768, 32767),
    ("int", -2147483648, 2147483647),
    ("bigint", -9223372036854775808, 9223372036854775807),
)

# Unsigned classes by their largest value, narrowest first.
UNSIGNED_MAX = (("UInt8", 255), ("UInt16", 65535), ("UInt32", 4294967295))


@dataclass(frozen=True)
class ReductionSettings:
    """Rules of one reduction.

    ``missing_threshold``/``constant_threshold`` of None or 0 turn that drop off.
    ``constant_scope`` is ``any`` or ``text``; ``constant_denominator`` is
    ``present`` (present rows) or ``rows`` (all rows). ``booleans`` is None (typed
    input: no text-to-boolean step), ``exact`` or ``ci`` (case-insensitive).
    ``category_sample_rows`` decides low cardinality on the first N rows instead of
    the whole table; ``max_tracked_categories`` makes columns with more distinct
    values than the cap high-cardinality text. ``category_counts_null`` counts
    NULL as a distinct value in the low-cardinality test. ``unsigned`` reports an
    unsigned class for non-negative integers. ``all_missing_integer`` is the
    decision for an integer column without present values (``bigint`` or ``keep``).
    ``empty_is_missing`` makes a table without rows count as all missing.
    ``integral_doubles`` (opt-in) turns double columns whose present values are all
    finite whole numbers in the 64-bit range into narrowed integer columns (NaN
    becomes NULL).
    """

    missing_threshold: float | None = 0.98
    constant_threshold: float | None = 0.995
    constant_scope: str = "any"
    constant_denominator: str = "present"
    low_card_fraction: float = 0.01
    top_k: int = 500
    min_count: int = 50
    max_tracked_categories: int | None = None
    category_sample_rows: int | None = None
    category_counts_null: bool = False
    booleans: str | None = None
    unsigned: bool = False
    all_missing_integer: str = "bigint"
    empty_is_missing: bool = False
    integral_doubles: bool = False
    parquet_codec: str = "zstd"
    parquet_level: int = 6

    def with_booleans(self, mode: str | None) -> "ReductionSettings":
        return replace(self, booleans=mode)


# Whole-table rules of a single in-memory pass.
DEFAULT = ReductionSettings()
# Two-pass preset: text-only near-constant over all rows, sample-based low cardinality with a cap.
CHUNKED = ReductionSettings(
    constant_scope="text",
    constant_denominator="rows",
    max_tracked_categories=10_000,
    category_sample_rows=25_000,
    booleans="exact",
    empty_is_missing=True,
)
# Sampled-inference preset: case-insensitive booleans, unsigned classes, NULL counted as a category value.
SAMPLED = ReductionSettings(booleans="ci", unsigned=True, category_counts_null=True, all_missing_integer="keep")

PRESETS = {"default": DEFAULT, "chunked": CHUNKED, "sampled": SAMPLED}


@dataclass(frozen=True)
class ColumnDecision:
    """What a plan does with one input column."""

    column_name: str
    position: int
    in_type: str
    action: str
    out_type: str | None
    unsigned_class: str | None = None
    n_distinct: int | None = None
    kept_values: tuple[str, ...] | None = None
    n_other: int | None = None

    @property
    def dropped(self) -> bool:
        return self.action in DROP_ACTIONS

    @property
    def levels(self) -> tuple[str, ...] | None:
        """Sorted category levels: the kept values, plus OTHER when rows fell outside them."""
        if self.kept_values is None:
            return None
        levels = set(self.kept_values)
        if self.n_other:
            levels.add("OTHER")
        return tuple(sorted(levels))


@dataclass(frozen=True)
class ReductionPlan:
    """One frozen decision per input column, fitted on ``n_rows_profiled`` rows."""

    decisions: tuple[ColumnDecision, ...]
    n_rows_profiled: int
    settings: ReductionSettings = field(default_factory=ReductionSettings)
    #: Digest of the files the plan was fitted on, where a job may meet the plan again.
    fitted_on: str | None = field(default=None, compare=False)

    def decision(self, name: str) -> ColumnDecision | None:
        for d in self.decisions:
            if d.column_name == name:
                return d
        return None

    def keeping(self, names: list[str] | tuple[str, ...]) -> "ReductionPlan":
        """The plan without drops of the named columns, which later steps need whatever they hold."""
        kept = lambda d: replace(d, action="keep", out_type=d.in_type) if d.dropped and d.column_name in names else d
        return replace(self, decisions=tuple(map(kept, self.decisions)))

    def to_json(self) -> str:
        body = {
            "n_rows_profiled": self.n_rows_profiled,
            "settings": asdict(self.settings),
            "fitted_on": self.fitted_on,
            "decisions": [asdict(d) for d in self.decisions],
        }
        return json.dumps(body, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "ReductionPlan":
        body = json.loads(text)
        decisions = []
        for d in body["decisions"]:
            kv = d.get("kept_values")
            d["kept_values"] = tuple(kv) if kv is not None else None
            decisions.append(ColumnDecision(**d))
        return ReductionPlan(tuple(decisions), int(body["n_rows_profiled"]), ReductionSettings(**body["settings"]), body.get("fitted_on"))

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the plan as one small JSON text file under ``path`` (any Hadoop file system)."""
        spark.createDataFrame([(self.to_json(),)], "plan STRING").coalesce(1).write.mode("overwrite").text(path)
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ReductionPlan":
        rows = spark.read.text(path).collect()
        return ReductionPlan.from_json("".join(r.value for r in rows))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The plan as a table: one row per input column."""
        rows = [
            (d.column_name, d.position, d.in_type, d.action, d.out_type, d.unsigned_class, d.n_distinct,
             list(d.kept_values) if d.kept_values is not None else None, d.n_other, self.n_rows_profiled)
            for d in self.decisions
        ]
        schema = (
            "column_name STRING, position INT, in_type STRING, action STRING, out_type STRING, "
            "unsigned_class STRING, n_distinct BIGINT, kept_values ARRAY<STRING>, n_other BIGINT, n_rows_profiled BIGINT"
        )
        return spark.createDataFrame(rows, schema)
