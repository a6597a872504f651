"""Feature-role inference: label each column continuous, categorical, high-cardinality, datetime, drop or other.

The rules read only per-column statistics (distinct present values ``u`` and
present count ``nn``), so they are column expressions over the profile's ``stats``
frame: one row per column, never per data row.

Rules, in order:

1. Constant: ``u <= 1`` (an all-missing column counts). With ``drop_constant`` the
   column is removed before the later rules and gets no summary row.
2. ID-like: the lower-cased name holds one of ``id uuid guid ssn account email`` as
   a whole word (underscore is a word character, so ``user_id`` does not match), or
   ``nn > 0`` and ``u >= 0.98 * nn`` whatever the type.
3. Numeric, non-ID columns are categorical candidates if ``u <= 20`` or
   ``u / nn <= 0.10``; text and boolean non-ID columns are always candidates.
4. Candidates are ``high_card_cat`` if ``u >= 50`` or ``u / nn >= 0.20``, else
   ``categorical``.
5. Other non-ID numerics are ``continuous``; non-ID date/time columns ``datetime``;
   ID-like (or kept constant) columns ``drop``; everything else ``other``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.functions.tokens import ID_NAME_PATTERN
from tablewright.operators.profile import TableProfile, profile



@dataclass(frozen=True)
class RoleSettings:
    """Thresholds of the role rules."""

    low_card_max_unique: int = 20
    high_card_min_unique: int = 50
    high_card_min_ratio: float = 0.20
    id_unique_ratio: float = 0.98
    id_name_pattern: str = ID_NAME_PATTERN
    drop_constant: bool = True


def id_name_match(name: Column, pattern: str = ID_NAME_PATTERN) -> Column:
    """The first identifier word in the lower-cased name, NULL when there is none."""
    m = F.regexp_extract(F.lower(name), pattern, 1)
    return F.when(m != "", m)


def role_frame(stats: DataFrame, target: str | None = None, settings: RoleSettings = RoleSettings()) -> DataFrame:
    """Every rule's intermediate result, one row per column of ``stats`` (target removed).

    Columns: position, column_name, spark_type, family, n_present, n_unique,
    ratio, is_constant, id_by_name, matched, id_by_uniqueness, id_like,
    is_numeric, num_as_cat, is_candidate, kind, reason, in_summary.
    """
    s = stats
    if target is not None:
        s = s.filter(F.col("column_name") != F.lit(target))
    u = F.col("n_distinct")
    nn = F.col("n_present")
    ratio = F.try_divide(u.cast("double"), nn.cast("double"))
    is_constant = u <= 1
    matched = id_name_match(F.col("column_name"), settings.id_name_pattern)
    by_name = matched.isNotNull()
    by_unique = (nn > 0) & (u.cast("double") >= F.lit(settings.id_unique_ratio) * nn.cast("double"))
    considered = F.lit(True) if not settings.drop_constant else ~is_constant
    id_like = considered & (by_name | by_unique)
    family = F.col("family")
    is_numeric = family.isin(*C.NUMERIC_FAMILIES)
    num_as_cat = is_numeric & ~id_like & considered & (
        (u <= settings.low_card_max_unique)
        | (F.coalesce(ratio <= F.lit(settings.high_card_min_ratio / 2), F.lit(False)))
    )
    is_candidate = considered & ~id_like & (family.isin(C.STRING, C.BOOLEAN) | num_as_cat)
    high = (u >= settings.high_card_min_unique) | F.coalesce(ratio >= F.lit(settings.high_card_min_ratio), F.lit(False))
    kind = (
        F.when(is_candidate & high, "high_card_cat")
        .when(is_candidate, "categorical")
        .when(considered & is_numeric & ~id_like & ~num_as_cat, "continuous")
        .when(considered & (family == C.DATETIME) & ~id_like, "datetime")
        .when(id_like | is_constant, "drop")
        .otherwise("other")
    )
    reason = F.when(id_like, "id-like").when(is_constant, "constant").otherwise("")
    return s.select(
        "position",
        "column_name",
        "spark_type",
        "family",
        nn.alias("n_present"),
        u.alias("n_unique"),
        ratio.alias("ratio"),
        is_constant.alias("is_constant"),
        by_name.alias("id_by_name"),
        matched.alias("matched"),
        by_unique.alias("id_by_uniqueness"),
        id_like.alias("id_like"),
        is_numeric.alias("is_numeric"),
        num_as_cat.alias("num_as_cat"),
        is_candidate.alias("is_candidate"),
        kind.alias("kind"),
        reason.alias("reason"),
        considered.alias("in_summary"),
    )


def summary_frame(roles: DataFrame) -> DataFrame:
    """The role summary: (column, dtype, n_unique, pct_unique, suggested_kind, reason), sorted by kind then column."""
    return (
        roles.filter("in_summary")
        .select(
            F.col("column_name").alias("column"),
            F.col("spark_type").alias("dtype"),
            F.col("n_unique"),
            F.col("ratio").alias("pct_unique"),
            F.col("kind").alias("suggested_kind"),
            F.col("reason"),
        )
        .orderBy("suggested_kind", "column")
    )


def lists_frame(roles: DataFrame) -> DataFrame:
    """The four role lists as rows (list_name, column_name, position), names sorted by code point."""
    member = (
        F.when(F.col("kind") == "categorical", F.array(F.lit("categorical")))
        .when(F.col("kind") == "high_card_cat", F.array(F.lit("high_cardinality")))
        .when(F.col("kind") == "continuous", F.array(F.lit("continuous")))
        .otherwise(F.array().cast("array<string>"))
    )
    idc = F.when(F.col("id_like") | F.col("is_constant"), F.array(F.lit("id_like_or_constant"))).otherwise(F.array().cast("array<string>"))
    rows = roles.select(F.explode(F.array_union(member, idc)).alias("list_name"), "column_name")
    w = Window.partitionBy("list_name").orderBy("column_name")
    return rows.select("list_name", "column_name", (F.row_number().over(w) - 1).cast("int").alias("position"))


@dataclass(frozen=True)
class FeatureRoles:
    """Inferred roles of a table: the four sorted lists and the summary rows."""

    categorical: list[str]
    high_cardinality: list[str]
    continuous: list[str]
    id_like_or_constant: list[str]
    summary: list[dict] = field(default_factory=list)

    def model_features(self) -> list[str]:
        """The model's feature columns: continuous first, then categorical."""
        return list(self.continuous) + list(self.categorical)


def infer_roles(prof_or_df: TableProfile | DataFrame, target: str | None = None, settings: RoleSettings = RoleSettings()) -> FeatureRoles:
    """Infer roles and bring the (one row per column) result to the driver."""
    prof = prof_or_df if isinstance(prof_or_df, TableProfile) else profile(prof_or_df)
    rows = role_frame(prof.stats, target, settings).collect()
    by_kind: dict[str, list[str]] = {"categorical": [], "high_card_cat": [], "continuous": []}
    idc = []
    summary = []
    for r in rows:
        if r.kind in by_kind:
            by_kind[r.kind].append(r.column_name)
        if r.id_like or r.is_constant:
            idc.append(r.column_name)
        if r.in_summary:
            summary.append(
                {"column": r.column_name, "dtype": r.spark_type, "n_unique": r.n_unique, "pct_unique": r.ratio,
                 "suggested_kind": r.kind, "reason": r.reason}
            )
    summary.sort(key=lambda d: (d["suggested_kind"], d["column"]))
    return FeatureRoles(
        categorical=sorted(by_kind["categorical"]),
        high_cardinality=sorted(by_kind["high_card_cat"]),
        continuous=sorted(by_kind["continuous"]),
        id_like_or_constant=sorted(idc),
        summary=summary,
    )
