"""Data-quality checks that alert and let the job go on.

A check suite runs as **one aggregation** over the checked table: the row count,
the number of rows with a NULL in any listed column (the true count, never capped)
and per-column NULL counts. Up to ten offending rows are fetched only when a
NULL check fails. With ``group_by`` the same aggregation runs per group (for
example per landed file), still in one job, and samples are taken per failing
group with a per-group row limit.

Checks never raise and never change the checked table: a failure produces an
:class:`Alert`, stored in a :class:`CheckRecorder` and handed to an optional
notifier. A notifier that raises is logged and ignored.

The decorators :func:`expect_row_count` and :func:`assert_non_null` stack like
ordinary decorators. Stacked decorators merge into one suite, run innermost first,
so a function with both checks still costs one aggregation.
"""

from __future__ import annotations

import functools
import logging
import operator
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import qcol

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10


@dataclass(frozen=True)
class RowCountCheck:
    """Passes when the row count equals ``expected``, or when ``rule(count)`` is true."""

    expected: int | None = None
    rule: Callable[[int], bool] | None = None
    rule_text: str | None = None
    name: str = "row_count"

    def passes(self, n: int) -> bool:
        if self.rule is not None:
            return bool(self.rule(n))
        return n == self.expected

    def describe(self) -> str:
        if self.rule is not None:
            return self.rule_text or getattr(self.rule, "__name__", "rule")
        return str(self.expected)


@dataclass(frozen=True)
class NonNullCheck:
    """Passes when no row has a NULL in any of ``columns`` (an empty list always passes)."""

    columns: tuple[str, ...]
    name: str = "non_null"


Check = RowCountCheck | NonNullCheck


@dataclass(frozen=True)
class CheckResult:
    """Outcome of one check on one table or group."""

    function_name: str
    check: str
    passed: bool
    actual: int | None
    expected: int | None = None
    rule: str | None = None
    columns: tuple[str, ...] = ()
    null_counts: dict = field(default_factory=dict)
    sample: tuple = ()
    group: str | None = None


@dataclass(frozen=True)
class Alert:
    """A message about a failed check, ready to send or store."""

    function_name: str
    subject: str
    body: str
    actual: int | None
    group: str | None = None


ALERT_SCHEMA = "function_name STRING, src_file STRING, subject STRING, body STRING, actual BIGINT"


class CheckRecorder:
    """Collects check results and alerts; forwards alerts to a notifier when one is given."""

    def __init__(self, notifier: Callable[[str, str], None] | None = None):
        self.notifier = notifier
        self.results: list[CheckResult] = []
        self.alerts: list[Alert] = []

    def record(self, results: list[CheckResult], alerts: list[Alert]) -> None:
        self.results.extend(results)
        for a in alerts:
            self.alerts.append(a)
            if self.notifier is not None:
                try:
                    self.notifier(a.subject, a.body)
                except Exception:
                    log.exception("notifier failed for %r; the job goes on", a.subject)

    def alerts_frame(self, spark) -> DataFrame:
        rows = [(a.function_name, a.group, a.subject, a.body, a.actual) for a in self.alerts]
        return spark.createDataFrame(rows, ALERT_SCHEMA)


def any_null(columns: tuple[str, ...] | list[str]) -> Column:
    """True where any of ``columns`` is NULL; false for an empty list."""
    return functools.reduce(operator.or_, (qcol(name).isNull() for name in columns), F.lit(False))


def filter_any_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in at least one of ``columns``; an empty list keeps no row."""
    return df.filter(any_null(columns))


def _null_columns(checks: list[Check]) -> tuple[str, ...]:
    cols: list[str] = []
    for c in checks:
        if isinstance(c, NonNullCheck):
            cols.extend(x for x in c.columns if x not in cols)
    return tuple(cols)


def suite_aggregate(df: DataFrame, checks: list[Check], group_by: str | None = None) -> DataFrame:
    """The one aggregation a suite needs: rows, rows with any NULL per NULL check, NULLs per column."""
    cols = _null_columns(checks)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(checks):
        if isinstance(c, NonNullCheck):
            aggs.append(F.count(F.when(any_null(c.columns), F.lit(1))).alias(f"any_null_{i}"))
    for j, name in enumerate(cols):
        aggs.append(F.count(F.when(qcol(name).isNull(), F.lit(1))).alias(f"null_{j}"))
    if group_by is None:
        return df.agg(*aggs)
    return df.groupBy(qcol(group_by).alias("_group")).agg(*aggs)


def _samples(df: DataFrame, check: NonNullCheck, failing: list[str | None], group_by: str | None) -> dict:
    if not failing:
        return {}
    offending = df.filter(any_null(check.columns))
    if group_by is None:
        return {None: tuple(offending.limit(SAMPLE_ROWS).collect())}
    # Offending rows exist only in failing groups; at most SAMPLE_ROWS per group are kept,
    # and the limit runs per partition before the shuffle.
    w = Window.partitionBy(qcol(group_by)).orderBy(F.monotonically_increasing_id())
    picked = (
        offending.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= SAMPLE_ROWS)
        .drop("_r")
        .collect()
    )
    out: dict = {}
    for r in picked:
        out.setdefault(r[group_by], []).append(r)
    return {k: tuple(v) for k, v in out.items()}


def run_checks(
    df: DataFrame,
    checks: list[Check],
    function_name: str,
    group_by: str | None = None,
) -> tuple[list[CheckResult], list[Alert]]:
    """Run a suite in one aggregation (plus one sample query per failing NULL check)."""
    rows = suite_aggregate(df, checks, group_by).collect()
    return _evaluate(rows, checks, function_name, df, group_by)


def _evaluate(rows, checks: list[Check], function_name: str, df: DataFrame, group_by: str | None):
    """Results and alerts from the suite's counter rows (one per group)."""
    cols = _null_columns(checks)
    app_id = df.sparkSession.sparkContext.applicationId
    results: list[CheckResult] = []
    alerts: list[Alert] = []
    for i, c in enumerate(checks):
        per_group = []
        for r in rows:
            group = r["_group"] if group_by is not None else None
            if isinstance(c, RowCountCheck):
                n = int(r["n_rows"])
                per_group.append((group, c.passes(n), n, r))
            else:
                n = int(r[f"any_null_{i}"])
                per_group.append((group, n == 0, n, r))
        samples = {}
        if isinstance(c, NonNullCheck):
            samples = _samples(df, c, [g for g, ok, _, _ in per_group if not ok], group_by)
        for group, ok, n, r in per_group:
            if isinstance(c, RowCountCheck):
                res = CheckResult(function_name, c.name, ok, n, expected=c.expected, rule=c.describe() if c.rule else None, group=group)
                if not ok:
                    body = f"The result has {n} rows; the rule is {c.describe()}.\nApplication {app_id}"
                    alerts.append(Alert(function_name, f"[DQ-FAIL] Row count check in {function_name}", body, n, group))
            else:
                counts = {name: int(r[f"null_{cols.index(name)}"]) for name in c.columns}
                sample = samples.get(group, ())
                res = CheckResult(function_name, c.name, ok, n, expected=0, columns=c.columns, null_counts=counts,
                                  sample=sample, group=group)
                if not ok:
                    shown = "\n".join(str(x) for x in sample)
                    body = (
                        f"A value is missing in {n} rows (required: {', '.join(c.columns)}).\n"
                        f"At most {SAMPLE_ROWS} of them:\n{shown}"
                    )
                    alerts.append(Alert(function_name, f"[DQ-FAIL] NULLs detected in {function_name}", body, n, group))
            results.append(res)
    return results, alerts


def log_alert(subject: str, body: str) -> None:
    """A notifier that writes each alert to the job's log."""
    log.warning("%s\n%s", subject, body)


DEFAULT_RECORDER = CheckRecorder(notifier=log_alert)


def _checked(check: Check, recorder: CheckRecorder | None, group_by: str | None):
    def decorator(func):
        # functools.wraps copies attributes, so only a function that is itself a check wrapper is merged;
        # any other decorator in between must keep its effect.
        merges = getattr(func, "__tw_wrapper__", None) is func
        base = func.__tw_base__ if merges else func
        inner = list(func.__tw_checks__) if merges else []
        suite = inner + [check]
        rec = recorder or getattr(func, "__tw_recorder__", None) or DEFAULT_RECORDER
        grp = group_by or getattr(func, "__tw_group_by__", None)

        @functools.wraps(base)
        def wrapper(*args, **kwargs) -> DataFrame:
            df = base(*args, **kwargs)
            try:
                results, alerts = run_checks(df, suite, base.__name__, grp)
                rec.record(results, alerts)
            except Exception:
                log.exception("checks of %s could not run; the job goes on", base.__name__)
                names = ", ".join(c.name for c in suite)
                rec.record([], [Alert(base.__name__, f"[DQ-FAIL] Checks could not run in {base.__name__}", f"Not checked: {names}", None, None)])
            return df

        wrapper.__tw_wrapper__ = wrapper
        wrapper.__tw_base__ = base
        wrapper.__tw_checks__ = suite
        wrapper.__tw_recorder__ = rec
        wrapper.__tw_group_by__ = grp
        return wrapper

    return decorator


def expect_row_count(expected: int | Callable[[int], bool], rule_text: str | None = None,
                     recorder: CheckRecorder | None = None, group_by: str | None = None):
    """Decorator: alert when the returned table's row count is not ``expected`` (or fails the rule)."""
    if callable(expected):
        check = RowCountCheck(rule=expected, rule_text=rule_text)
    else:
        check = RowCountCheck(expected=int(expected))
    return _checked(check, recorder, group_by)


def assert_non_null(columns: list[str], recorder: CheckRecorder | None = None, group_by: str | None = None):
    """Decorator: alert when any returned row has a NULL in one of ``columns``."""
    return _checked(NonNullCheck(tuple(columns)), recorder, group_by)


RESULT_SCHEMA = "src_file STRING, check STRING, passed BOOLEAN, actual BIGINT, expected BIGINT"


def grouped_results(df: DataFrame, checks: list[Check], group_by: str) -> DataFrame:
    """Per group and check: (group, check, passed, actual, expected), computed and kept in Spark.

    One grouped aggregation; the output has one row per group and check, so it
    is never brought to the driver whole, however many groups (files) there are.
    """
    agg = suite_aggregate(df, checks, group_by)
    parts = []
    for i, c in enumerate(checks):
        if isinstance(c, RowCountCheck):
            if c.rule is not None:
                raise ValueError("grouped checks take an exact expected row count, not a Python rule")
            actual = F.col("n_rows")
            expected = F.lit(c.expected).cast("bigint")
        else:
            actual = F.col(f"any_null_{i}")
            expected = F.lit(0).cast("bigint")
        parts.append(F.struct(F.lit(c.name).alias("check"), (actual == expected).alias("passed"),
                              actual.cast("bigint").alias("actual"), expected.alias("expected")))
    return agg.select(F.col("_group").alias("group"), F.inline(F.array(*parts)))


def grouped_alerts(df: DataFrame, checks: list[Check], function_name: str, group_by: str,
                   results: DataFrame | None = None) -> DataFrame:
    """One alert row per failed check and group: (function_name, group, subject, body, actual).

    NULL alerts carry up to ten offending rows per group as JSON lines; the rows are
    picked by a per-group row limit that runs before the shuffle.
    """
    results = results if results is not None else grouped_results(df, checks, group_by)
    failed = results.filter(~F.col("passed"))
    app_id = df.sparkSession.sparkContext.applicationId
    out = None
    for i, c in enumerate(checks):
        mine = failed.filter(F.col("check") == c.name)
        if isinstance(c, RowCountCheck):
            body = F.format_string(f"The result has %d rows; the rule is %d.\nApplication {app_id.replace('%', '%%')}",
                                   F.col("actual"), F.col("expected"))
            subject = F.lit(f"[DQ-FAIL] Row count check in {function_name}")
            alerts = mine.select(F.lit(function_name).alias("function_name"), "group", subject.alias("subject"),
                                 body.alias("body"), "actual")
        else:
            cols = list(c.columns)
            w = Window.partitionBy(qcol(group_by)).orderBy(F.monotonically_increasing_id())
            sample = (
                df.filter(any_null(cols))
                .select(qcol(group_by).alias("group"), F.to_json(F.struct(*[qcol(x) for x in df.columns])).alias("row"),
                        F.row_number().over(w).alias("_r"))
                .filter(F.col("_r") <= SAMPLE_ROWS)
                .groupBy("group")
                .agg(F.array_join(F.collect_list("row"), "\n").alias("sample"))
            )
            body = F.concat(
                F.format_string("A value is missing in %d rows (required: %s).\nAt most %d of them:\n", F.col("actual"),
                                F.lit(", ".join(cols)), F.lit(SAMPLE_ROWS)),
                F.coalesce(F.col("sample"), F.lit("")),
            )
            subject = F.lit(f"[DQ-FAIL] NULLs detected in {function_name}")
            alerts = mine.join(sample, "group", "left").select(
                F.lit(function_name).alias("function_name"), "group", subject.alias("subject"), body.alias("body"), "actual")
        out = alerts if out is None else out.unionByName(alerts)
    return out


def notify_all(alerts: DataFrame, notifier: Callable[[str, str], None]) -> int:
    """Send every alert row to ``notifier`` one partition at a time; a failing send is logged. Returns the count."""
    sent = 0
    for row in alerts.select("subject", "body").toLocalIterator():
        try:
            notifier(row.subject, row.body)
        except Exception:
            log.exception("notifier failed for %r; the job goes on", row.subject)
        sent += 1
    return sent


class DeferredChecks:
    """Checks that ride on the caller's own action instead of running a separate aggregation.

    ``checked.frame`` carries the suite's counters as observed metrics
    (``DataFrame.observe``); after the caller's action (a write, a count) has run,
    :meth:`finish` reads them, records results and alerts, and fetches an
    offending-row sample only when a NULL check failed. No extra scan happens
    when every check passes.
    """

    def __init__(self, df: DataFrame, checks: list[Check], function_name: str, recorder: CheckRecorder | None = None):
        from pyspark.sql import Observation

        self.source = df
        self.checks = list(checks)
        self.function_name = function_name
        self.recorder = recorder if recorder is not None else DEFAULT_RECORDER
        self.observation = Observation(f"checks_{function_name}")
        cols = _null_columns(self.checks)
        metrics = [F.count(F.lit(1)).alias("n_rows")]
        for i, c in enumerate(self.checks):
            if isinstance(c, NonNullCheck):
                metrics.append(F.count(F.when(any_null(c.columns), F.lit(1))).alias(f"any_null_{i}"))
        for j, name in enumerate(cols):
            metrics.append(F.count(F.when(qcol(name).isNull(), F.lit(1))).alias(f"null_{j}"))
        self.frame = df.observe(self.observation, *metrics)

    def finish(self) -> tuple[list[CheckResult], list[Alert]]:
        """Results and alerts from the observed counters; call after an action on :attr:`frame`."""
        from pyspark.sql import Row

        row = Row(**self.observation.get)
        results, alerts = _evaluate([row], self.checks, self.function_name, self.source, None)
        self.recorder.record(results, alerts)
        return results, alerts
