"""Checked jobs: the landed five-field source and the click extraction, with alerts that never stop them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.jobs.tables import read_table
from tablewright.operators import checks as Q
from tablewright.operators.alert_table import store_alerts
from tablewright.session import work_path
from tablewright.sources.landed import read_landed_csv

SOURCE_COLUMNS = ["c1", "c2", "c3", "c4", "c5"]
SOURCE_EXPECTED_ROWS = 10
CLICK_LIMIT = 1_000_000
CLICK_RULE_TEXT = f"n > {CLICK_LIMIT}"
EVENT_NULL_COLUMNS = ["user_id", "event_type", "device"]


def click_events(events: DataFrame) -> DataFrame:
    """Events whose type is exactly ``click`` (the predicate reaches the Parquet scan)."""
    return events.filter("event_type = 'click'")


def click_rule(n: int) -> bool:
    """More than one million clicks."""
    return n > CLICK_LIMIT


def _recorder(recorder: Q.CheckRecorder | None) -> Q.CheckRecorder:
    return recorder if recorder is not None else Q.CheckRecorder(notifier=Q.log_alert)


def checked_click_events(spark: SparkSession, tables_dir: str, recorder: Q.CheckRecorder | None = None) -> DataFrame:
    """The click extraction with its row-count rule and user_id non-null check (alerts only)."""
    rec = _recorder(recorder)

    @Q.expect_row_count(click_rule, rule_text=CLICK_RULE_TEXT, recorder=rec)
    @Q.assert_non_null(["user_id"], recorder=rec)
    def transform_events() -> DataFrame:
        return click_events(read_table(spark, tables_dir, "event_log"))

    return transform_events()


def expect_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the whole landed source against the expected 10 rows."""
    df = read_table(spark, tables_dir, "source_rows")
    results, alerts = Q.run_checks(df, [Q.RowCountCheck(expected=SOURCE_EXPECTED_ROWS)], "load_source_table")
    _recorder(None).record(results, alerts)
    rows = [(r.check, r.expected, r.actual, r.passed) for r in results]
    return spark.createDataFrame(rows, "check STRING, expected BIGINT, actual BIGINT, passed BOOLEAN")


def expect_row_count_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click count against the rule ``n > 1000000``."""
    clicks = click_events(read_table(spark, tables_dir, "event_log"))
    check = Q.RowCountCheck(rule=click_rule, rule_text=CLICK_RULE_TEXT)
    results, alerts = Q.run_checks(clicks, [check], "transform_events")
    _recorder(None).record(results, alerts)
    rows = [(r.check, r.rule, r.actual, r.passed) for r in results]
    return spark.createDataFrame(rows, "check STRING, rule STRING, actual BIGINT, passed BOOLEAN")


def assert_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the five source fields, and of rows with a NULL in any of them."""
    df = read_table(spark, tables_dir, "source_rows")
    results, alerts = Q.run_checks(df, [Q.NonNullCheck(tuple(SOURCE_COLUMNS))], "load_source_table")
    _recorder(None).record(results, alerts)
    r = results[0]
    rows = [(c, r.null_counts[c], r.null_counts[c] == 0) for c in SOURCE_COLUMNS]
    rows.append(("(any)", r.actual, r.actual == 0))
    return spark.createDataFrame(rows, "column_name STRING, n_null BIGINT, passed BOOLEAN")


def filter_any_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a NULL in user_id, event_type or device, all columns unchanged."""
    return Q.filter_any_null(read_table(spark, tables_dir, "event_log"), EVENT_NULL_COLUMNS)


def violation_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten events with a NULL user_id, each with the true number of such events."""
    events = read_table(spark, tables_dir, "event_log")
    results, _ = Q.run_checks(events, [Q.NonNullCheck(("user_id",))], "transform_events")
    n = results[0].actual
    offending = Q.filter_any_null(events, ["user_id"]).limit(Q.SAMPLE_ROWS)
    return offending.select("event_id", "received_at", F.lit(n).cast("bigint").alias("n_offending"))


@dataclass(frozen=True)
class LandedLoad:
    """The landed rows (unchanged) with their per-file check results and alerts, all as DataFrames."""

    rows: DataFrame
    results: DataFrame
    alerts: DataFrame

    def release(self) -> None:
        """Drop the cached per-file results once the caller is done with them."""
        self.results.unpersist()


LANDED_CHECKS = [Q.NonNullCheck(tuple(SOURCE_COLUMNS)), Q.RowCountCheck(expected=SOURCE_EXPECTED_ROWS)]


def checked_landed_batches(spark: SparkSession, landing_root: str, notifier=Q.log_alert) -> LandedLoad:
    """Load every landed CSV batch as text and check each file: exactly 10 rows, no NULL field.

    The checks run per file in one grouped aggregation; results and alerts stay
    in Spark (one row per file and check). With a notifier the alerts are sent at
    once and the grouped results stay cached for the caller (``release()`` drops
    them). The rows are returned unchanged.
    """
    rows = read_landed_csv(spark, landing_root, SOURCE_COLUMNS)
    results = Q.grouped_results(rows, LANDED_CHECKS, "src_file")
    alerts = Q.grouped_alerts(rows, LANDED_CHECKS, "load_source_table", "src_file", results)
    if notifier is not None:
        # Sending the alerts reads the results; keep them for the caller's own use of them.
        results.persist()
        Q.notify_all(alerts, notifier)
    return LandedLoad(rows, results, alerts)


def landed_check_results(spark: SparkSession, landing_root: str, alert_path: str, run: str) -> DataFrame:
    """Per landed file and check: passed, actual and expected. Alerts go to the table at ``alert_path`` under ``run``."""
    load = checked_landed_batches(spark, landing_root, notifier=None)
    store_alerts(load.alerts.withColumnRenamed("group", "src_file").withColumn("run", F.lit(run)), alert_path)
    return load.results.select(F.col("group").alias("src_file"), "check", "passed", "actual", "expected")


def alert_records(spark: SparkSession, tables_dir: str, landing_root: str) -> DataFrame:
    """One alert row per failed check of the landed-source load and the click extraction."""
    landed = checked_landed_batches(spark, landing_root, notifier=None).alerts
    rec = _recorder(None)
    checked_click_events(spark, tables_dir, rec)
    clicks = rec.alerts_frame(spark)
    return (
        landed.select("function_name", F.col("group").alias("src_file"), "subject", "actual", "body")
        .unionByName(clicks.select("function_name", "src_file", "subject", "actual", "body"))
    )


def daily_click_alerts(events: DataFrame) -> DataFrame:
    """The alerts that a run of the click checks raises on every UTC day, over all events received until then.

    All days are checked in one pass: counts by day add up to those of every run.
    """
    micros = F.unix_micros(F.col("received_at"))
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")).alias("day")
    is_click = F.coalesce(F.col("event_type") == "click", F.lit(False))
    missing = is_click & F.col("user_id").isNull()
    until = Window.orderBy("day")  # one row per day
    runs = events.groupBy(day).agg(F.count_if(is_click).alias("clicks"), F.count_if(missing).alias("missing"))
    runs = runs.select("day", *[F.sum(c).over(until).alias(c) for c in ("clicks", "missing")])
    # The first rows without an account serve every run that already had them.
    first = events.where(missing).select(day, "received_at", "event_id", F.to_json(F.struct(*events.columns)).alias("row"))
    sample = first.orderBy("received_at", "event_id", "row").limit(Q.SAMPLE_ROWS).agg(F.array_sort(F.collect_list(F.struct("day", "row"))).alias("first"))
    runs = runs.crossJoin(F.broadcast(sample))  # a single row of at most ten
    shown = F.array_join(F.transform(F.filter("first", lambda r: r.day <= F.col("day")), lambda r: r.row), "\n")
    count_body = F.format_string(f"The result has %d rows; the rule is {CLICK_RULE_TEXT}.", F.col("clicks"))
    null_body = F.concat(F.format_string(f"A value is missing in %d rows (required: user_id).\nAt most {Q.SAMPLE_ROWS} of them:\n", F.col("missing")), shown)
    alert = lambda failed, subject, body, actual: F.when(failed, F.struct(F.lit(subject).alias("subject"), body.alias("body"), F.col(actual).alias("actual")))
    raised = F.array(alert(F.col("clicks") <= CLICK_LIMIT, "[DQ-FAIL] Row count check in transform_events", count_body, "clicks"),
                     alert(F.col("missing") > 0, "[DQ-FAIL] NULLs detected in transform_events", null_body, "missing"))
    alerts = runs.select(F.col("day").cast("string").alias("run"), F.inline(F.filter(raised, lambda a: a.isNotNull())))
    return alerts.select(F.lit("transform_events").alias("function_name"), F.lit(None).cast("string").alias("src_file"), "subject", "body", "actual", "run")


def alert_history(spark: SparkSession, tables_dir: str, alert_path: str | None = None) -> DataFrame:
    """The alert table after every day's click checks have run, and have then all run again."""
    path, alerts = alert_path or work_path(spark, "alert_history"), daily_click_alerts(read_table(spark, tables_dir, "event_log"))
    store_alerts(alerts, path)
    return store_alerts(alerts, path).select(F.col("run").cast("date").alias("run_date"), "subject", "actual")


def filter_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events matching the SQL predicate ``event_type = 'click'``, without checks."""
    return click_events(read_table(spark, tables_dir, "event_log"))

FILTER_PREDICATE_SQL = """
SELECT * FROM event_log WHERE event_type = 'click'
"""


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests.

EXPECT_ROW_COUNT_SQL = """
SELECT 'row_count' AS "check", 10::BIGINT AS expected, count(*)::BIGINT AS actual, count(*) = 10 AS passed
FROM source_rows
"""

EXPECT_ROW_COUNT_RULE_SQL = """
SELECT 'row_count' AS "check", 'n > 1000000' AS rule, count(*)::BIGINT AS actual, count(*) > 1000000 AS passed
FROM event_log WHERE event_type = 'click'
"""

ASSERT_NON_NULL_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE c1 IS NULL) AS c1, count(*) FILTER (WHERE c2 IS NULL) AS c2,
         count(*) FILTER (WHERE c3 IS NULL) AS c3, count(*) FILTER (WHERE c4 IS NULL) AS c4,
         count(*) FILTER (WHERE c5 IS NULL) AS c5,
         count(*) FILTER (WHERE c1 IS NULL OR c2 IS NULL OR c3 IS NULL OR c4 IS NULL OR c5 IS NULL) AS "(any)"
  FROM source_rows),
l AS (FROM c UNPIVOT (n_null FOR column_name IN (c1, c2, c3, c4, c5, "(any)")))
SELECT column_name, n_null::BIGINT AS n_null, n_null = 0 AS passed FROM l
"""

FILTER_ANY_NULL_SQL = """
SELECT * FROM event_log WHERE user_id IS NULL OR event_type IS NULL OR device IS NULL
"""

CHECKED_CLICK_EVENTS_SQL = FILTER_PREDICATE_SQL
