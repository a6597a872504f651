"""Data-quality checks: one aggregation per suite, true counts, alerts that never stop the job."""

from __future__ import annotations

import logging

from tablewright.operators import checks as Q


def _jobs(spark, group, fn):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        out = fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return out, len(sc.statusTracker().getJobIdsForGroup(group))


def test_stacked_decorators_share_one_aggregation(spark):
    rec = Q.CheckRecorder()
    df = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "a BIGINT, b STRING")

    @Q.expect_row_count(10, recorder=rec)
    @Q.assert_non_null(["a", "b"], recorder=rec)
    def load():
        return df

    @Q.expect_row_count(10, recorder=Q.CheckRecorder())
    def load_one_check():
        return df

    out, n_jobs = _jobs(spark, "stacked-checks", load)
    _, n_jobs_one = _jobs(spark, "one-check", load_one_check)
    assert out is df
    assert [r.check for r in rec.results] == ["non_null", "row_count"]
    assert all(r.passed for r in rec.results) and not rec.alerts
    # Two stacked checks cost the same single aggregation as one check.
    assert n_jobs == n_jobs_one


def test_true_null_count_and_bounded_sample(spark):
    rows = [(i, None if i % 3 == 0 else "x") for i in range(100)]
    df = spark.createDataFrame(rows, "a BIGINT, b STRING")
    results, alerts = Q.run_checks(df, [Q.NonNullCheck(("a", "b"))], "load")
    assert results[0].actual == 34 and not results[0].passed
    assert len(results[0].sample) == 10
    assert alerts[0].subject == "[DQ-FAIL] NULLs detected in load"
    assert "missing in 34 rows" in alerts[0].body


def test_rule_and_failing_notifier(spark, caplog):
    def broken_notifier(subject, body):
        raise RuntimeError("mail server down")

    rec = Q.CheckRecorder(notifier=broken_notifier)

    @Q.expect_row_count(lambda n: n > 1_000_000, rule_text="n > 1000000", recorder=rec)
    def clicks():
        return spark.range(5)

    with caplog.at_level(logging.ERROR):
        out = clicks()
    assert out.count() == 5
    assert rec.alerts[0].subject == "[DQ-FAIL] Row count check in clicks"
    assert "The result has 5 rows; the rule is n > 1000000." in rec.alerts[0].body
    assert any("notifier failed" in m for m in caplog.messages)


def test_grouped_checks_per_file(spark):
    rows = [("f1", "a")] * 10 + [("f2", None)] + [("f2", "b")] * 3
    df = spark.createDataFrame(rows, "src_file STRING, c1 STRING")
    results, alerts = Q.run_checks(df, [Q.RowCountCheck(expected=10), Q.NonNullCheck(("c1",))], "load_source_table",
                                   group_by="src_file")
    got = {(r.group, r.check): (r.passed, r.actual) for r in results}
    assert got == {("f1", "row_count"): (True, 10), ("f2", "row_count"): (False, 4),
                   ("f1", "non_null"): (True, 0), ("f2", "non_null"): (False, 1)}
    assert sorted((a.group, a.subject) for a in alerts) == [
        ("f2", "[DQ-FAIL] NULLs detected in load_source_table"), ("f2", "[DQ-FAIL] Row count check in load_source_table")]


def test_empty_column_list_keeps_no_row(spark):
    df = spark.createDataFrame([(None,)], "a STRING")
    assert Q.filter_any_null(df, []).count() == 0
    assert Q.filter_any_null(df, ["a"]).count() == 1


def test_grouped_results_and_alerts_stay_in_spark(spark):
    rows = [("f1", "a")] * 10 + [("f2", None)] * 12 + [("f3", "b")] * 3
    df = spark.createDataFrame(rows, "src_file STRING, c1 STRING")
    checks = [Q.NonNullCheck(("c1",)), Q.RowCountCheck(expected=10)]
    results = Q.grouped_results(df, checks, "src_file")
    got = {(r.group, r.check): (r.passed, r.actual) for r in results.collect()}
    assert got == {("f1", "non_null"): (True, 0), ("f1", "row_count"): (True, 10),
                   ("f2", "non_null"): (False, 12), ("f2", "row_count"): (False, 12),
                   ("f3", "non_null"): (True, 0), ("f3", "row_count"): (False, 3)}
    alerts = {(r.group, r.subject): r for r in Q.grouped_alerts(df, checks, "load", "src_file", results).collect()}
    assert set(alerts) == {("f2", "[DQ-FAIL] NULLs detected in load"), ("f2", "[DQ-FAIL] Row count check in load"),
                           ("f3", "[DQ-FAIL] Row count check in load")}
    body = alerts[("f2", "[DQ-FAIL] NULLs detected in load")].body
    assert body.startswith("A value is missing in 12 rows (required: c1).")
    assert len(body.split("At most 10 of them:\n", 1)[1].splitlines()) == 10
    sent = []
    assert Q.notify_all(Q.grouped_alerts(df, checks, "load", "src_file"), lambda s, b: sent.append(s)) == 3


def test_split_target_label_and_feature_list(spark, sf001):
    from tablewright.jobs import roles as RJ

    rows = RJ.split_target(spark, sf001)
    assert rows.schema["label"].dataType.simpleString() == "tinyint"
    wide = spark.read.parquet(f"{sf001}/features_wide.parquet")
    features = RJ.feature_columns(wide)
    assert "y" not in features and features == [c for c in wide.columns if c != "y"]
    assert RJ.feature_columns(wide.drop("y")) == features


def test_deferred_checks_ride_on_the_write(spark, tmp_out):
    import os

    rows = [(i, None if i % 4 == 0 else "x") for i in range(40)]
    df = spark.createDataFrame(rows, "a BIGINT, b STRING")
    rec = Q.CheckRecorder()
    deferred = Q.DeferredChecks(df, [Q.NonNullCheck(("b",)), Q.RowCountCheck(expected=40)], "load", rec)
    out = os.path.join(tmp_out, "written")
    _, n_jobs = _jobs(spark, "deferred-write", lambda: deferred.frame.write.parquet(out))
    _, plain_jobs = _jobs(spark, "plain-write", lambda: df.write.parquet(os.path.join(tmp_out, "plain")))
    assert n_jobs == plain_jobs  # the counters add no job to the write
    results, alerts = deferred.finish()
    got = {r.check: (r.passed, r.actual) for r in results}
    assert got == {"non_null": (False, 10), "row_count": (True, 40)}
    assert len(alerts) == 1 and "missing in 10 rows" in alerts[0].body
    assert spark.read.parquet(out).count() == 40


def test_other_decorators_between_checks_keep_their_effect(spark):
    import functools

    def only_even(func):
        @functools.wraps(func)
        def inner():
            return func().where("id % 2 = 0")
        return inner

    rec = Q.CheckRecorder()

    @Q.expect_row_count(5, recorder=rec)
    @only_even
    @Q.expect_row_count(10, recorder=rec)
    def numbers():
        return spark.range(10)

    assert numbers().count() == 5
    assert len(rec.results) == 2 and all(r.passed for r in rec.results)


def test_a_check_that_cannot_run_raises_an_alert(spark):
    rec = Q.CheckRecorder()

    @Q.assert_non_null(["no_such_column"], recorder=rec)
    def numbers():
        return spark.range(3)

    assert numbers().count() == 3
    assert [a.subject for a in rec.alerts] == ["[DQ-FAIL] Checks could not run in numbers"]
