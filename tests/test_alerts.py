"""The lasting alert table, daily click alerts and exact reading of landed files."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from tablewright.jobs import checks as J
from tablewright.operators import checks as Q
from tablewright.operators.alert_table import read_alerts


def land(root: str, name: str, rows: list[list[str]]) -> None:
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", newline="") as f:
        csv.writer(f).writerows([J.SOURCE_COLUMNS, *rows])


def test_landed_files_are_read_exactly_and_leave_alerts(spark, tmp_out):
    # Made-up batches: a quoted newline, spaces and signs in names, a missing field, and a short file.
    land(tmp_out, "in/a b/x+1%.csv", [["two\nlines", " padded ", 'say "hi"', "4", "5"]] + [list("12345")] * 9)
    land(tmp_out, "in/a b/short.csv", [list("12345"), ["1", "", "3", "4", "5"]])
    rows = J.checked_landed_batches(spark, f"{tmp_out}/in", notifier=None).rows.collect()
    assert len(rows) == 12 and {r.src_file for r in rows} == {"a b/x+1%.csv", "a b/short.csv"}
    assert ("two\nlines", " padded ", 'say "hi"') in {(r.c1, r.c2, r.c3) for r in rows}
    for _ in range(2):  # the second run adds nothing
        results = J.landed_check_results(spark, f"{tmp_out}/in", f"{tmp_out}/alerts", "monday").collect()
        alerts = read_alerts(spark, f"{tmp_out}/alerts").collect()
        failed = {(r.src_file, r.actual) for r in results if not r.passed}
        assert failed == {(a.src_file, a.actual) for a in alerts} == {("a b/short.csv", 2), ("a b/short.csv", 1)} and len(alerts) == 2
    J.landed_check_results(spark, f"{tmp_out}/in", f"{tmp_out}/alerts", "tuesday")
    assert read_alerts(spark, f"{tmp_out}/alerts").groupBy("run").count().count() == 2


def test_history_equals_a_check_per_day(spark, sf0001, tmp_out, monkeypatch):
    events = spark.read.parquet(f"{sf0001}/event_log.parquet")
    monkeypatch.setattr(J, "CLICK_LIMIT", 300)
    got = {}
    for r in J.alert_history(spark, sf0001, f"{tmp_out}/alerts").collect():
        assert got.setdefault((r.run_date, r.subject), r.actual) == r.actual
    want, days = {}, [r.day for r in events.select(F.to_date("received_at").alias("day")).distinct().orderBy("day").collect()]
    for day in [*days[:4], *days[-2:]]:
        clicks = J.click_events(events.where(F.to_date("received_at") <= F.lit(day)))
        _, alerts = Q.run_checks(clicks, [Q.RowCountCheck(rule=J.click_rule), Q.NonNullCheck(("user_id",))], "transform_events")
        want |= {(day, a.subject): a.actual for a in alerts}
    assert {k: v for k, v in got.items() if k[0] in {*days[:4], *days[-2:]}} == want
    stored = read_alerts(spark, f"{tmp_out}/alerts")
    assert stored.count() == len(got)
    last = stored.where(F.col("subject").contains("NULLs")).orderBy(F.desc("run")).first()
    assert len(last.body.split("\n")) == 2 + min(10, last.actual)
