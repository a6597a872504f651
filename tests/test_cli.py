"""The command line: roles and a reduction of a table folder."""

from __future__ import annotations

import os

from tablewright.__main__ import main


def test_roles_and_reduce(spark, sf001, tmp_out, capsys):
    assert main(["roles", os.path.join(sf001, "train_rows.parquet"), "--target", "target"]) == 0
    assert "cat_varA" in capsys.readouterr().out
    out = os.path.join(tmp_out, "reduced")
    assert main(["reduce", os.path.join(sf001, "train_rows.parquet"), out, "--plan", os.path.join(tmp_out, "plan")]) == 0
    report = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert int(report["rows"]) == spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "train_rows.parquet")).count()


def test_profile_screened_to_parquet(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "profile")
    assert main(["profile", os.path.join(sf001, "event_log.parquet"), "--screen", "--out", out]) == 0
    stats = {r.column_name: r for r in spark.read.parquet(out).collect()}
    assert set(stats) == set(spark.read.parquet(os.path.join(sf001, "event_log.parquet")).columns)
    assert all(r.n_rows == stats["event_id"].n_rows for r in stats.values())
