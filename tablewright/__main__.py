"""Command line: profile, infer roles, and reduce tables with Spark.

Examples::

    python -m tablewright profile s3://bucket/wide/ --out s3://bucket/reports/profile
    python -m tablewright roles s3://bucket/wide/ --target y --out s3://bucket/reports/roles
    python -m tablewright reduce s3://bucket/wide/ s3://bucket/wide_reduced/ --plan s3://bucket/plans/wide
    python -m tablewright reduce-csv s3://bucket/raw/big.csv s3://bucket/out/ --work s3://bucket/work/ --preset chunked

Inputs ending in ``.csv`` (or ``--format csv``) are read as headered CSV text;
anything else as Parquet. Reports are written as Parquet when ``--out`` is given
and shown otherwise. The session is the one ``spark-submit`` provides; run
without a cluster it is a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("tablewright")
    spark = builder.getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    return spark


def _read(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    from tablewright.sources import csv as CSV

    if fmt == "csv" or (fmt is None and path.lower().endswith(".csv")):
        return CSV.missing_as_null(CSV.read_csv_text(spark, path))
    return spark.read.parquet(path)


def _emit(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.mode("overwrite").parquet(out)
    else:
        df.show(df.count(), truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("profile", help="per-column rows, missing, distinct, modal count and range")
    p.add_argument("input")
    p.add_argument("--format", choices=["csv", "parquet"])
    p.add_argument("--screen", action="store_true", help="sketch first; count exactly only columns near a threshold")
    p.add_argument("--out")

    r = sub.add_parser("roles", help="role of every column for modelling")
    r.add_argument("input")
    r.add_argument("--format", choices=["csv", "parquet"])
    r.add_argument("--target")
    r.add_argument("--out")

    d = sub.add_parser("reduce", help="profile, plan, apply and write compact Parquet")
    d.add_argument("input")
    d.add_argument("output")
    d.add_argument("--plan", help="where to save the fitted plan (JSON)")
    d.add_argument("--screen", action="store_true")
    d.add_argument("--max-rows-per-file", type=int)

    c = sub.add_parser("reduce-csv", help="reduce a CSV with inferred types")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("--work", required=True, help="shared folder for the staged text and the plan")
    c.add_argument("--preset", choices=["default", "chunked", "sampled"], default="default")
    c.add_argument("--multi-line", action="store_true", help="fields hold embedded newlines")
    c.add_argument("--columns", help="comma-separated names; other columns are neither profiled nor written")

    args = parser.parse_args(argv)
    spark = _session()

    from tablewright.operators import profile as P
    from tablewright.operators import reduce as RD
    from tablewright.operators import roles as R
    from tablewright.operators.screen import screened_profile

    if args.command == "profile":
        df = _read(spark, args.input, args.format)
        prof = screened_profile(df) if args.screen else P.profile(df, shorten=True)
        _emit(prof.stats.orderBy("position"), args.out)
    elif args.command == "roles":
        df = _read(spark, args.input, args.format)
        _emit(R.summary_frame(R.role_frame(P.profile(df, shorten=True).stats, args.target)), args.out)
    elif args.command == "reduce":
        df = spark.read.parquet(args.input)
        prof = screened_profile(df) if args.screen else P.profile(df, shorten=True)
        plan = RD.fit_plan(prof)
        if args.plan:
            plan.save(spark, args.plan)
        result = RD.reduce_table(df, args.output, plan=plan, max_records_per_file=args.max_rows_per_file,
                                 input_path=args.input)
        for metric, value in result.report_rows():
            print(f"{metric}\t{value}")
        print(f"bytes_before\t{result.bytes_before}\nbytes_after\t{result.bytes_after}")
    elif args.command == "reduce-csv":
        from tablewright.operators.reduce_csv import reduce_csv

        r = reduce_csv(spark, args.input, args.output, args.work, args.preset, multi_line=args.multi_line,
                       single_file=False, max_records_per_file=5_000 if args.preset == "chunked" else None,
                       plan_path=f"{args.work.rstrip('/')}/plan" if args.preset == "chunked" else None,
                       columns=args.columns.split(",") if args.columns else None)
        for metric, value in r.result.report_rows():
            print(f"{metric}\t{value}")
        for name, n in r.lost_fields.items():
            print(f"lost_fields {name}\t{n}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
