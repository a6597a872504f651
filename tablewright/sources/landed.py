"""Landed CSV batches: many small headered CSV files under one folder, read as text.

Every file is read with its header; all fields stay text (no type inference), an
empty field reads as NULL and other text is kept exactly. Each row carries
``src_file``, the file's path relative to the landing root, so checks can run per
file in one grouped aggregation instead of one job per file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.files import file_path


def relative_path(root: str) -> Column:
    """The part of a row's file path below ``root``, as the file is named."""
    prefix = re.sub("^file:/+", "/", root).rstrip("/") + "/"
    path = file_path()
    return F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def read_landed_csv(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """All CSV files below ``root`` as text, with ``src_file`` first.

    ``columns`` fixes the expected header (all STRING); otherwise it is read from
    the files' header lines. Quoted fields may hold newlines, so a file isn't divided among tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
    )
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` STRING" for c in columns))
    df = reader.csv(root)
    data_cols = [c for c in df.columns]
    return df.select(relative_path(root).alias("src_file"), *[F.col(f"`{c}`") for c in data_cols])
