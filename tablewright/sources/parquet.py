"""Parquet reading and writing: zstd at a chosen level, bounded files, per-file row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet file, folder or glob; with ``columns``, only those are read from storage."""
    df = spark.read.parquet(path)
    if columns is not None:
        from tablewright.functions.columns import qcol

        df = df.select(*[qcol(c) for c in columns])
    return df


def write_parquet(
    df: DataFrame,
    path: str,
    codec: str = "zstd",
    level: int | None = 6,
    single_file: bool = False,
    max_records_per_file: int | None = None,
    mode: str = "overwrite",
) -> str:
    """Write ``df`` as Parquet with dictionary pages and column statistics.

    ``single_file`` funnels the rows through one task; use it only for outputs
    known to be small. ``max_records_per_file`` bounds the rows of every file.
    """
    out = df.repartition(1) if single_file else df
    w = out.write.mode(mode).option("compression", codec)
    if codec == "zstd" and level is not None:
        w = w.option("parquet.compression.codec.zstd.level", str(level))
    if max_records_per_file is not None:
        w = w.option("maxRecordsPerFile", str(int(max_records_per_file)))
    w.parquet(path)
    return path


def file_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows and bytes of every Parquet file under ``path``: (file_name, n_rows, file_size).

    Counts come from a scan of the file metadata columns only; no data column is read.
    """
    df = spark.read.parquet(path)
    return (
        df.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("file_size"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("file_size").alias("file_size"))
    )


def bytes_on_disk(spark: SparkSession, path: str) -> int:
    """Total bytes of the data files at ``path``, of any format; the files are listed, not read."""
    return int(spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0)
