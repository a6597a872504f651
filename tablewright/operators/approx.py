"""Bounded-memory statistics: approximate distinct counts and approximate frequent values.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) on the same
  present-value encoding as the exact profiler (NaN missing, ``-0.0`` as ``0.0``,
  nested values by canonical text), all columns in one aggregation. Each
  partial aggregate is a fixed-size sketch, so memory does not grow with the data
  and merging sketches is independent of partitioning. The default relative
  standard deviation of 1 % keeps estimates well inside a 5 % error bound;
  an empty column gives exactly 0 and a single value gives 1.
* Frequent values use Spark SQL's ``approx_top_k`` (a mergeable frequent-items
  sketch tracking ``max_items`` values per partial aggregate). With ``max_items``
  = 10,000 the count error is far below 0.5 % of the rows, and a value whose true
  count clearly exceeds the k-th largest is always reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import columns as C
from tablewright.operators.profile import encode_sql


def approx_distinct(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """(column_name, n_distinct_approx) for every column.

    Each present value is hashed to 64 bits (NULL stays NULL), the hashes of all
    columns are exploded into ``(pos, hash)`` rows and one sketch per column is
    built by ``groupBy(pos)``: the aggregation buffer holds one sketch, however
    wide the table is, and partial sketches merge before the shuffle.
    """
    infos = C.columns_of(df, columns)
    spark = df.sparkSession
    hashes = ", ".join(f"CASE WHEN ({encode_sql(i)}) IS NOT NULL THEN xxhash64({encode_sql(i)}) END" for i in infos)
    positions = F.expr("array(" + ", ".join(str(i.position) for i in infos) + ")")
    exploded = df.select(F.posexplode(F.expr(f"array({hashes})")).alias("i", "h")).select(
        F.element_at(positions, F.col("i") + 1).alias("pos"), "h"
    )
    sketches = exploded.groupBy("pos").agg(F.approx_count_distinct("h", rsd).alias("n_distinct_approx"))
    meta = spark.createDataFrame([(i.position, i.name) for i in infos], "position INT, column_name STRING")
    j = meta.join(F.broadcast(sketches), meta.position == sketches.pos, "left")
    return j.select("column_name", F.coalesce(F.col("n_distinct_approx"), F.lit(0)).cast("bigint").alias("n_distinct_approx"))


def approx_top_values(df: DataFrame, columns: list[str], k: int = 10, max_items: int = 10_000) -> DataFrame:
    """(column_name, value, n_approx): up to ``k`` most frequent present values per column, as text."""
    aggs = []
    for i, name in enumerate(columns):
        text = C.qcol(name).cast("string")
        sketch = F.expr(f"approx_top_k(__v{i}, {int(k)}, {int(max_items)}) FILTER (WHERE __v{i} IS NOT NULL)")
        aggs.append((text.alias(f"__v{i}"), sketch.alias(f"__t{i}")))
    src = df.select(*[a[0] for a in aggs])
    tops = src.agg(*[a[1] for a in aggs])

    def labelled(name: str):
        def to_row(e):
            return F.struct(F.lit(name).alias("column_name"), e["item"].alias("value"), e["count"].cast("bigint").alias("n_approx"))

        return to_row

    parts = [F.transform(F.col(f"__t{i}"), labelled(name)) for i, name in enumerate(columns)]
    return tops.select(F.inline(F.flatten(F.array(*parts)))).filter(F.col("value").isNotNull())
