"""Bounded samples of labelled texts, to fit classifiers on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters taken from a text for fitting, from a place that depends on its digest.
EXCERPT = 4_000


def sample_per_label(rows: DataFrame, text: Column, label: Column, per_label: int, excerpt: int | None = EXCERPT) -> list[tuple[str, object]]:
    """About ``per_label`` (text, label) pairs of every label, at most twice as many in all.

    Rows are chosen by a digest of their text, so the sample doesn't depend on partitions.
    Long texts give one excerpt unless ``excerpt`` is None. Rows without text or label are left out.
    """
    labelled = rows.select(text.alias("text"), label.alias("label")).where("text is not null and label is not null")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return []
    digest = F.xxhash64("text")
    rates = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.2 * per_label / n))])
    chosen = labelled.where(F.pmod(digest, F.lit(1_000_003)) < 1_000_003 * rates[F.col("label")])
    if excerpt:
        begin = F.pmod(F.shiftrightunsigned(digest, 20), F.greatest(F.length("text") - excerpt, F.lit(0)) + 1)
        chosen = chosen.withColumn("text", F.substring(F.col("text"), (begin + 1).cast("int"), F.lit(excerpt)))
    found = chosen.limit(2 * per_label * len(counts)).collect()
    return sorted(((r.text, r.label) for r in found), key=lambda r: (str(r[1]), r[0]))
