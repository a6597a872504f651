"""Token counts of documents, kept in a cache keyed by what the text says.

The cache is a Parquet table of (tokenizer version, content digest, count). Texts
are normalised before they are digested, the digests are joined to the stored
counts, and only the distinct texts that are missing get encoded and appended.
A corpus that was counted before, or that repeats itself, costs a join.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tokens import as_bytes, text_encoder, tokenizer_version
from tablewright.session import work_path

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def normalised(text: Column, words_apart: bool) -> Column:
    """Texts that the tokenizer can't tell apart become equal; NULL is the empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if words_apart else text


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens) per row of ``docs``, repeated rows included.

    ``cache_dir`` keeps the counts for later runs; without it a new folder under the
    session's shared work folder serves this call alone. Other columns of ``docs``
    are ignored. NULL texts count as empty: no bytes and no tokens. Runs that append
    the same text at the same time do no harm: a digest is read once.
    """
    spark = docs.sparkSession
    cache_dir = cache_dir or work_path(spark, "token_counts")
    version = tokenizer_version(tokenizer_path)
    apart = text_encoder(tokenizer_path).words_apart
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    content = F.unhex(F.sha2(normalised(text, apart), 256)).alias("content")

    def stored() -> DataFrame:
        kept = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        return kept.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            counts = [len(ids) // 4 for ids in encoder.ids(as_bytes(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
    distinct = rows.select(content, "text").dropDuplicates(["content"])
    missing = distinct.join(stored(), "content", "left_anti")
    (missing.mapInArrow(encode, "content binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_dir))
    wanted = rows.select("id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), content)
    return wanted.join(stored(), "content", "left").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
