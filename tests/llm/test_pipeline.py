"""The stages one after the other over small tables, with the odd documents among them."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_languages_that_were_not_learnt_are_removed(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 300").withColumn("source", F.col("lang"))
    docs = docs.withColumn("lang", F.expr("nullif(lang, 'es')"))
    kept = corpus_pipeline.known_language(spark, docs, sf001)
    share = {r.source: r.n for r in docs.join(kept.select("doc_id", F.lit(1.0).alias("k")).distinct(), "doc_id", "left").groupBy("source").agg(F.avg(F.coalesce("k", F.lit(0.0))).alias("n")).collect()}
    assert share["es"] < 0.1 and min(share[k] for k in ("de", "en", "fr")) > 0.97


def test_stages_keep_clean_documents_once(spark, data_root, odd_docs, tmp_out):
    folder = f"{tmp_out}/tables"
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = odd_docs.selectExpr("doc_id + 100000 as doc_id", "text", "lang", "source", "n_chars")
    docs.union(odd).union(docs.limit(5)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = kept
        stage(spark, before, folder).write.parquet(f"{tmp_out}/{i}")
        kept = spark.read.parquet(f"{tmp_out}/{i}")
        if name != "packing":
            assert kept.columns == docs.columns and kept.count() > 0
            assert kept.subtract(before).isEmpty()
        if name == "mixing":  # scarce languages are repeated, and nothing is lost
            assert before.exceptAll(kept).isEmpty()
        elif name != "packing":
            assert kept.count() <= before.count()
        if name == "near duplicates":
            assert kept.count() == kept.select("doc_id").distinct().count()
    assert kept.where("start = 0").count() == before.count()
    assert kept.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
    assert kept.where("octet_length(ids) = 4 * length and crc32(ids) = ids_crc32").count() == kept.count()
