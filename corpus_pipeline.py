"""From raw documents to training windows, in five stages that each keep their result as a table.

``run(spark, tables_dir)`` applies the stages to the table ``documents``. Every stage takes
(spark, docs, tables_dir) and works on all documents that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import jaccard_join, jobs, language, packing
from tablewright.llm.tokens import modest_batches
from tablewright.session import work_path


#: Words whose token ids a worker keeps while it packs. Executors still hold memory from the stages before.
PACKING_MEMO = 150_000


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents without letters and those that read like none of the labelled languages."""
    modest_batches(spark)
    model, least = language.fit_with_least_score(docs, F.col("text"), F.col("lang"))
    found = docs.withColumn("__found", language.predict_language(F.col("text"), model))
    return found.where(language.is_known(F.col("text"), F.col("__found"), model, least)).drop("__found")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that the text and its site together make out to be poor."""
    return jobs.site_scores(spark, docs, tables_dir).where("site_quality.kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    groups = jaccard_join.similar_documents(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__id"))
    one = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
    repeated = not kept.groupBy("__id").count().where("count > 1").isEmpty()
    return one.dropDuplicates(["doc_id", "text"]) if repeated else one


def balanced_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of languages with less than their target share of the tokens; none is left out."""
    return jobs.mixing_rates(spark, docs).select(*docs.columns, F.explode(F.expr("array_repeat(0, mix.copies)"))).select(docs.columns)


def training_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document in pieces, with their places in the training windows and a checksum."""
    return packing.pack_documents(docs, jobs.word_vocabulary(), jobs.WINDOW_TOKENS, memo_words=PACKING_MEMO).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("mixing", balanced_languages),
    ("packing", training_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed windows of all documents that pass the stages."""
    docs, folder = jobs.read_documents(spark, tables_dir), work_path(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
