"""The operators applied to whole tables: functions of (spark, tables_dir).

Vocabulary files are looked up in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.tables import read_table
from tablewright.llm import (
    best_position,
    chosen_path,
    inner_product,
    jaccard_join,
    language,
    merkle,
    mixing,
    packing,
    pseudo_likelihood,
    quality_rules,
    site_quality,
    token_counts,
    token_files,
)
from tablewright.llm.tokens import modest_batches
from tablewright.session import work_path

WINDOW_TOKENS = 2048


def word_vocabulary() -> str:
    """The vocabulary that the token jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``documents``, whose texts reach Python workers in small batches."""
    modest_batches(spark)
    return read_table(spark, tables_dir, "documents")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    counts = token_counts.count_tokens(read_documents(spark, tables_dir), word_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training windows, with a checksum of its ids."""
    return piece_places(packing.pack_documents(read_documents(spark, tables_dir), word_vocabulary(), WINDOW_TOKENS))


def piece_places(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' ids to bit-packed files and reports each document as read back from them."""
    files = token_files.write_token_files(read_documents(spark, tables_dir), work_path(spark, "token_files"), word_vocabulary())
    back = token_files.read_token_files(files)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the threshold table."""
    return quality_rules.apply_rules(read_documents(spark, tables_dir))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return inner_product.top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out), F.col("text"), F.col("lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def site_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with their quality: the source is the host, its section in one language the path."""
    model = site_quality.learn_quality(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return site_quality.score_quality(docs, model, F.col("source"), F.col("lang"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text evidence, site share, combined quality and verdict of every document."""
    return site_scores(spark, read_documents(spark, tables_dir), tables_dir).select("doc_id", "site_quality.*")


def document_pseudo_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model trained once on each document of the corpus."""
    docs = read_documents(spark, tables_dir)
    return pseudo_likelihood.score_documents(docs, pseudo_likelihood.train_window_model(docs, rounds=1))


#: Target shares of the tokens among these languages; one that isn't named keeps the share it has.
DOMAIN_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
#: How often a document of a scarce language is repeated at most.
MOST_COPIES = 16.0


def mixing_rates(spark: SparkSession, docs: DataFrame, budget: float | None = None) -> DataFrame:
    """``docs`` with ``mix``: tokens and language probabilities, the rate that reaches the target shares, and copies to take.

    ``budget`` is the number of tokens to take in all. Without one, every document is taken at
    least once, and scarce languages are repeated to reach their shares.
    """
    model = mixing.learn_domains(docs, F.col("text"), F.col("lang"))
    members = work_path(spark, "mixing")
    docs.withColumn("mix", mixing.membership(F.col("text"), model)).write.parquet(members)  # each text is classified once
    rated = spark.read.parquet(members)
    weights = [DOMAIN_WEIGHTS.get(d) for d in model.domains]
    rates = mixing.fit_rates(rated.select("mix.*"), weights, MOST_COPIES, least=1.0 if budget is None else 0.0, budget=budget)
    rated = rated.withColumn("mix", F.struct("mix.*", rates.of("mix.p").alias("rate")))
    return rated.withColumn("mix", F.struct("mix.*", mixing.copies(F.col("mix.rate"), "doc_id", "text").alias("copies")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens, language probabilities, rate and copies of every document."""
    return mixing_rates(spark, read_documents(spark, tables_dir)).select("doc_id", "mix.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return jaccard_join.similar_documents(read_documents(spark, tables_dir))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Every document's place in the dataset's Merkle tree, and whether the text ``received`` fits the root.

    The tree is built over ``text`` and the other columns of documents, one branch per language.
    ``folded_root`` is the root that the received record leads to with the proof of the original.
    """
    record = lambda text: merkle.record_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
    rows = merkle.merkle_proofs(docs, record("text"), F.col("lang"), F.col("doc_id"), [F.col("doc_id"), record("received").alias("received")])
    folded = merkle.root_from(F.col("received"), F.col("merkle.proof"))
    rows = rows.select("doc_id", "merkle.leaf", "merkle.subroot", "merkle.root", merkle.proof_digest(F.col("merkle.proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def near_duplicate_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents that share at least 85 % of their three-word runs, and the one to keep of each."""
    return chosen_path.near_duplicate_sets(read_documents(spark, tables_dir))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    return best_position.search_documents(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
