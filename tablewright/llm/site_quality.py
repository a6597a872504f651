"""Document quality from the text and from where it was found.

A logistic classifier over a few measures of the text gives each document's evidence.
The expected share of good documents is added up per host and per path of the
host, and shrunk in two steps: a host's share towards the share of all documents, a path's
towards its host's. How strongly is learnt from how much hosts and paths really
differ (empirical Bayes), so a site with few documents says little. A document's final
probability combines its own evidence with what its neighbours say; its own share is
left out of their sums.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tokens import as_bytes
from tablewright.session import work_path

ALNUM = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
SYMBOLS = b"#*$%&|<>{}[]\\^~=_+@/"


def measures(text: bytes) -> list[float]:
    """What the classifier sees of a text, all but the first as shares."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n, size = max(len(words), 1), max(len(text), 1)
    marks = len(text.translate(None, ALNUM + b" \t\n\r\x0b\x0c"))
    return [
        math.log1p(len(words)),
        min(1.0, 20 * (size - len(text.translate(None, SYMBOLS))) / size),
        marks / size,
        len(set(words)) / n ** 0.75,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / max(len(lines), 1),
        min(size / n, 50.0) / 10,
        max(Counter(words).values(), default=0) / n,
        words.count(b"|") / n,
    ]


@dataclass
class QualityModel:
    """Logistic weights over standardised measures; the last weight is the constant."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, texts: list[bytes]) -> np.ndarray:
        x = (np.array([measures(t) for t in texts]).reshape(len(texts), -1) - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(np.column_stack([x, x ** 2, np.ones(len(x))]) @ self.weights, -12, 12)))


def fit_quality_model(texts: list[bytes], good: list[bool]) -> QualityModel:
    """Ridge-penalised logistic regression by Newton's method, both classes with equal weight."""
    raw = np.array([measures(t) for t in texts])
    center, scale = raw.mean(0), raw.std(0) + 1e-6
    x = (raw - center) / scale
    x, y = np.column_stack([x, x ** 2, np.ones(len(x))]), np.array(good, float)
    share = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + 0.5 * w
        w -= np.linalg.solve((x * (share * p * (1 - p) + 1e-6)[:, None]).T @ x + 0.5 * np.eye(len(w)), slope)
    return QualityModel(center, scale, w)


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> QualityModel:
    """Fits the classifier to about ``per_class`` labelled documents of either class (label 0 or 1).

    The ids are drawn from the labels first, so only that bounded list is broadcast to find
    the texts, of which the first 20,000 characters at most serve for fitting.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("good")).dropna()
    counts = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    if len(counts) < 2:
        raise ValueError("the labels need documents of both classes")
    rate = F.when(F.col("good"), 1.2 * per_class / counts[True]).otherwise(1.2 * per_class / counts[False])
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * rate).limit(3 * per_class)
    texts = docs.select(F.col(id_col).alias("id"), F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, 20_000).alias("text"))
    sample = sorted((r.text, r.good) for r in texts.join(F.broadcast(drawn), "id").limit(6 * per_class).collect())
    return fit_quality_model([t.encode("utf-8", "replace") for t, _ in sample], [good for _, good in sample])


def concentration(groups: DataFrame, mean: str) -> float:
    """How many documents the prior of a level is worth, from how far groups lie from ``mean`` beyond chance."""
    total, n_groups, between, within = groups.agg(
        F.sum("n"), F.count("*"), F.sum(F.expr(f"n * pow(good / n - {mean}, 2)")), F.sum(F.expr(f"n * {mean} * (1 - {mean})"))).first()
    if not total or not within or total <= n_groups:
        return 1e4
    chance = n_groups / total
    likeness = min(0.99, max(1e-4, (between / within - chance) / (1 - chance)))
    return 1 / likeness - 1


def score_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` plus a struct ``site_quality`` (evidence, site, quality, kept).

    ``evidence`` is the classifier's probability of a good document, ``site`` the shrunk share of
    good ones among its neighbours, ``quality`` both together, ``kept`` whether that reaches ``least``.
    NULL hosts and paths are groups of their own, and a NULL text is an empty one. The table of sites
    has a row per host and path; Spark broadcasts it only below its size threshold.
    """
    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(as_bytes(texts)), pa.float64())

    spark, part = docs.sparkSession, lambda c: F.coalesce(c.cast("string"), F.lit(""))
    # Never NULL: Spark would otherwise look for NULLs first and judge every text twice.
    evidence = F.coalesce(judge(F.col(text_col)), F.lit(0.0))
    judged = docs.withColumn("__place", F.struct(part(host).alias("host"), part(path).alias("path"))).withColumn("__p", evidence)
    sums = work_path(spark, "site_quality")
    judged.groupBy("__place").agg(F.count("*").alias("n"), F.sum("__p").alias("good")).write.parquet(sums)
    paths = spark.read.parquet(sums)
    hosts = paths.groupBy("__place.host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    n, good = hosts.agg(F.sum("host_n"), F.sum("host_good")).first()
    mean = (good or 0.0) / (n or 1)
    sites = paths.withColumn("host", F.col("__place.host")).join(hosts, "host")
    host_worth = concentration(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")), f"{mean!r}D")
    path_worth = concentration(sites, "(host_good / host_n)")
    sums = F.struct("n", "good", "host_n", "host_good").alias("__sums")
    # The document itself is taken out of the sums of its neighbours.
    of_host = f"(__sums.host_good - __p + {host_worth * mean!r}D) / (__sums.host_n - 1 + {host_worth!r}D)"
    of_path = f"(__sums.good - __p + {path_worth!r}D * {of_host}) / (__sums.n - 1 + {path_worth!r}D)"
    joined = judged.join(sites.select("__place", sums), "__place", "left")
    joined = joined.withColumn("__site", F.expr(f"least(0.999D, greatest(0.001D, {of_path}))"))
    quality = F.expr("__p * __site / (__p * __site + (1 - __p) * (1 - __site))")
    result = F.struct(F.col("__p").alias("evidence"), F.col("__site").alias("site"), quality.alias("quality"), (quality >= least).alias("kept"))
    return joined.withColumn("site_quality", result).drop("__place", "__p", "__sums", "__site")
