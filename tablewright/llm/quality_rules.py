"""Quality rules for texts, compiled from a threshold table into Spark expressions.

The measures and the verdicts are one projection over the text, without user functions.
A word is a run of characters other than the space and tab to carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very frequent words of the languages that the corpus is meant to hold.
STOP_WORDS = """
the of and to in a is that it for was on are with as be at by this have from or an not
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
de la le et les des en un du une que est pour qui dans par sur au plus ne se pas
el los las y en un una por con no su para es al lo como más o pero sus
""".split()


class Threshold(NamedTuple):
    """A document is kept only if the value of ``measure`` (an SQL expression) lies within the limits."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: The base rules: enough words, and not mostly repeated ones.
BASE_RULES = (
    Threshold("words", "n_words", least=50),
    Threshold("repeated words", "100 * n_repeat_words - 50 * n_words", most=0),
)
#: Limits on ratios; all are shares of words or lines but for the mean length of a word.
RULES = (
    Threshold("mean word length", "try_divide(word_chars, n_words)", 2, 15),
    Threshold("symbols", "try_divide(n_symbols, n_words)", most=0.1),
    Threshold("stop words", "try_divide(n_stop_words, n_words)", least=0.01),
    Threshold("repeated lines", "try_divide(n_dup_lines, n_lines)", most=0.3),
)
WHITE, SYMBOLS = r"[\x20\x09-\x0D]+", "#*$%&|<>"


def verdict(rules: tuple[Threshold, ...]) -> Column:
    """True where every limit of the table is kept; no words means no ratio, which keeps no limit."""
    tests = [f"({r.measure}) {sign} {limit}" for r in rules for sign, limit in ((">=", r.least), ("<=", r.most)) if limit is not None]
    return F.coalesce(F.expr(" and ".join(tests) or "true"), F.lit(False))


def repeated_words(words: str, size: int = 3) -> Column:
    """Number of words that lie in runs of ``size`` words found more than once, the first find included.

    The runs are sorted with their positions, those equal to a neighbour are marked, and
    the marked positions, in order, each add the words not covered by the next one.
    """
    run = ", ".join([f"{words}[i]", *(f"{words}[i + {k}]" for k in range(1, size))])
    pairs = f"array_sort(transform(sequence(0, size({words}) - {size}), i -> struct(xxhash64({run}) as h, i as i)))"
    marked = "filter(p, (x, k) -> (k > 0 and p[greatest(k - 1, 0)].h = x.h) or (k + 1 < size(p) and p[least(k + 1, size(p) - 1)].h = x.h))"
    places = f"array_sort(transform(filter(array({pairs}), p -> true), p -> transform({marked}, x -> x.i))[0])"
    covered = f"aggregate(a, struct(0L as n, -{size} as last), (s, i) -> struct(s.n + least({size}, i - s.last) as n, i as last), s -> s.n)"
    return F.expr(f"if(size({words}) < {size}, 0L, transform(array({places}), a -> {covered})[0])")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the measures that the thresholds refer to; a NULL text has no words and no lines."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    stop_words = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS))])
    split = docs.select(
        F.col(id_col).alias("id"),
        F.filter(F.split(text, WHITE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, WHITE, "")).cast("long").alias("word_chars"),
    )
    return split.select(
        "id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("words").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.array_contains(stop_words, F.lower(w)))).cast("long").alias("n_stop_words"),
    ).withColumnRenamed("id", id_col)


def apply_rules(docs: DataFrame, rules: tuple[Threshold, ...] = RULES, base: tuple[Threshold, ...] = BASE_RULES,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures with ``base_failed`` and ``kept``, one row per row of ``docs``, other columns ignored."""
    measured = measure(docs, id_col, text_col)
    return measured.select("*", (~verdict(base)).alias("base_failed"), (verdict(base) & verdict(rules)).alias("kept"))
