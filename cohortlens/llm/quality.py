"""Document quality rules: a threshold table compiled into one Spark projection.

Every measure is a built-in expression over the text, so the whole rule set
runs inside the scan: no shuffle and no user functions.  A null or empty text
has no words and is rejected.  Repeated rows get equal verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import WORD_BREAK, let, read_documents

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with on as at by an be are was or it from "
    "der die das und zu den von mit ist auf ein eine im des dem nicht "
    "le la les de des et un une du en est que pour dans sur au "
    "el los las y que una por con para del se su al lo"
).split()


@dataclass(frozen=True)
class Threshold:
    """A document passes if ``measure`` lies within [low, high]; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Length, symbol, stop-word and line ratios that ordinary prose keeps.
DEFAULT_THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("mean_word_length", low=2, high=20),
    Threshold("symbols_per_word", high=0.25),
    Threshold("stop_word_ratio", low=0.01),
    Threshold("duplicate_line_ratio", high=0.5),
    Threshold("repeated_word_ratio", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash and found by sorting, so a long text
    costs n log n.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    repeated = let(F.sort_array(windows), lambda s: F.transform(
        F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])),
        lambda x: x["i"]))
    # Each window covers three words, fewer where the next one overlaps it.
    return let(F.sort_array(repeated), lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
        F.lit(0), lambda a, x: a + x))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\f\r", "")) > 0)
    return let(F.filter(F.split(text, WORD_BREAK), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    ))


def compile_thresholds(m: Column, thresholds: tuple[Threshold, ...]) -> Column:
    """One boolean expression that is true where every threshold holds."""
    words = F.greatest(m["n_words"], F.lit(1))
    measures = {
        "n_words": m["n_words"],
        "mean_word_length": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "stop_word_ratio": m["n_stop_words"] / words,
        "duplicate_line_ratio": m["lines"]["dup"] / F.greatest(m["lines"]["n"], F.lit(1)),
        "repeated_word_ratio": m["n_repeat_words"] / words,
    }
    passed = F.lit(True)
    for t in thresholds:
        if t.low is not None:
            passed = passed & (measures[t.measure] >= t.low)
        if t.high is not None:
            passed = passed & (measures[t.measure] <= t.high)
    return passed


def keep_good_documents(docs: DataFrame, thresholds: tuple[Threshold, ...] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The documents that pass every threshold, with their own columns."""
    return docs.where(let(text_measures(docs["text"]), lambda m: compile_thresholds(m, thresholds)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    m = F.col("m")
    base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return docs.select("doc_id", text_measures(F.col("text")).alias("m")).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["dup"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"), (~base_failed & compile_thresholds(m, DEFAULT_THRESHOLDS)).alias("kept"))
