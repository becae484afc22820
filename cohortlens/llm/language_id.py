"""Language identification by character n-gram models.

Each language has an interpolated Kneser-Ney model of letter trigrams.  The
models share sorted arrays of packed n-grams, so one binary search gives a
letter's probability in every language.  A text gets the language with the
lowest cross-entropy per letter, and is rejected if that lies beyond what
labelled texts of the language show.

Training reads a bounded sample of labelled texts.  Null texts and texts
without letters get ``und`` and are rejected.

Workers take texts from Arrow batches one at a time: a batch as Python strings
would hold all its texts twice, and workers keep that memory.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_documents

UNDETERMINED = "und"
DISCOUNT = 0.75
#: Labelled texts of each language to learn from, on average.
TEXTS_PER_LANGUAGE = 800
#: With fewer calibration texts, the spread of a language comes from all languages.
LEAST_TEXTS = 30
BITS = 21
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(sys.maxunicode + 1, 32, "uint32")
    for i in range(sys.maxunicode + 1):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    return table


def letters(text: str | None) -> np.ndarray:
    """Lower-case letters with single spaces between words and around them; empty without letters."""
    x = _folded()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")]
    x = np.concatenate([[32], x, [32]]).astype("uint64")
    x = x[np.concatenate([[True], (x[1:] != 32) | (x[:-1] != 32)])]
    return x if len(x) > 2 else x[:0]


def trigrams(x: np.ndarray) -> np.ndarray:
    return (x[:-2] << np.uint64(2 * BITS)) | (x[1:-1] << np.uint64(BITS)) | x[2:]


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of their values, and how often each occurs."""
    distinct, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return distinct, np.bincount(at, values, len(distinct)), n


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class KneserNey:
    """Interpolated trigram probabilities of one language, from trigram counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, letters_known: int) -> None:
        low, mid = np.uint64(2**BITS - 1), np.uint64(2 ** (2 * BITS) - 1)
        self.letters_known = letters_known
        self.tri, self.tri_n, _ = _sums(keys, counts)
        self.context, self.context_n, self.context_kinds = _sums(self.tri >> np.uint64(BITS), self.tri_n)
        self.bi, _, self.bi_n = _sums(self.tri & mid, self.tri_n)
        self.first, self.first_n, self.first_kinds = _sums(self.bi >> np.uint64(BITS), self.bi_n)
        self.one, _, self.one_n = _sums(self.bi & low, self.bi_n)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        low, mid = np.uint64(2**BITS - 1), np.uint64(2 ** (2 * BITS) - 1)
        at, known = _find(self.one, keys & low)
        kinds = self.one_n.sum()
        p = (np.where(known, self.one_n[at] - DISCOUNT, 0) + DISCOUNT * len(self.one) / self.letters_known) / kinds
        for grams, n, contexts, totals, followers, part in (
            (self.bi, self.bi_n, self.first, self.first_n, self.first_kinds, keys & mid),
            (self.tri, self.tri_n, self.context, self.context_n, self.context_kinds, keys),
        ):
            at, known = _find(grams, part)
            own, seen = _find(contexts, part >> np.uint64(BITS))
            p = np.where(seen, (np.where(known, n[at] - DISCOUNT, 0) + DISCOUNT * followers[own] * p) / totals[own], p)
        return p


@dataclass
class LanguageModel:
    languages: list[str]
    parts: list[KneserNey]
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)  # mean and spread of cross-entropy

    def __post_init__(self) -> None:
        if self.parts:
            self.keys = np.unique(np.concatenate([m.tri for m in self.parts]))
            self.table = np.log2(np.stack([m.probability(self.keys) for m in self.parts], 1)).astype("float32")

    def cross_entropies(self, text: str | None) -> tuple[np.ndarray, int] | None:
        """Bits per letter in each language, and the number of letters; None without letters."""
        x = letters(text)
        if not len(x) or not self.parts:
            return None
        keys = trigrams(x)
        at, known = _find(self.keys, keys)
        total = self.table[at[known]].sum(0, dtype="float64")
        if len(rest := keys[~known]):
            total = total + np.array([np.log2(m.probability(rest)).sum() for m in self.parts])
        return -total / len(keys), len(keys)

    def predict(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """(language, score, cross-entropy, rejected)."""
        if (found := self.cross_entropies(text)) is None:
            return UNDETERMINED, 0.0, None, True
        bits, n = found
        i = int(bits.argmin())
        mean, spread = self.limits.get(self.languages[i], (np.inf, 0.0))
        share = 1 / np.exp2((bits[i] - bits) * min(n, 100)).sum()
        return self.languages[i], float(share), float(bits[i]), bool(bits[i] > mean + 8 * spread + 8 / np.sqrt(n))


def rejection_limits(seen: dict[str, tuple[int, float, float]]) -> dict[str, tuple[float, float]]:
    """Mean and spread of each language from (texts, mean, spread) of its calibration texts.

    Few texts show neither well: their spread is at least that within all
    languages, widened by the error of the mean.  If all languages together
    have too few, such a language has no limit and rejects nothing.
    """
    free = sum(n - 1 for n, _, _ in seen.values())
    pooled = np.sqrt(sum(n * spread**2 for n, _, spread in seen.values()) / free) if free >= LEAST_TEXTS else np.inf
    return {lang: (mean, spread if n >= LEAST_TEXTS else float(max(spread, pooled) * np.sqrt(1 + 1 / n))) for lang, (n, mean, spread) in seen.items()}


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from (doc_id, text, lang); a fifth of the sample sets the rejection limits.

    The sample is drawn by a hash of ``doc_id``, so a rerun draws the same rows.
    What reaches the driver is bounded by the sample.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sample = labelled.where(draw < shares[F.col("lang")]).withColumn("calibrate", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                found = defaultdict(list)
                for lang, text in zip(*whole.slice(at, 500).columns):
                    found[lang.as_py()].append(trigrams(x) if len(x := letters(text.as_py())) else x)
                for lang, grams in found.items():
                    keys, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(keys)), pa.array(keys.astype("int64")), pa.array(n.astype("int64"))], ["lang", "gram", "n"])

    grams = sample.where(~F.col("calibrate")).select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if grams.empty:
        return LanguageModel([], [])
    known = len(np.unique(grams["gram"].to_numpy("uint64") & np.uint64(2**BITS - 1))) + 1
    parts = {lang: KneserNey(g["gram"].to_numpy("uint64"), g["n"].to_numpy("float64"), known) for lang, g in sorted(grams.groupby("lang"))}
    model = LanguageModel(list(parts), list(parts.values()))
    seen = predict(sample.where("calibrate"), model).where("cross_entropy is not null")
    rows = seen.groupBy("lang_pred").agg(F.count("*").alias("n"), F.avg("cross_entropy").alias("mean"), F.stddev_pop("cross_entropy").alias("spread")).collect()
    model.limits = rejection_limits({r["lang_pred"]: (r["n"], r["mean"], r["spread"]) for r in rows})
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text of (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"lang_pred": pa.string(), "score": pa.float64(), "cross_entropy": pa.float64(), "rejected": pa.bool_()}
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds.values()))], ["doc_id", *kinds])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PREDICTION_SCHEMA)


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is recognised, with their own columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def accepted(text: pa.Array) -> pa.Array:
        return pa.array([not shared.value.predict(t.as_py())[3] for t in text], pa.bool_())

    return docs.where(accepted("text"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which training never reads."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled documents that aren't held out; predict all."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    found = predict(docs, fit(docs.where(~held_out(docs["doc_id"]))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
