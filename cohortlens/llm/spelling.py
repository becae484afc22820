"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Pairs are found by pivotal grams: a word's bigrams are ordered by
how rare they are, the first ones form its prefix, and two of them that don't
overlap are its pivots, picked by dynamic programming for the least sum of
counts.  One edit spares one of the two pivots, which then stands in the other
word's prefix, or the same holds with the words swapped.

A spared gram also limits the positions: either the edit lies behind it, and all
up to the gram's end is equal, or before it, and all from its start on is equal.
At the word's far end, the last letters are equal too, unless the edit lies among
them, and then all before them is equal.  Pivots and prefixes therefore meet by
these equal parts, which keeps groups small however common a gram is.  Every pair
that meets is verified by its edit distance.

A word's form is its near word with the largest count (ties: the smallest in
code-point order), if that count is ``ratio`` times its own or more; its root is
the end of the chain of forms.  Null and empty texts hold no words, and
repeated documents count as often as they stand there.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import materialise

RUN = "[A-Za-zÀ-ÿ]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: A task hands its counts on when it holds so many words.
COUNTED = 300_000
#: Grams that one edit can destroy, and one more; letters compared at a word's far end.
PREFIX, END = 3, 3


def lower_ascii(word: str) -> str:
    """``word`` with A-Z in lower case and all else as it is."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def count_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """(word, n) of all words in ``text`` that have ``least_length`` letters or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(RUN).findall, Counter()

        def counted() -> pa.RecordBatch:
            lower = Counter()
            for word, n in counts.items():
                lower[lower_ascii(word)] += n
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update([w for w in find(text or "") if len(w) >= least_length])
                if len(counts) > COUNTED:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How many words hold each bigram; no more entries than the square of the alphabet."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    found = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    return {r["gram"]: r["count"] for r in found.collect()}


def choose_pivots(places: list[tuple[int, int]]) -> list[int]:
    """Positions of the two bigrams that don't overlap with the least sum of counts, from (position, count)."""
    places = sorted(places)
    cheapest: tuple[int, int] | None = None  # the best first pivot that ends before the current one
    best, at = (math.inf, 0, 0), 0
    for place, count in places:
        while places[at][0] <= place - 2:
            one = (places[at][1], places[at][0])
            cheapest = one if cheapest is None else min(cheapest, one)
            at += 1
        if cheapest:
            best = min(best, (cheapest[0] + count, cheapest[1], place))
    return [best[1], best[2]]


def word_keys(word: str, counts: dict[str, int]) -> tuple[list[int], list[int]]:
    """Checksums of the parts that a word's pivots and its prefix meet others by."""
    ranked = sorted((counts[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    prefix = [(i, n) for n, _, i in ranked[:PREFIX]]
    _, gram, last = ranked[PREFIX - 1]
    first, second = choose_pivots(prefix)
    if word[last + 1:last + 3] == gram:  # an inserted letter may shift this gram onto its own repetition
        prefix.append((last + 1, 0))

    def behind(i: int) -> str:
        return f"<{word[:i + 2]}.{word[-END:]}"

    def before(i: int) -> str:
        return f">{word[:END]}.{word[i:]}"

    # The other word may be a letter shorter or longer, so the pivots' side cuts its ends off in three ways.
    pivots = [behind(first), before(second), *(x for k in (-1, 0, 1) for x in ("(" + word[:k - END], ")" + word[END - k:]))]
    prefixes = [x for i, _ in prefix for x in (behind(i), before(i))] + ["(" + word[:-END], ")" + word[END:]]
    return [crc32(x.encode()) for x in pivots], [crc32(x.encode()) for x in prefixes]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n), both ways round, for all near pairs of ``words`` (word, n).

    Words are distinct and have five letters or more.
    """
    counts = gram_counts(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 5000):
                batch = whole.slice(at, 5000)
                both = [word_keys(w, counts) for w in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array([x[i] for x in both], pa.list_(pa.int64())) for i in (0, 1))],
                    ["word", "n", "pivots", "prefix"])

    keyed = words.select("word", "n").mapInArrow(run, "word string, n long, pivots array<long>, prefix array<long>")
    keyed = materialise(keyed, "word-keys")
    pivots = keyed.select("word", "n", F.explode("pivots").alias("key"))
    prefixes = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("prefix").alias("key"))
    met = pivots.join(prefixes, "key").where(
        (F.col("word") != F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1))
    once = met.select(
        F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b"),
        F.when(F.col("word") < F.col("near"), F.col("n")).otherwise(F.col("near_n")).alias("a_n"),
        F.when(F.col("word") < F.col("near"), F.col("near_n")).otherwise(F.col("n")).alias("b_n")).distinct()
    ways = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return once.select(ways.alias("pair")).select("pair.*")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of ``words`` (word, n)."""
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(
        -F.col("best.n") >= ratio * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))).alias("to"))
    found = materialise(found.select("word", "n", "n_near", "to.form", "to.form_n"), "word-forms")
    links = found.where("form is not null").select(F.col("word").alias("link"), F.col("form").alias("next"))
    # Counts grow ``ratio`` times a step, which bounds the chains' length.
    most = found.agg(F.max("form_n")).first()[0] or 1
    roots = links.select(F.col("link").alias("word"), F.col("next").alias("root"))
    for _ in range(int(math.log(most, ratio))):
        roots = roots.join(links, F.col("root") == F.col("link"), "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``docs`` (text) that are long and frequent enough."""
    words = count_words(docs, least_length).where(F.col("n") >= least_count)
    return group_variants(materialise(words, "words"), ratio)
