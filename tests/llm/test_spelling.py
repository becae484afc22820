"""Spelling groups against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random

from cohortlens.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_all_near_pairs_are_found(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(5, 10))) for _ in range(1500)} | {"a" * k for k in range(5, 14)}
    found = spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    pairs = [(r["word"], r["near"]) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words for b in words if _near(a, b)}


def test_forms_and_roots(spark):
    counts = {"separate": 1000, "seperate": 100, "seperatte": 10, "seperattes": 1, "tiedword": 5, "tiedwora": 50, "tiedworb": 50, "alonehere": 9}
    rows = {r["word"]: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r["form"], r["root"], r["form_n"], r["n_near"]) for w, r in rows.items()} == {
        "separate": (None, "separate", None, 1), "seperate": ("separate", "separate", 1000, 2),
        "seperatte": ("seperate", "separate", 100, 2), "seperattes": ("seperatte", "separate", 10, 1),
        "tiedword": ("tiedwora", "tiedwora", 50, 2), "tiedwora": (None, "tiedwora", None, 2),
        "tiedworb": (None, "tiedworb", None, 2), "alonehere": (None, "alonehere", None, 0)}


def test_words_of_odd_texts(spark):
    texts = [None, "", "short", "Éclairs ÉCLAIRS éclairs", "Letters, letters; LETTERS9letters", "z" * 100_000, "z" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {"Éclairs": 2, "éclairs": 1, "letters": 4, "z" * 100_000: 2}
    grouped = spelling.spelling_variants(docs).collect()
    assert {r["word"] for r in grouped} == {"Éclairs", "letters", "z" * 100_000}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
