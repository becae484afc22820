"""Token files against the tokenizer library on whole texts.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from cohortlens.llm import token_files
from cohortlens.llm.tokens import TextEncoder
from cohortlens.session import new_work_dir

HARD = " \n\t ab'sé.,1  \x1c\x85\xa0\xad²½ªµ÷×Éÿ　ÀÇßΣİ'll<|>_日"
ODD = ["", " ", "  two  spaces ", "'S 'LL don't", "a<|endoftext|>b", "é x́", "x" * 5000, "word " * 5000, "\n\n  \n end"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_ids_equal_the_library(encoder):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(HARD) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, want in zip(texts, whole):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids, repr(text)


def test_files_hold_all_documents_in_order(spark):
    texts = [*ODD, None, "the same", "the same"]
    rows = [(3 * i % 13, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (5, "a repeated id", "x")]
    path = new_work_dir(spark, "token-test")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path, file)
    stored = token_files.read_token_files(spark, path)
    encode = TextEncoder(file).encode
    at, got = 0, {(r["shard"], r["offset"]): r for r in stored.join(token_files.shard_starts(stored), "shard").collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for (doc_id, text, _), key in zip(ordered, sorted(got), strict=True):
        row, ids = got[key], [*np.frombuffer(encode(text or ""), "<u4").tolist(), 1]
        assert (row["doc_id"], row["ids"], row["n_tokens"], row["shard_start"] + row["offset"]) == (doc_id, ids, len(ids), at)
        at += len(ids)
    sums = {(r["shard"], r["offset"]): r["ids_crc32"] for r in token_files.checksums(stored).collect()}
    assert sums == {k: zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for k, r in got.items()}

    found = token_files.read_token_files(spark, path, [5, 12])
    assert {r["doc_id"] for r in found.collect()} == {5, 12}
    assert "PushedFilters: [In(doc_id" in found._jdf.queryExecution().toString()


def test_no_documents(spark):
    path = new_work_dir(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    stored = token_files.read_token_files(spark, path)
    assert token_files.checksums(stored).count() == token_files.shard_starts(stored).count() == 0
