"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split by a pattern and equal words are encoded once.  All new words
of a batch are merged together: an inverted index holds, for each mergeable
pair, the positions where it stands, pairs are merged in rank order, and only
the neighbours of a merge are looked at again.  Decoding concatenates the
tokens' bytes.  Null texts count as empty and give no tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_documents, tokenizer_path

#: How the vocabulary's texts are split into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are handled in groups of about so many characters, and the word cache restarts beyond its size.
GROUP_CHARS, CACHE_WORDS = 2_000_000, 500_000


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_words(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of each word, by replaying merges over all words at once."""
    token: list[bytes | None] = []
    after: list[int] = []
    before: list[int] = []
    firsts = []
    for word in words:
        at = len(token)
        firsts.append(at)
        token += [word[i:i + 1] for i in range(len(word))]
        before += [-1, *range(at, at + len(word) - 1)]
        after += [*range(at + 1, at + len(word)), -1]
    places: dict[int, list[int]] = {}
    for i, j in enumerate(after):
        if j >= 0 and (rank := ranks.get(token[i] + token[j])) is not None:
            places.setdefault(rank, []).append(i)
    waiting = list(places)
    heapify(waiting)
    while waiting:
        rank = waiting[0]
        if not places[rank]:
            heappop(waiting)
            del places[rank]
            continue
        i = heappop(places[rank])
        if token[i] is None or (j := after[i]) < 0 or ranks.get(merged := token[i] + token[j]) != rank:
            continue
        token[i], token[j] = merged, None
        after[i] = after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] >= 0 and (new := ranks.get(token[left] + token[after[left]])) is not None:
                if new not in places:
                    places[new] = []
                    heappush(waiting, new)
                heappush(places[new], left)
    out = []
    for i in firsts:
        ids = []
        while i >= 0:
            ids.append(ranks[token[i]])
            i = after[i]
        out.append(ids)
    return out


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` one after another."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype("int32"))


class WordEncoder:
    """Encodes texts, remembering the tokens of words it has seen."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import regex

        self.ranks, self.split = ranks, regex.compile(PATTERN).findall
        self.reset()

    def reset(self) -> None:
        self.index: dict[str, int] = {}
        self.flat, self.sizes = np.zeros(0, "int32"), np.zeros(0, "int64")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of each text."""
        if len(self.index) > CACHE_WORDS:
            self.reset()
        index, known, counts, at = self.index, len(self.index), [], []
        for text in texts:
            words = self.split(text)
            counts.append(len(words))
            at += [index.setdefault(w, len(index)) for w in words]
        if len(index) > known:
            new = merge_words([w.encode() for w in list(index)[known:]], self.ranks)
            self.flat = np.concatenate([self.flat, np.fromiter((x for ids in new for x in ids), "int32")])
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, new), "int64")])
        at = np.array(at, "int64")
        sizes = self.sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)]).astype("int64")]
        return _gather(self.flat, (np.cumsum(self.sizes) - self.sizes)[at], sizes), np.diff(total)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids) of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(load_ranks(rank_file))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start = 0
            while start < len(texts):
                end, chars = start, 0
                while end < len(texts) and (end == start or chars + len(texts[end]) <= GROUP_CHARS):
                    chars += len(texts[end])
                    end += 1
                ids, sizes = encoder.encode(texts[start:end])
                lists = pa.ListArray.from_arrays(_offsets(sizes), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists], ["doc_id", "ids"])
                start = end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(load_ranks(rank_file).items(), key=lambda x: x[1])
        sizes = np.zeros(tokens[-1][1] + 1, "int64")
        sizes[[i for _, i in tokens]] = [len(t) for t, _ in tokens]
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(t for t, _ in tokens), "uint8")
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                lists = batch.column(1)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                each = np.concatenate([[0], np.cumsum(sizes[ids])])
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
                data = _gather(flat, starts[ids], sizes[ids])
                offsets = _offsets(np.diff(each[ends.astype("int64")]))
                decoded = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, offsets.buffers()[1], pa.py_buffer(data.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded bytes."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    both = decode(encode(read_documents(spark, data_dir, "doc_id", "text"), ranks), ranks)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
