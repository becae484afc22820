"""Token ids of a corpus in ORC files, in ascending ``doc_id`` order.

Each file holds one range of documents.  ORC writes the ids run-length encoded
in stripes, with row indexes and a Bloom filter on ``doc_id``: tasks read the
stripes of one file side by side, and a search for documents skips stripes and
row groups by their metadata.  ``offset`` is where a document's ids start in
its shard, so only the shards' totals are needed to place it in the corpus.

A null text counts as empty and holds the end token alone.  Documents with a
null ``doc_id`` come first; those that share one are ordered by their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_documents, tokenizer_path
from cohortlens.llm.tokens import encode_texts
from cohortlens.session import new_work_dir

SCHEMA = "shard int, doc_id long, offset long, n_tokens int, ids array<int>"
ORC = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.stripe.size": 64 << 20,
       "orc.row.index.stride": 10_000, "compression": "zstd"}
#: Documents handed on at a time.
GROUP = 256


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write the ids of ``docs`` (doc_id, text), each closed by ``end_id``, as ORC files below ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, offset = end_id.to_bytes(4, "little"), 0
        for whole in batches:
            for at in range(0, len(whole), GROUP):
                batch = whole.slice(at, GROUP)
                encoded = [ids + end for ids in encode_texts(batch.column(2).to_pylist(), tokenizer_file)]
                sizes = np.array([len(ids) // 4 for ids in encoded])
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(offset + ends - sizes), pa.array(sizes, pa.int32()), lists],
                    ["shard", "doc_id", "offset", "n_tokens", "ids"])
                offset += int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", "text"))
    shards = ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    shards.mapInArrow(run, SCHEMA).write.options(**ORC).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The stored documents, or only those asked for, found by the files' indexes and Bloom filters."""
    stored = spark.read.schema(SCHEMA).orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(list(doc_ids)))


def shard_starts(stored: DataFrame) -> DataFrame:
    """(shard, shard_start): the number of ids before each shard; reads the counts alone."""
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))


def checksums(stored: DataFrame) -> DataFrame:
    """(shard, doc_id, offset, n_tokens, ids_crc32), the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            data = memoryview(lists.flatten().to_numpy(zero_copy_only=False).astype("<i4")).cast("B")
            ends = 4 * np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype("int64"))
            found = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends.tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.int64())],
                                             ["shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    return stored.select("shard", "doc_id", "offset", "n_tokens", "ids").mapInArrow(
        run, "shard int, doc_id long, offset long, n_tokens int, ids_crc32 long")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents, read the files back and say where each document stands in them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir, "doc_id", "text"), path, tokenizer_path("word_bpe_49k.json"))
    stored = read_token_files(spark, path)
    # One row a shard, so at most as many as there are shuffle partitions.
    placed = checksums(stored).join(F.broadcast(shard_starts(stored)), "shard")
    return placed.select("doc_id", (F.col("shard_start") + F.col("offset")).alias("start"),
                         F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
