"""Pack tokenised documents into as few fixed-length training sequences as possible.

A packing depends only on how many pieces there are of each length, and there
are at most ``capacity`` lengths.  So the driver plans on that small histogram
and Spark places the pieces: those of one length are interchangeable, and each
takes the place of its rank among them.

The plan first applies Martello and Toth's dominance rules: a piece with a
partner that fills the sequence exactly, or that can have one partner at most,
is fixed together with its largest partner, since no other set around it can
do better.  Best fit, longest first, packs what remains.

Null texts count as empty: one piece that holds the end token alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import materialise, read_documents, tokenizer_path
from cohortlens.llm.tokens import encode_texts

CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
RUN_SCHEMA = "length long, first_rank long, n long, first_sequence long, per_sequence long, base long"
#: Pieces of one length are ranked in this many independent groups, so that no length is a hot key.
RANK_GROUPS = 1024


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenise every text and cut those over ``capacity`` tokens; the first piece is the short one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closing = end_id.to_bytes(4, "little")
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
        for batch in batches:
            rows = []
            # One text at a time: a batch as Python strings would hold all its texts twice, and workers keep that memory.
            texts = (t.as_py() for t in batch.column(1))
            for doc_id, encoded in zip(batch.column(0).to_pylist(), encode_texts(texts, tokenizer_file)):
                ids = encoded + closing
                n = len(ids) // 4
                start, end, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds.values())], [*kinds])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def _fix_dominating_sets(left: Counter, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take dominating sets out of ``left``; returns (number of sequences, [(length, count)])."""
    fixed, changed = [], True
    while changed:
        changed = False
        sizes = sorted(s for s, n in left.items() if n)
        for s in reversed(sizes.copy()):
            while left[s]:
                left[s] -= 1
                rest = sizes if left[s] else [x for x in sizes if x != s]
                at = bisect_right(rest, capacity - s)
                partner = rest[at - 1] if at else None
                least_two = 0
                if rest:
                    least_two = 2 * rest[0] if left[rest[0]] > 1 else rest[0] + rest[1] if len(rest) > 1 else capacity + 1
                left[s] += 1
                if partner is None:
                    n, held = left[s] if s * 2 > capacity else 1, [(s, 1)]
                elif s + partner == capacity or s + least_two > capacity:
                    n, held = (left[s] // 2, [(s, 2)]) if partner == s else (min(left[s], left[partner]), [(s, 1), (partner, 1)])
                else:
                    break
                for size, k in held:
                    left[size] -= n * k
                sizes = [x for x in sizes if left[x]]
                fixed.append((n, held))
                changed = True
    return fixed


def _best_fit(left: Counter, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best fit, longest first, over whole groups of equal sequences."""
    groups: dict[int, list] = {}  # free space -> [(number of sequences, contents)]
    free: list[int] = []

    def put(space: int, n: int, held: list) -> None:
        if n:
            if space not in groups:
                groups[space] = []
                insort(free, space)
            groups[space].append((n, held))

    for s in sorted((s for s, n in left.items() if n), reverse=True):
        c = left[s]
        while c:
            at = bisect_left(free, s)
            if at < len(free):
                space = free[at]
                n, held = groups[space].pop()
                if not groups[space]:
                    del groups[space]
                    free.pop(at)
            else:
                space, n, held = capacity, -(-c // (capacity // s)), []
            k = space // s
            whole = min(n, c // k)
            put(space - k * s, whole, [*held, (s, k)])
            c -= whole * k
            if whole < n and 0 < c < k:
                put(space - c * s, 1, [*held, (s, c)])
                whole, c = whole + 1, 0
            if held:
                put(space, n - whole, held)
    return [x for same in groups.values() for x in same]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of places for each length: (length, first rank, count, first sequence, places per sequence, offset)."""
    left = Counter(histogram)
    runs, ranks, sequence = [], Counter(), 0
    for n, held in _fix_dominating_sets(left, capacity) + _best_fit(left, capacity):
        base = 0
        for size, k in held:
            runs.append((size, ranks[size], n * k, sequence, k, base))
            ranks[size] += n * k
            base += k * size
        sequence += n
    return runs


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; offsets have no gaps."""
    spark = pieces.sparkSession
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(histogram, capacity), RUN_SCHEMA)
    runs = runs.groupBy("length").agg(F.collect_list(F.struct(*runs.columns[1:])).alias("runs"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("nth", F.row_number().over(own) - 1).join(starts, ["length", "part"])
              .withColumn("rank", F.col("nth") + F.col("before")))
    # One row for each length: at most ``capacity`` rows.
    placed = ranked.join(F.broadcast(runs), "length").withColumn("run", F.get(F.filter(
        "runs", lambda r: (F.col("rank") >= r["first_rank"]) & (F.col("rank") < r["first_rank"] + r["n"])), F.lit(0)))
    nth = F.col("rank") - F.col("run.first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("run.first_sequence") + F.floor(nth / F.col("run.per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("run.base") + nth % F.col("run.per_sequence") * F.col("length")).cast("long").alias("offset"))


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and place every piece."""
    tokenizer_file = tokenizer_file or tokenizer_path("byte_bpe_50k.json")
    return place_pieces(materialise(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack(read_documents(spark, data_dir, "doc_id", "text"))
