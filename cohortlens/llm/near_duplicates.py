"""Exact similarity join of documents on word n-grams, with signature trees.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches 0.8.  No link between different texts is lost:

1. Documents with equal sets form a class, and only its smallest id goes on.
2. In any fixed order of shingles, similar sets share one among the first fifth
   of each.  Grouping by those gives blocks that hold every similar pair.
   Shingles that are common in a sample come last in the order, which keeps
   blocks small and changes no result.
3. Each member of a block is compared with the block's smallest id.  This
   already joins large groups of copies, without listing their pairs.
4. Blocks whose members are still apart are cut into leaves of bounded size.
   Neighbouring leaves are compared first, which joins most of what is dense.
   For the others, a signature tree over the leaves is a table of nodes with the
   union of their members' bitmaps and their range of sizes.  Pairs of nodes are
   followed level by level, and only if some pair below them could be similar
   enough and isn't joined yet.  A task then compares the members of two leaves.

Empty and null texts have no shingles and link with nothing; a text of fewer
than five words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.tables import materialise, read_documents

WORDS, PERCENT = 5, 80
#: Documents, on average, whose shingles tell which are common.
ORDER_SAMPLE = 5000
BITMAP_BYTES = 128
#: About so many partners of one document are compared in one group.
PARTNERS = 500
#: Powers of two: the most members of a leaf, and the most children of a node.
LEAF_BITS, NODE_BITS = 5, 6

_MASK = 2**64 - 1
_BASE = 0x9E3779B97F4A7C15 | 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mix(np.arange(1, 257, dtype="uint64") * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    x = np.full(n, base & _MASK, "uint64")
    x[:1] = 1
    return np.cumprod(x, dtype="uint64")


class Shingler:
    """64-bit hashes of a text's distinct word n-grams, in ascending order."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, "uint64")

    def __call__(self, text: str | None) -> np.ndarray:
        x = np.frombuffer((text or "").encode(), "uint8")
        if len(x) >= len(self.up):
            n = 2 * len(x) + 1024
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        x = np.where((x >= 65) & (x <= 90), x + 32, x)
        inside = np.concatenate([[False], (x != 32) & ((x < 9) | (x > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, "uint64")
        sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_BYTES[x] * self.up[:len(x)], dtype="uint64")])
        words = _mix((sums[ends] - sums[starts]) * self.down[starts])
        n = min(WORDS, len(words))
        grams = np.full(len(words) - n + 1, n, "uint64")
        for i in range(n):
            grams = _mix(grams * np.uint64(_BASE) + words[i:len(words) - n + 1 + i])
        return np.unique(grams)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, rows)]).astype("int32")
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate([*rows, np.zeros(0, "uint64")]).view("int64")))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles) of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler()
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                yield pa.RecordBatch.from_arrays([batch.column(0), _lists([shingles(t) for t in batch.column(1).to_pylist()])], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles array<long>")


def common_shingles(docs: DataFrame, sample: int = ORDER_SAMPLE) -> np.ndarray:
    """Shingles in three or more of about ``sample`` documents."""
    share = sample / max(docs.count(), 1)
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1e6)
    seen = shingle_sets(drawn).select(F.explode("shingles").alias("s")).groupBy("s").count().where("count > 2")
    return np.sort(seen.select("s").toPandas()["s"].to_numpy("int64").view("uint64"))


def _bitmap(s: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_BYTES * 8, bool)
    bits[(s % np.uint64(len(bits))).astype("int64")] = True
    return bits


def _parities(s: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit, with at least as many bits as shingles.

    Two sets differ in at least as many shingles as their parities do in bits.
    That stays sharp for long texts, which fill a bitmap of fixed size.
    """
    width = max(BITMAP_BYTES * 8, 1 << (len(s) - 1).bit_length() if len(s) else 0)
    return np.packbits(np.bincount((s & np.uint64(width - 1)).astype("int64"), minlength=width) & 1).view("uint64")


def _folded(odd: np.ndarray, words: int) -> np.ndarray:
    """Parities, one set a row, over a smaller power of two of ``words``."""
    return np.bitwise_xor.reduce(odd.reshape(len(odd), -1, words), axis=1)


def _may_be_similar(a: tuple[np.ndarray, list], b: tuple[np.ndarray, list]) -> np.ndarray:
    """Which of the sets ``a`` and ``b``, each given as (sizes, parities), size and parities don't rule out."""
    (n, odd_a), (m, odd_b) = a, b
    total = n[:, None] + m
    may = 100 * np.minimum(n[:, None], m) >= PERCENT * np.maximum(n[:, None], m)
    width_a, width_b = (np.array([len(x) for x in odd]) for odd in (odd_a, odd_b))
    for u in np.unique(width_a):
        for v in np.unique(width_b):
            i, j, words = np.flatnonzero(width_a == u), np.flatnonzero(width_b == v), min(u, v)
            if not may[np.ix_(i, j)].any():
                continue
            x, y = _folded(np.stack([odd_a[k] for k in i]), words), _folded(np.stack([odd_b[k] for k in j]), words)
            differ = np.zeros((len(i), len(j)), "int64")
            for at in range(0, words, 64):
                differ += np.bitwise_count(x[:, None, at:at + 64] ^ y[None, :, at:at + 64]).sum(2, dtype="int64")
            may[np.ix_(i, j)] &= (100 + PERCENT) * differ <= (100 - PERCENT) * total[np.ix_(i, j)]
    return may


def describe(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """For each document: set size, a 128-bit fingerprint, a bitmap and parities of the set, and its first shingles in the order."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, last = Shingler(), shared.value
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                sizes, k1, k2, bits, odd, firsts = [], [], [], [], [], []
                for text in batch.column(1).to_pylist():
                    s = shingles(text)
                    sizes.append(len(s))
                    k1.append(s.sum(dtype="uint64"))
                    k2.append(_mix(s).sum(dtype="uint64"))
                    bits.append(np.packbits(_bitmap(s)).view("uint64"))
                    odd.append(_parities(s))
                    if len(last) and len(s):
                        late = last[np.minimum(np.searchsorted(last, s), len(last) - 1)] == s
                        s = np.concatenate([s[~late], s[late]])
                    firsts.append(s[:len(s) - -(-len(s) * PERCENT // 100) + 1] if len(s) else s)
                number = lambda x: pa.array(np.array(x, "uint64").view("int64"))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), number(k1), number(k2), _lists(bits), _lists(odd), _lists(firsts)], ["doc_id", "n", "k1", "k2", "bits", "odd", "firsts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, k1 long, k2 long, bits array<long>, odd array<long>, firsts array<long>")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


class SignatureTree:
    """A binary tree over sets sorted by size, with bitmaps and size ranges in its nodes."""

    def __init__(self, sets: list[np.ndarray], groups: list[int]) -> None:
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), groups[i]))
        self.sets, self.group, self.order = [s.view("uint64") for s in sets], list(groups), order
        self.root = self._build(0, len(order))

    def _build(self, lo: int, hi: int) -> tuple:
        """(low size, high size, union of bitmaps, left, right, first, last)."""
        if hi - lo == 1:
            s = self.sets[self.order[lo]]
            return len(s), len(s), _bitmap(s), None, None, lo, hi
        mid = (lo + hi) // 2
        left, right = self._build(lo, mid), self._build(mid, hi)
        return left[0], right[1], left[2] | right[2], left, right, lo, hi

    def links(self) -> list[tuple[int, int]]:
        """Similar pairs that join all members which similarity connects."""
        label = {g: g for g in self.group}

        def top(g: int) -> int:
            while label[g] != g:
                label[g] = label[label[g]]
                g = label[g]
            return g

        found, waiting = [], [(self.root, self.root)]
        while waiting:
            a, b = waiting.pop()
            if 100 * a[1] < PERCENT * b[0]:  # a is never the larger side
                continue
            if a is b:
                if a[3] is not None:
                    waiting += [(a[3], a[4]), (a[4], a[4]), (a[3], a[3])]
                continue
            if b[3] is None:
                # At least as many shingles of the one set are missing from the other as bits are.
                missing = int((b[2] & ~a[2]).sum())
                if 100 * (b[1] - missing) < PERCENT * b[1]:
                    continue
            if a[3] is None:
                missing = int((a[2] & ~b[2]).sum())
                if 100 * (a[1] - missing) < PERCENT * max(a[1], b[0]):
                    continue
            if len({top(self.group[i]) for i in self.order[a[5]:a[6]] + self.order[b[5]:b[6]]}) == 1:
                continue
            if a[3] is None and b[3] is None:
                i, j = self.order[a[5]], self.order[b[5]]
                if similar(self.sets[i], self.sets[j]):
                    label[top(self.group[i])] = top(self.group[j])
                    found.append((i, j))
            elif b[3] is None or a[3] is not None and a[6] - a[5] >= b[6] - b[5]:
                waiting += [(a[3], b), (a[4], b)]
            else:
                waiting += [(a, b[3]), (a, b[4])]
        return found


def _possible(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (a, b) that set sizes and parities don't rule out, so that only their texts need to travel."""
    a, b = (described.select(F.col("doc_id").alias(side), F.col("n").alias(f"{side}_n"), F.col("odd").alias(f"{side}_odd")) for side in "ab")
    pairs = pairs.join(a, "a").join(b, "b").where(100 * F.least("a_n", "b_n") >= PERCENT * F.greatest("a_n", "b_n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch.column(c).to_numpy() for c in ("a_n", "b_n"))
            odd = [[x.values.to_numpy().view("uint64") for x in batch.column(c)] for c in ("a_odd", "b_odd")]
            may = [_may_be_similar((n[i:i + 1], odd[0][i:i + 1]), (m[i:i + 1], odd[1][i:i + 1]))[0, 0] for i in range(len(batch))]
            yield batch.select(["a", "b"]).filter(pa.array(may, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``docs`` that are similar.

    Each text travels once for every pair, and a's text once for every group of
    its partners, so that many partners of one document spread over tasks.
    """
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("parts")).where("parts > 1")
    pairs = pairs.join(many, "a", "left").select("a", "b", F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).alias("part"))
    heads = pairs.select("a", F.col("a").alias("b"), "part").distinct()
    texts = docs.select(F.col("doc_id").alias("b"), "text")
    # Written first, so that Spark knows its size and needs no shuffle of all texts to find a few.
    wanted = materialise(pairs.unionByName(heads), "wanted")
    rows = wanted.join(texts, "b").select("a", "part", "b", "text")
    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, head = Shingler(), None
        for batch in batches:
            found = []
            for a, b, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                own = shingles(text.as_py())
                if a == b:
                    head = own
                elif similar(head, own):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def _placed(members: DataFrame) -> tuple[DataFrame, int]:
    """``members`` with their place in the order of blocks, components and sizes, and the bits that places take."""
    order = ["block", "component", "n", "doc_id"]
    rows = members.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = materialise(rows, "placed")
    part, nth = F.shiftright("row", 33), F.col("row").bitwiseAND(2**33 - 1)
    parts, most = rows.agg(F.coalesce(F.max(part), F.lit(0)), F.coalesce(F.max(nth), F.lit(0))).first()
    width = most.bit_length()
    return rows.withColumn("place", F.shiftleft(part, width) + nth).drop("row"), width + parts.bit_length()


def _nodes(members: DataFrame, bits: int) -> DataFrame:
    """Nodes of 2^bits places.

    ``need`` is what the least demanding member must share: of a set with n
    shingles, a similar one lacks at most a fifth, and so at most as many bits.
    """
    ones = F.aggregate("bits", F.lit(0), lambda n, x: n + F.bit_count(x))
    return members.groupBy("block", F.shiftright("place", bits).alias("node")).agg(
        F.min("n").alias("lo"), F.max("n").alias("hi"), F.min("label").alias("first"), F.max("label").alias("last"),
        F.min(100 * ones - (100 - PERCENT) * F.col("n")).alias("need"),
        F.array(*[F.bit_or(F.get("bits", F.lit(i))) for i in range(BITMAP_BYTES // 8)]).alias("bits"))


def _node_pairs(members: DataFrame, bits: int) -> DataFrame:
    """Pairs of leaves (block, a, b) below which documents may be similar and aren't joined, from the roots down."""
    levels = [LEAF_BITS]
    while levels[-1] < bits:
        levels.append(levels[-1] + NODE_BITS)
    pairs = members.select("block", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    for level in levels[-2::-1]:
        nodes = materialise(_nodes(members, level).withColumn("up", F.shiftright("node", NODE_BITS)), "nodes")
        x, y = (nodes.select("block", *[F.col(c).alias(f"{side}_{c}") for c in nodes.columns if c != "block"]) for side in "xy")
        both = F.aggregate(F.zip_with("x_bits", "y_bits", lambda p, q: F.bit_count(p.bitwiseAND(q))), F.lit(0), lambda n, k: n + k)
        apart = F.least("x_first", "y_first") < F.greatest("x_last", "y_last")
        sizes = (100 * F.col("x_hi") >= PERCENT * F.col("y_lo")) & (100 * F.col("y_hi") >= PERCENT * F.col("x_lo"))
        pairs = pairs.join(x.withColumnRenamed("x_up", "a"), ["block", "a"]).join(y.withColumnRenamed("y_up", "b"), ["block", "b"])
        pairs = pairs.where((F.col("x_node") <= F.col("y_node")) & apart & sizes & (100 * both >= F.greatest("x_need", "y_need")))
        pairs = materialise(pairs.select("block", F.col("x_node").alias("a"), F.col("y_node").alias("b")), "node-pairs")
    return pairs


def _compared(pairs: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join the similar members of each pair of leaves (block, a, b).

    Sizes and parities tell which members may have a partner; only their texts travel.
    """
    one = F.struct("doc_id", "label", "n", "odd")
    leaves = members.groupBy("block", F.shiftright("place", LEAF_BITS).alias("leaf")).agg(F.collect_list(one).alias("m"))
    x, y = (leaves.select("block", F.col("leaf").alias(side), F.col("m").alias(f"m_{side}")) for side in "ab")
    # Most blocks are one leaf, which is compared with itself where it stands.
    own = pairs.where("a = b").join(x, ["block", "a"]).select("m_a", F.lit(None).cast(y.schema["m_b"].dataType).alias("m_b"))
    rows = own.unionByName(pairs.where("a <> b").join(x, ["block", "a"]).join(y, ["block", "b"]).select("m_a", "m_b"))

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(column: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray, tuple]:
            m = column[i].values
            ids, label, n = (m.field(c).to_numpy() for c in ("doc_id", "label", "n"))
            return ids, label, (n, [x.values.to_numpy().view("uint64") for x in m.field("odd")])

        for batch in batches:
            found = []
            for i in range(len(batch)):
                a = read(batch.column(0), i)
                b = read(batch.column(1), i) if batch.column(1)[i].is_valid else a
                may = (a[1][:, None] != b[1]) & _may_be_similar(a[2], b[2])
                some = {*zip(a[0][may.any(1)].tolist(), a[1][may.any(1)].tolist()), *zip(b[0][may.any(0)].tolist(), b[1][may.any(0)].tolist())}
                if some:
                    found.append([{"doc_id": d, "label": c} for d, c in sorted(some)])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.struct([("doc_id", pa.int64()), ("label", pa.int64())])))], ["some"])

    groups = rows.mapInArrow(partners, "some array<struct<doc_id:long,label:long>>").distinct()
    each = groups.select(F.xxhash64("some").alias("g"), F.explode("some").alias("d")).select("g", "d.*")
    # Written first, so that Spark knows its size and needs no shuffle of all texts to find a few.
    each = materialise(each, "compared").join(docs.select("doc_id", "text"), "doc_id").select("g", "doc_id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler()
        members = ((g, d, c, shingles(t.as_py())) for x in batches for g, d, c, t in zip(*[x.column(k).to_pylist() for k in range(3)], x.column(3)))
        for _, group in groupby(members, lambda m: m[0]):
            _, ids, labels, sets = zip(*group)
            found = SignatureTree(list(sets), list(labels)).links()
            yield pa.RecordBatch.from_arrays([pa.array([ids[x[k]] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return each.repartition("g").sortWithinPartitions("g").mapInArrow(run, "a long, b long")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` of blocks that ``links`` leave apart, with their component as ``label``."""
    joined = connected_components(links)
    members = members.join(joined, members["doc_id"] == joined["node"], "left").drop("node").withColumn("label", F.coalesce("component", "doc_id"))
    apart = members.groupBy("block").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi").select("block")
    return members.join(apart, "block")


def _join_blocks(members: DataFrame, links: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """``links`` and those that are missing within blocks (block, doc_id, n).

    Bitmaps and parities join the members that are compared, after all sorting.
    """
    signed = lambda rows, column: rows.join(described.select("doc_id", "n", column), ["doc_id", "n"])
    members, bits = _placed(_labelled(members, links))
    leaf = F.shiftright("place", LEAF_BITS)
    leaves = members.select("block", leaf.alias("a")).distinct()
    after = leaves.select("block", F.col("a").alias("b"))
    near = leaves.select("block", "a", F.explode(F.array(F.col("a"), F.col("a") + 1)).alias("b")).join(after, ["block", "b"])
    links = materialise(links.unionByName(_compared(near, signed(members, "odd"), docs)), "links")

    wide = members.groupBy("block").agg((F.max(leaf) - F.min(leaf)).alias("width")).where("width > 1").select("block")
    members = materialise(_labelled(members.drop("component", "label").join(wide, "block"), links), "wide")
    if members.isEmpty():
        return links
    far = _node_pairs(materialise(signed(members, "bits"), "bitmaps"), bits).where("b > a + 1")
    return links.unionByName(_compared(far, signed(members, "odd"), docs))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text)."""
    docs = docs.select("doc_id", "text")
    described = materialise(describe(docs, common_shingles(docs)), "sets")
    key = ["n", "k1", "k2"]
    classes = described.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    classes = materialise(described.select("doc_id", *key).join(classes, key, "left").select("doc_id", "n", F.coalesce("class_id", "doc_id").alias("class_id")), "classes")

    heads = classes.where("doc_id = class_id and n > 0").select("doc_id").distinct()
    firsts = described.select("doc_id", "n", "firsts").join(heads, "doc_id").select("doc_id", "n", F.explode("firsts").alias("s"))
    # Without a partner of similar size next to it in the order of sizes, a document has none in the block.
    by_size = Window.partitionBy("s").orderBy("n")
    near = (100 * F.lag("n").over(by_size) >= PERCENT * F.col("n")) | (100 * F.col("n") >= PERCENT * F.lead("n").over(by_size))
    shared = materialise(firsts.withColumn("near", near).where("near").select("s", "doc_id"), "shared")
    # Blocks with the same members are one block; two sums of hashes stand for the members.
    blocks = shared.groupBy("s").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("m"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x1"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("x2"))
    blocks = blocks.groupBy("m", "x1", "x2").agg(F.min("s").alias("s"), F.min("head").alias("head")).select("s", "head")
    members = materialise(shared.join(blocks, "s"), "blocks")
    pairs = members.where("head <> doc_id").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = materialise(_verified(materialise(_possible(pairs, described), "pairs"), docs), "links")

    members = members.select(F.col("s").alias("block"), "doc_id").join(described.select("doc_id", "n"), "doc_id").distinct()
    found = connected_components(_join_blocks(members, links, docs, described))
    return classes.join(found, classes["class_id"] == found["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_documents(spark, data_dir, "doc_id", "text"))
