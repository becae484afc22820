"""Exact search for the vectors with the largest inner products.

Distances from every vector to a few pivots give, by the triangle inequality,
a lower bound on its distance to a query and so an upper bound on their inner
product.  Candidates are scored in the order of that bound until it falls
below the k-th best score, so the answer is exact.

Queries are sent to the tasks in blocks of limited size; each block reads all
vectors once.  Vectors that are null, empty, or hold null or non-finite
components take no part; a query meets only vectors of its own dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Queries sent to the tasks at a time, and pivots for each dimension.
BLOCK, PIVOTS = 4096, 16


def _usable(vectors: DataFrame) -> DataFrame:
    ok = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ok)


def pick_pivots(vectors: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each is the farthest from those before it."""
    chosen = [0]
    far = ((vectors - vectors[0]) ** 2).sum(1)
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
    return vectors[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T, 0))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, to_pivots: np.ndarray,
                 query_to_pivots: np.ndarray, norms: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """The k best (-score, id) among ``best`` and the given vectors."""
    gap = np.abs(to_pivots - query_to_pivots).max(1)
    bound = (norms + query @ query - gap**2) / 2
    bound += 1e-6 * (np.abs(bound) + norms) + 1  # for rounding
    order = np.argsort(-bound)
    at, step = 0, 64
    while at < len(order) and (len(best) < k or bound[order[at]] >= -best[-1][0]):
        some = order[at:at + step]
        some = some[ids[some] != query_id]
        scores = vectors[some] @ query
        if len(best) == k:
            some, scores = some[scores >= -best[-1][0]], scores[scores >= -best[-1][0]]
        best = sorted([*best, *zip((-scores).astype("int64").tolist(), ids[some].tolist())])[:k]
        at, step = at + step, step * 2
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score) of the k best for each query; ties go to the smaller id.

    Both inputs are (id, vector) with whole-numbered components.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def searched(block: int) -> DataFrame:
        by_size: dict[int, list] = {}
        for r in queries.where(F.col("block") == block).collect():
            by_size.setdefault(len(r["vector"]), []).append((r["id"], r["vector"]))
        asked = {d: (np.array([q[0] for q in qs]), np.array([q[1] for q in qs], "float64")) for d, qs in by_size.items()}

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pivots = {d: pick_pivots(q) for d, (_, q) in asked.items()}
            best = {(d, i): [] for d, (ids, _) in asked.items() for i in range(len(ids))}
            for batch in batches:
                sizes = batch["vector"].map(len)
                for d, (query_ids, qs) in asked.items():
                    own = batch[sizes == d]
                    if own.empty:
                        continue
                    ids, x = own["id"].to_numpy(), np.stack(own["vector"].to_list()).astype("float64")
                    table, asked_table, norms = _distances(x, pivots[d]), _distances(qs, pivots[d]), (x**2).sum(1)
                    for i, q in enumerate(query_ids):
                        best[d, i] = search_block(ids, x, q, qs[i], table, asked_table[i], norms, best[d, i], k)
            rows = [(asked[d][0][i], v, -s) for (d, i), found in best.items() for s, v in found]
            yield pd.DataFrame(rows, columns=["query_id", "id", "score"]).astype("int64")

        return vectors.mapInPandas(run, "query_id long, id long, score long")

    found = reduce(DataFrame.unionByName, [searched(b) for b in range(blocks)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner products."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))).alias("vector"))
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0)).withColumnRenamed("id", "vec_id")
