"""Whiten embeddings: uncorrelated components of variance 1, strongest first.

Vectors are fixed-point numbers, so their sums are exact and every entry is
centred without rounding error before anything is multiplied.  The centred rows
are numbered and laid out as a distributed block matrix; its transpose times
itself is the scatter matrix, whose eigenvectors the driver finds, since it has
only as many rows as a vector has entries.  Multiplying the block matrix by the
scaled eigenvectors whitens all rows.

Vectors that are null, or hold null or non-finite entries, are left out, and so
are those shorter than the longest, whose missing entries count as null.  Equal
vectors each count.  A component without variance, as constant or few vectors
give, can't be scaled to variance 1: its values are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix, Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import materialise

#: Rows of a block, and blocks whose products one task adds up.
BLOCK_ROWS, BLOCKS_A_TASK = 1024, 64


@dataclass(frozen=True)
class Components:
    """What whitening learnt: number of vectors, eigenvalues, and the columns that whiten a centred row."""

    n: int
    variances: np.ndarray
    explained: np.ndarray
    scaled: np.ndarray


def fixed_point(vectors: DataFrame, column: str, scale: int, shift: int = 0) -> DataFrame:
    """(vec_id, x) with x = floor(``scale`` * entry) + ``shift``, of the usable vectors in ``column``."""
    whole = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(whole & (F.size(column) > 0))
    longest = usable.agg(F.max(F.size(column))).first()[0] or 0
    entries = F.transform(column, lambda v: F.floor(v.cast("double") * scale).cast("long") + shift)
    return usable.where(F.size(column) == longest).select("vec_id", entries.alias("x"))


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and give its rows the numbers 0, 1, ... in column ``name``."""
    rows = materialise(df.withColumn(name, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(name, 33)
    counts = rows.groupBy(part.alias("part")).count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    # One row for each task that wrote the table.
    placed = rows.join(F.broadcast(starts), part == F.col("part"))
    return placed.withColumn(name, F.col("start") + F.col(name).bitwiseAND((1 << 33) - 1)).drop("part", "start")


def blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """``rows`` (row, values) as a distributed matrix; products share the shuffle that builds its blocks."""
    vectors = rows.select("row", array_to_vector("values").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n, width)
    return matrix.toBlockMatrix(BLOCK_ROWS, width)


def covariance(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The transpose of centred rows times themselves, over ``n``; many tasks each add up some of the blocks."""
    splits = 1 + n // (BLOCK_ROWS * BLOCKS_A_TASK)
    left, right = matrix.transpose(), matrix
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray() / n


def principal_components(cov: np.ndarray, n: int, most: int) -> Components:
    """The ``most`` strongest components of a covariance matrix."""
    variances, axes = np.linalg.eigh(cov)
    variances, axes = variances[::-1][:most], axes[:, ::-1][:, :most]
    # Below this, a variance is only the rounding error of the largest.
    known = variances > max(variances[0], 0) * len(cov) * np.finfo(float).eps
    scaled = np.where(known, axes / np.sqrt(np.where(known, variances, 1)), np.nan)
    return Components(n, variances, variances / (np.trace(cov) or 1), scaled)


def _rows_of(block: tuple[tuple[int, int], DenseMatrix]) -> Iterator[tuple[int, list[float]]]:
    (i, _), values = block
    return enumerate(values.toArray().tolist(), i * BLOCK_ROWS)


def project(matrix: BlockMatrix, scaled: np.ndarray, spark: SparkSession) -> DataFrame:
    """(row, values) of the matrix times ``scaled``."""
    width, k = scaled.shape
    right = spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, k, scaled.ravel("F").tolist()))], 1)
    return spark.createDataFrame(matrix.multiply(BlockMatrix(right, width, k)).blocks.flatMap(_rows_of), "row long, values array<double>")


def _centred(x: str, sums: list[int], n: int) -> Column:
    """n times each entry less its sum: exact, and n times the centred entry."""
    totals = F.array(*[F.lit(s).cast("long") for s in sums])
    return F.zip_with(x, totals, lambda v, s: v * F.lit(n).cast("long") - s)


def whiten(vectors: DataFrame, components: int = 32) -> tuple[DataFrame, Components | None, float]:
    """Whiten ``vectors`` (vec_id, x array<long>, all of one length).

    Returns (vec_id, deviation, values), where ``deviation`` is the exact sum of
    (n * entry - sum of entries)^2; the components; and the largest error of the
    values' covariance against the identity, over the components with variance.
    """
    spark = vectors.sparkSession
    rows = number_rows(vectors, "row")
    sums = [r["s"] for r in rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s")).orderBy("i").collect()]
    n, width = rows.count(), len(sums)
    if not n:
        return spark.createDataFrame([], "vec_id long, deviation decimal(38,0), values array<double>"), None, 0.0
    rows = rows.select("vec_id", "row", _centred("x", sums, n).alias("d"))
    matrix = blocks(rows.select("row", F.transform("d", lambda d: d / F.lit(float(n))).alias("values")), n, width)
    found = principal_components(covariance(matrix, n), n, components)
    white = materialise(project(matrix, np.nan_to_num(found.scaled), spark), "whitened")

    known = ~np.isnan(found.scaled[0])
    k = len(known)
    means = white.agg(F.array(*[F.avg(F.get("values", F.lit(i))) for i in range(k)])).first()[0]
    again = blocks(white.select("row", F.zip_with("values", F.lit(means), lambda v, m: v - m).alias("values")), n, k)
    error = float(np.abs(covariance(again, n) - np.eye(k))[np.ix_(known, known)].max(initial=0))

    square = F.aggregate("d", F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    usable = F.zip_with("values", F.lit(known.tolist()), lambda v, ok: F.when(ok, v))
    out = rows.select("vec_id", "row", square.alias("deviation")).join(white, "row").select("vec_id", "deviation", usable.alias("values"))
    return out, found, error


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings; one row for each vector and component.

    ``deviation`` is null where it exceeds 64 bits.
    """
    embeddings = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    rows, found, error = whiten(fixed_point(embeddings, "embedding", 64, 1_000_000))
    shares = F.array(*[F.lit(float(x)) for x in (found.explained if found else [])]).cast("array<double>")
    each = rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("values").alias("i", "whitened"))
    return each.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(found.n if found else 0).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))
