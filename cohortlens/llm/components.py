"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import materialise


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the least node around it."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a")
    moved = moved.where("b > a") if larger else moved.unionByName(least.select("a", F.col("a").alias("b"), "least"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the least of each component."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = materialise(links, "links")
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = None
    while (now := mark(links)) != before:
        before = now
        links = materialise(_towards_least(_towards_least(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
