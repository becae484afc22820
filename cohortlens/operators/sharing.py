"""Plan-shaping helpers that keep shared work shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared(df: DataFrame) -> DataFrame:
    """Mark ``df`` as a shared intermediate result of a plan.

    The optimizer pushes filters down to the scan wherever it can.  When one
    deduplicated ledger feeds several branches of a job (numerator, register,
    bounds...), each branch would receive its own pushed-down filter, the
    branches would stop being identical, and every branch would scan, parse
    and shuffle the whole ledger again.  An always-true condition on the
    nondeterministic ``spark_partition_id()`` is a point no predicate is
    pushed below, so every branch keeps the same subtree and Spark reuses its
    exchange: one scan, one parse and one deduplication shuffle per job.
    """
    return df.where(F.spark_partition_id() >= 0)
