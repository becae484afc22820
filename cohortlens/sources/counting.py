"""Count rows while they are written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], **figures: Column) -> dict[str, int]:
    """Pass ``df`` to ``write`` and return its ``figures``, gathered by the same job.

    By default the only figure is ``rows``.  Figures are aggregates without
    ``distinct``; one over no rows at all is 0.
    """
    figures = figures or {"rows": F.count(F.lit(1))}
    seen = Observation()
    write(df.observe(seen, *[f.alias(name) for name, f in figures.items()]))
    return {name: seen.get.get(name) or 0 for name in figures}
