"""Compare a published table with a recomputed one, figure by figure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from cohortlens.functions import trim_whitespace

#: Figures agree within this share of the larger one.
TOLERANCE = 1e-9


def _figure(text: Column) -> Column:
    """A published text as a number; true is 1 and false is 0."""
    plain = F.lower(trim_whitespace(text))
    return F.when(plain == "true", 1.0).when(plain == "false", 0.0).otherwise(plain.try_cast("double"))


def differing_figures(published: DataFrame, recomputed: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row for every number or boolean that differs between two tables with one row per ``key``.

    ``published`` holds text under headers in any order and case.  A row or
    column that one table lacks counts as nulls.
    """
    headers = {trimmed.strip().lower(): trimmed for trimmed in published.columns}
    names = [f.name for f in recomputed.schema if isinstance(f.dataType, (NumericType, BooleanType)) and f.name != key]

    def figures(df: DataFrame, side: str, value) -> DataFrame:
        return df.select(F.col(f"`{headers[key]}`" if side == "published" else key).alias("row_key"),
                         F.struct(*[value(n).cast("double").alias(n) for n in names]).alias(side))

    old = figures(published, "published", lambda n: _figure(F.col(f"`{headers[n]}`")) if n in headers else F.lit(None))
    new = figures(recomputed, "recomputed", F.col)
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"published.{n}").alias("published"),
                               F.col(f"recomputed.{n}").alias("recomputed")) for n in names])
    each = old.join(new, "row_key", "full").select(F.lit(table_name).alias("table_name"), "row_key", F.explode(pairs).alias("pair"))
    each = each.select("table_name", "row_key", "pair.*")
    a, b = F.col("published"), F.col("recomputed")
    near = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return each.where((a.isNotNull() | b.isNotNull()) & ~F.coalesce(near, F.lit(False)))
