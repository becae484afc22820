"""Tables stored in one folder for each value of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_by(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``df`` below ``path``, a new folder, split by ``column``, and read it back.

    Filters on ``column`` then open only the folders that they need.
    """
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
