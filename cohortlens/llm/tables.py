"""Readers and small column helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import new_work_dir

#: Words are runs of anything but ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``documents.parquet`` below ``data_dir``, narrowed to ``columns`` if given."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return df.select(*columns) if columns else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Later stages then start from files that outlive any executor.
    """
    path = new_work_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex[:6]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
