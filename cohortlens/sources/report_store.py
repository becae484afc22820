"""A report folder that is replaced as a whole.

A run writes its tables to a folder of its own beside the report folder.  Once
all are written, the earlier report is moved aside, to a name with the time of
its replacement, and the new folder takes its place.  So the report folder
holds the tables of one whole run and nothing else; a stopped run leaves at most
its own folder behind, and the next run replaces the report as usual.  Moved
reports are kept until their owner removes them.

Tables are headed CSV.  Values may hold quotes and line breaks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.counting import write_counted
from cohortlens.sources.csv_records import read_quoted_csv


def _path(spark: SparkSession, path: str):
    """The path's file system and the path, as Spark's own writers use them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run_dir(report_dir: str) -> str:
    """A folder beside the report folder for the tables of one run."""
    return f"{report_dir.rstrip('/')}.run-{uuid.uuid4().hex[:12]}"


def write_csv_table(df: DataFrame, path: str, single_file: bool, order: list[str] | None = None) -> int:
    """Write one table as headed CSV and return its number of rows.

    Cohort-sized tables go to one file, sorted by ``order`` inside it;
    ledger-sized tables keep their partitions and no order.
    """
    out = df
    if single_file:
        out = df.coalesce(1)
        if order:
            out = out.sortWithinPartitions(*order)

    def write(rows: DataFrame) -> None:
        (rows.write.mode("errorifexists").option("header", True)
         .option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ssXXX")
         .csv(path))

    return write_counted(out, write)["rows"]


def publish_run(spark: SparkSession, run_dir: str, report_dir: str) -> None:
    """Make the whole tables in ``run_dir`` the report in ``report_dir``."""
    fs, run = _path(spark, run_dir)
    _, target = _path(spark, report_dir.rstrip("/"))
    if fs.exists(target):
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        _, aside = _path(spark, f"{report_dir.rstrip('/')}.replaced-{stamp}-{uuid.uuid4().hex[:6]}")
        if not fs.rename(target, aside):
            raise OSError(f"cannot move the earlier report in {report_dir} aside")
    if not fs.rename(run, target):
        raise OSError(f"cannot move the new report from {run_dir} to {report_dir}")


def report_tables(spark: SparkSession, report_dir: str) -> list[str]:
    """Names of the tables in the report folder, sorted."""
    fs, root = _path(spark, report_dir)
    return sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []


def read_report_table(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """A table of the report, as text columns."""
    return read_quoted_csv(spark, f"{report_dir.rstrip('/')}/{name}")


class MissingTablesError(FileNotFoundError):
    """Raised when a report lacks tables; lists all of them."""

    def __init__(self, folder: str, missing: list[str]) -> None:
        self.missing = missing
        super().__init__(f"no published tables in {folder} for: {', '.join(missing)}")


def find_published(spark: SparkSession, folder: str, names: list[str]) -> dict[str, str]:
    """Paths of published tables in any folder, each a folder or file ``<name>`` or ``<name>.csv``."""
    present = {name.removesuffix(".csv"): f"{folder.rstrip('/')}/{name}" for name in report_tables(spark, folder)}
    if missing := [name for name in names if name not in present]:
        raise MissingTablesError(folder, missing)
    return {name: present[name] for name in names}
