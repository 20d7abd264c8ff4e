"""Writers for split tables, sequence tables and reports.

Tables are Parquet, partitioned by split where a later job reads one split, so
that the read prunes whole folders.  Reports are small JSON tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, by: str | list[str] = "split", mode: str = "errorifexists") -> str:
    """Writes ``df`` as Parquet partitioned by ``by`` and returns the path."""
    cols = [by] if isinstance(by, str) else list(by)
    df.write.mode(mode).partitionBy(*cols).parquet(path)
    return path


def read_split(spark: SparkSession, path: str, split: str, column: str = "split") -> DataFrame:
    """Reads one split of a partitioned table; a missing or empty split is an error."""
    part = os.path.join(path, f"{column}={split}")
    try:
        df = spark.read.parquet(path).where(F.col(column) == split)
        empty = df.limit(1).count() == 0
    except Exception as exc:  # the folder itself is absent
        raise FileNotFoundError(f"split {split!r} not found under {path}") from exc
    if empty:
        raise ValueError(f"split {split!r} under {path} is missing or empty ({part})")
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    df.write.mode(mode).format(fmt).save(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """Writes a small report table as JSON lines in one file."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the stored table.

    Used where a job releases cached inputs after computing a result: the
    stored table no longer depends on them, and nothing passes through the
    Spark driver.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
