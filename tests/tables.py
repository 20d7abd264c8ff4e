"""Writing small test tables in the layout the jobs read: ``<root>/<name>.parquet``."""

from __future__ import annotations

import os
import time

from pyspark.sql import SparkSession

from eventrisk.sources.tables import SCHEMAS


def write_rows(spark: SparkSession, root: str, name: str, *files: list[tuple]) -> str:
    """Writes each list of rows as one Parquet file of table ``name``, oldest file first.

    A stream over the table reads the files in modification order, one per
    micro-batch, so a later file can carry rows that arrive late.
    """
    path = os.path.join(root, f"{name}.parquet")
    base = time.time() - 1000
    seen: set[str] = set()
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append" if i else "errorifexists").parquet(path)
        new = {f for f in os.listdir(path) if f.endswith(".parquet")} - seen
        for f in new:
            os.utime(os.path.join(path, f), (base + 10 * i, base + 10 * i))
        seen |= new
    return path
