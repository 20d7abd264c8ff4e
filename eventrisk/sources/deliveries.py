"""Loading delivered CSV files: declared types, a quarantine for unreadable lines, no repeated rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.operators.clean import dedupe_report
from eventrisk.sources.sinks import materialize, write_report
from eventrisk.sources.tables import SCHEMAS

_LINE = "_line"


def load_csv(spark: SparkSession, path: str, schema: T.StructType, key: str, label: str, out_dir: str) -> DataFrame:
    """The distinct readable rows of the CSV files under ``path``, which have a header line.

    Fields are quoted as in RFC 4180: a quoted field may hold line breaks, and a quote in it is doubled.  An empty
    field is null, an empty quoted one is empty text.  A line with a value that doesn't fit its column's declared
    type goes to the table ``quarantine`` with its original text, whole.  Rows equal in ``key`` are copies.  The table ``report`` counts rows and
    positives of ``label`` before and after repeats are removed, and ``quarantine_report`` the lines set aside.
    Since fields may hold line breaks, one task reads a file whole; deliver large tables as many files.
    """
    parsed = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField(_LINE, T.StringType())]))
        .options(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=_LINE)
        .options(positiveInf="Infinity", negativeInf="-Infinity")
        # A null marker that no text holds; with the default, empty quoted text would be null too.
        .option("nullValue", "\u0000")
        .csv(path)
    )
    parsed = materialize(spark, parsed, os.path.join(out_dir, "parsed"))
    bad = parsed.where(F.col(_LINE).isNotNull()).select(F.col(_LINE).alias("line"))
    bad = materialize(spark, bad, os.path.join(out_dir, "quarantine"))
    write_report(bad.agg(F.count(F.lit(1)).alias("quarantined")), os.path.join(out_dir, "quarantine_report"))
    good = parsed.where(F.col(_LINE).isNull()).drop(_LINE)
    write_report(dedupe_report(good, label), os.path.join(out_dir, "report"))
    # By key, since grouping by the numbers themselves would turn -0.0 into 0.0.
    return materialize(spark, good.dropDuplicates([key]), os.path.join(out_dir, "rows"))


def load_transfers(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Mobile-money transfers from delivered CSV files."""
    return load_csv(spark, path, SCHEMAS["transfers"], "tx_id", "isFraud", out_dir)
