"""First-copy deduplication of a stream of anonymised card rows.

Rows equal in all columns are repeats.  With no event time the exact
deduplication state holds one key per distinct row, checkpointed with the
query; on a cluster the RocksDB state store keeps that state off the heap.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.session import run_dir
from eventrisk.sources.sinks import write_report
from eventrisk.sources.tables import ALL_ANON_COLUMNS, SCHEMAS, table_path
from eventrisk.streaming.runner import drain, file_stream


def dedupe_stream(source: DataFrame) -> DataFrame:
    return source.dropDuplicates(ALL_ANON_COLUMNS)


def anon_card_stream_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keeps the first copy of each anonymised card row arriving as a stream; reports dropped repeats.

    With the ``out_dir`` of an earlier run, only new files are read; each run's report covers all rows so far.
    """
    out_dir = out_dir or run_dir(spark, "anon_card_stream_dedupe")
    src = file_stream(spark, table_path(data_dir, "anon_card_tx"), SCHEMAS["anon_card_tx"])
    q = (dedupe_stream(src).writeStream.format("parquet").option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .option("path", os.path.join(out_dir, "rows")).outputMode("append").trigger(availableNow=True).start())
    spark.createDataFrame([(drain(q)["input_rows"],)], "input_rows long").write.mode("append").parquet(os.path.join(out_dir, "inputs"))
    out = spark.read.schema(SCHEMAS["anon_card_tx"]).parquet(os.path.join(out_dir, "rows"))
    read, kept = spark.read.parquet(os.path.join(out_dir, "inputs")).agg(F.sum("input_rows")).first()[0], out.count()
    write_report(spark.createDataFrame([(read, kept, read - kept)], "input_rows long, kept long, dropped_repeats long"),
                 os.path.join(out_dir, "report", f"run-{time.time_ns():020d}"))
    return out
