"""Running a stream over the files present, so that a later run takes up new files.

Spark drops repeats and late rows, and keeps for this only the keys of the rows in the
query's checkpointed state.  The rows themselves wait in a table until the watermark has
passed them.  What each micro-batch releases is then judged as one table, with what is
kept of the rows before it, so the work is that of a batch job.  Rows that still wait at
the end of a run are judged too, but stay in their table: the next run neither loses nor
repeats a row.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventrisk.sources.artifacts import complete_runs, latest_run, mark_complete


BATCH_BYTES = 64 * 1024**3  # files that one micro-batch takes up
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting costs a lookup for each write
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a query over the files present, its state kept in RocksDB, which also serves timers and state larger than memory."""
    before = {setting: spark.conf.get(setting, None) for setting in STATE_STORE}
    for setting, value in STATE_STORE.items():
        spark.conf.set(setting, value)
    try:
        return writer.outputMode("append").trigger(availableNow=True).start()
    finally:
        for setting, value in before.items():
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)


def drain(query: StreamingQuery) -> dict:
    """Waits for an ``availableNow`` run to finish and sums its progress counters.

    Spark keeps only the latest progress reports, so they are gathered while the query runs.
    """
    seen, done = {}, False
    while not done:
        done = query.awaitTermination(1)
        seen |= {(p["batchId"], p["timestamp"]): p for p in query.recentProgress}
    totals = {"input_rows": 0, "dropped_by_watermark": 0}
    for p in seen.values():
        totals["input_rows"] += int(p.get("numInputRows", 0) or 0)
        for op in p.get("stateOperators", []) or []:
            totals["dropped_by_watermark"] += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return totals


def _storage(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet file stream over a folder, or over one file of a folder (by name filter), in batches of ``BATCH_BYTES``."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    p, fs = _storage(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def once_in_time(df: DataFrame, row_id: str, late_seconds: int) -> DataFrame:
    """Each row of a stream once, unless its ``event_time`` is that far behind; rows equal in ``row_id`` are copies."""
    timed = df.where("event_time is not null").withWatermark("event_time", f"{late_seconds} seconds")
    return timed.dropDuplicates([row_id, "event_time"])


class Judged:
    """Results of released rows, one folder of ``root`` for each micro-batch that released any.

    ``judge`` takes a batch's rows and the kept results of earlier batches (None at first), and ``keep`` picks from all
    results those that later rows need.
    """

    def __init__(self, spark: SparkSession, root: str, judge: Callable, keep: Callable):
        self._spark, self._root, self._judge, self._keep = spark, root, judge, keep

    def folders(self) -> list[str]:
        return [os.path.join(self._root, name) for name in complete_runs(self._spark, self._root)]

    def judge(self, rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame | None]:
        """Writes the results of ``rows`` to ``folder``; returns them and the kept results that they follow on."""
        done, results = self.folders(), os.path.join(folder, "results")
        past = self._spark.read.parquet(os.path.join(done[-1], "kept")) if done else None
        self._judge(rows, past).write.parquet(results)
        return self._spark.read.parquet(results), past

    def add(self, batch: DataFrame, number: int) -> None:
        """Adds a micro-batch; one that a restart repeats is left as it is."""
        name = f"{number:020d}"
        if any(os.path.basename(d).startswith(name) for d in self.folders()) or batch.isEmpty():
            return
        folder = os.path.join(self._root, f"{name}-{uuid.uuid4().hex[:12]}")
        judged, past = self.judge(batch, folder)
        self._keep(judged if past is None else judged.unionByName(past)).write.parquet(os.path.join(folder, "kept"))
        mark_complete(self._spark, folder)


class Waiting:
    """Rows of a stream that later ones may still precede, one folder of ``root`` for each micro-batch.

    Rows go to ``settled`` when the watermark of their micro-batch has passed them: the newest time of the batches
    before it, less ``late_seconds``.  Spark drops what arrives behind that from then on.
    """

    def __init__(self, spark: SparkSession, root: str, settled: Judged, late_seconds: int):
        self._spark, self._root, self._settled, self._late = spark, root, settled, late_seconds

    def rows(self) -> DataFrame | None:
        last = latest_run(self._spark, self._root)
        return self._spark.read.parquet(os.path.join(last, "rows")) if last else None

    def add(self, batch: DataFrame, number: int) -> None:
        """Takes up a micro-batch and hands on what is released; one that a restart repeats is left as it is."""
        name, last = f"{number:020d}", latest_run(self._spark, self._root)
        if last and os.path.basename(last) >= name:
            return
        folder, before = os.path.join(self._root, f"{name}-{uuid.uuid4().hex[:12]}"), self.rows()
        arrived = os.path.join(folder, "rows" if before is None else "arrived")
        batch.write.parquet(arrived)  # reading the batch twice would run the stateful query twice
        if before is not None:
            both = self._spark.read.schema(batch.schema).parquet(arrived).unionByName(before)
            newest = before.agg(F.unix_millis(F.max("event_time"))).first()[0]  # the newest row of all always waits
            passed = F.lit(False) if newest is None else F.unix_micros("event_time") <= (newest - 1000 * self._late) * 1000
            self._settled.add(both.where(passed).drop("event_time"), number)
            both.where(~passed).write.parquet(os.path.join(folder, "rows"))
        mark_complete(self._spark, folder)


def run_stream(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    timed: Callable[[DataFrame], DataFrame],
    row_id: str,
    late_seconds: int,
    judge: Callable[[DataFrame, DataFrame | None], DataFrame],
    keep: Callable[[DataFrame], DataFrame],
    out_dir: str,
    table: str,
) -> DataFrame:
    """Runs the source over all files not yet read, and returns all results of ``judge`` (see ``Judged``).

    ``timed`` picks the rows and columns and adds ``event_time``.  Results that the watermark has released are in
    ``<out_dir>/<table>``; the others, which later input may still change, in the newest ``waiting-`` folder.
    Every run adds its counts to ``report``.
    """
    live = once_in_time(timed(file_stream(spark, source_path, schema)), row_id, late_seconds)
    settled = Judged(spark, os.path.join(out_dir, table), judge, keep)
    waiting = Waiting(spark, os.path.join(out_dir, "arrivals"), settled, late_seconds)
    totals = drain(start(spark, live.writeStream.foreachBatch(waiting.add).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))))
    spark.createDataFrame([(totals["input_rows"], totals["dropped_by_watermark"])], "input_rows long, dropped_late long").coalesce(
        1).write.mode("append").json(os.path.join(out_dir, "report"))

    results, rest = [os.path.join(d, "results") for d in settled.folders()], waiting.rows()
    if rest is None:
        return judge(spark.createDataFrame([], live.schema).drop("event_time"), None)
    last = os.path.join(out_dir, f"waiting-{time.time_ns():020d}")
    settled.judge(rest.drop("event_time"), last)
    mark_complete(spark, last)
    return spark.read.parquet(*results, os.path.join(last, "results"))
