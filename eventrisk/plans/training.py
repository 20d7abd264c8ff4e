"""Jobs over training logs and embedding vectors."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.clean import dedupe_rows
from eventrisk.sources.tables import read_table


def select_best_epoch(spark: SparkSession, data_dir: str, patience: int = 5, min_delta: float = 0.0) -> DataFrame:
    """Best and stopping epoch of every run under patience-based early stopping on validation AP.

    An epoch improves when its val_ap exceeds the best so far by more than
    ``min_delta`` (the first always improves); the run stops once ``patience``
    consecutive epochs fail to improve.  The best-so-far depends on the chain
    of earlier improvements, so each run's epochs (bounded by its training
    length) are folded in order with ``aggregate``.
    """
    h = dedupe_rows(read_table(spark, data_dir, "train_history")).where(F.col("val_ap").isNotNull() & ~F.isnan("val_ap"))
    runs = h.groupBy("run_id").agg(
        F.count_distinct("epoch").cast("bigint").alias("epochs"),
        F.array_sort(F.collect_list(F.struct("epoch", "val_ap", "train_loss"))).alias("_h"),
    )
    init = F.struct(
        F.lit(None).cast("double").alias("best"), F.lit(None).cast("int").alias("best_epoch"),
        F.lit(None).cast("double").alias("best_loss"), F.lit(0).alias("since"), F.lit(None).cast("int").alias("stop"),
        F.lit(None).cast("int").alias("last"),
    )

    def step(acc, e):
        done = acc["stop"].isNotNull()
        improves = acc["best"].isNull() | (e["val_ap"] > acc["best"] + F.lit(min_delta))
        since = F.when(improves, F.lit(0)).otherwise(acc["since"] + 1)
        return F.when(done, acc).otherwise(F.struct(
            F.when(improves, e["val_ap"]).otherwise(acc["best"]).alias("best"),
            F.when(improves, e["epoch"]).otherwise(acc["best_epoch"]).alias("best_epoch"),
            F.when(improves, e["train_loss"]).otherwise(acc["best_loss"]).alias("best_loss"),
            since.alias("since"),
            F.when(since >= patience, e["epoch"]).alias("stop"),
            e["epoch"].alias("last"),
        ))

    folded = runs.select("run_id", "epochs", F.aggregate("_h", init, step).alias("_r"))
    return folded.select(
        "run_id", "epochs", F.col("_r.best_epoch").alias("best_epoch"), F.col("_r.best").alias("best_val_ap"),
        F.col("_r.best_loss").alias("best_train_loss"), F.coalesce(F.col("_r.stop"), F.col("_r.last")).alias("stop_epoch"),
    )


SELECT_BEST_EPOCH_SQL = """
WITH RECURSIVE h AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS i
    FROM (SELECT DISTINCT * FROM train_history) WHERE val_ap IS NOT NULL AND NOT isnan(val_ap)
), s(run_id, i, best, best_epoch, best_loss, since, stopped, epoch) AS (
    SELECT run_id, i, val_ap, epoch, train_loss, 0, false, epoch FROM h WHERE i = 1
    UNION ALL
    SELECT h.run_id, h.i,
           CASE WHEN h.val_ap > s.best THEN h.val_ap ELSE s.best END,
           CASE WHEN h.val_ap > s.best THEN h.epoch ELSE s.best_epoch END,
           CASE WHEN h.val_ap > s.best THEN h.train_loss ELSE s.best_loss END,
           CASE WHEN h.val_ap > s.best THEN 0 ELSE s.since + 1 END,
           CASE WHEN h.val_ap > s.best THEN false ELSE s.since + 1 >= 5 END,
           h.epoch
    FROM s JOIN h ON h.run_id = s.run_id AND h.i = s.i + 1 WHERE NOT s.stopped
), last AS (SELECT run_id, arg_max(s, i) AS r FROM s GROUP BY run_id),
counts AS (SELECT run_id, count(DISTINCT epoch) AS epochs FROM h GROUP BY run_id)
SELECT run_id, epochs, r.best_epoch AS best_epoch, r.best AS best_val_ap, r.best_loss AS best_train_loss, r.epoch AS stop_epoch
FROM last JOIN counts USING (run_id)
"""


def embedding_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean norm of each vector and its distance to its label's mean vector (null label is its own group).

    Label centroids come from MLlib's ``Summarizer`` (a vectorised mean per
    group, one vector per label), then join back on the label.
    """
    e = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
    v = e.withColumn("_v", array_to_vector(F.transform("embedding", lambda x: x.cast("double"))))
    cent = v.groupBy("label").agg(Summarizer.mean(F.col("_v")).alias("_c")).select(F.col("label").alias("_l"), vector_to_array("_c").alias("_c"))
    x = v.join(cent, v["label"].eqNullSafe(cent["_l"]))
    arr = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(arr, F.lit(0.0), lambda s, a: s + a * a))
    dist = F.sqrt(F.aggregate(F.zip_with(arr, "_c", lambda a, c: (a - c) * (a - c)), F.lit(0.0), lambda s, d: s + d))
    return x.select("vec_id", "label", norm.alias("norm"), dist.alias("dist_to_centroid"))


EMBEDDING_DISTANCES_SQL = """
WITH e AS (SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL),
u AS (SELECT vec_id, label, i, v[i] AS x FROM e, range(1, len(v) + 1) r(i)),
c AS (SELECT label, i, avg(x) AS m FROM u GROUP BY label, i)
SELECT u.vec_id, u.label, sqrt(sum(x * x)) AS norm, sqrt(sum((x - m) * (x - m))) AS dist_to_centroid
FROM u JOIN c ON u.label IS NOT DISTINCT FROM c.label AND u.i = c.i GROUP BY u.vec_id, u.label
"""
