"""Fraud probabilities from logged scores."""

from __future__ import annotations

import os

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.plans.common import scored_events
from eventrisk.session import run_dir


def calibrated_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each logged score with the fraud probability that its model's validation rows give it.

    A model's curve never falls as the score rises and fits the validation labels by least squares; it runs
    straight between neighbouring scores and level beyond the outermost.  Rows are summed up per score before
    the fit.  Curves are saved per model; a model without validation rows has none, and its probabilities are null.
    """
    folder = out_dir or run_dir(spark, "calibrated_scores")
    events = scored_events(spark, data_dir).select("event_id", "model", "split", "score", "label")
    points = events.where("split = 'val'").groupBy("model", "score").agg(F.avg("label").alias("share"), F.count("*").cast("double").alias("rows"))
    fitted = [r.model for r in points.select("model").distinct().orderBy("model").collect()]
    unknown = events.where(~F.col("model").isin(fitted)) if fitted else events
    columns = ["event_id", "model", "split", "score"]
    out = unknown.select(*columns, F.lit(None).cast("double").alias("probability"))
    for k, name in enumerate(fitted):
        curve = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows", predictionCol="probability")
        curve = curve.fit(points.where(F.col("model") == name))
        curve.write().save(os.path.join(folder, f"curve-{k}"))
        out = out.unionByName(curve.transform(events.where(F.col("model") == name)).select(*columns, "probability"))
    saved = spark.createDataFrame([(name, f"curve-{k}") for k, name in enumerate(fitted)], "model string, curve string")
    saved.write.parquet(os.path.join(folder, "curves"))
    return out
