"""Boosted trees that stop when validation average precision no longer rises.

MLlib stops by validation loss only.  Here the trees of a fitted ensemble score each
validation row after every round in one pass, average precision is taken per round in
Spark, and the ensemble is cut at the best round before ``patience`` rounds without gain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators import metrics
from eventrisk.operators.models import training_rows
from eventrisk.operators.neural import sigmoid
from eventrisk.session import run_dir

_FIRST_TREES = 100
_ROWS = 2048


def chosen_round(precisions: list[float], patience: int) -> tuple[int, bool]:
    """The round (from 1) that first reached the best value before ``patience`` rounds without gain, and whether those came."""
    best = 0
    for k, value in enumerate(precisions):
        if value > precisions[best]:
            best = k
        elif k - best >= patience:
            return best + 1, True
    return best + 1, False


def shortened(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The ensemble of the first ``rounds`` trees."""
    gateway = SparkSession.active().sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    trees, weights = gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds), gateway.new_array(gateway.jvm.double, rounds)
    for k, (tree, weight) in enumerate(zip(model._java_obj.trees()[:rounds], model.treeWeights[:rounds])):
        trees[k], weights[k] = tree, weight
    return GBTClassificationModel(ml.classification.GBTClassificationModel(f"{model.uid}_{rounds}", trees, weights))


def scores_by_round(model: GBTClassificationModel, rows: DataFrame, label: str) -> DataFrame:
    """``label``, ``round`` (from 1) and ``score`` of every row after each round.

    The trees' nodes, at most 2 ** (depth + 1) a tree, are read from the saved model and sent to the tasks.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "boosting-rounds")
    model.write().save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"), F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
    ).toPandas()
    trees = []
    for _, tree in sorted(nodes.groupby("treeID")):
        tree = tree.sort_values("id")
        leaf = tree["leftChild"].to_numpy() < 0
        left, right = (np.where(leaf, tree["id"], tree[c]) for c in ("leftChild", "rightChild"))
        trees.append((np.where(leaf, 0, tree["feature"]), tree["threshold"].fillna(0.0).to_numpy(), left, right, tree["prediction"].to_numpy()))
    weights, depth = model.treeWeights, max(t.depth for t in model.trees)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.iloc[start : start + _ROWS]
                x, row = np.stack(part["x"].to_numpy()), np.arange(len(part))
                margins = np.zeros((len(part), len(trees)))
                for k, (feature, threshold, left, right, value) in enumerate(trees):
                    at = np.zeros(len(part), int)
                    for _ in range(depth):
                        at = np.where(x[row, feature[at]] <= threshold[at], left[at], right[at])
                    margins[:, k] = weights[k] * value[at]
                yield pd.DataFrame({"label": part["label"], "scores": list(sigmoid(2 * np.cumsum(margins, axis=1)))})

    sent = rows.select(F.col(label).cast("int").alias("label"), vector_to_array("features").alias("x"))
    scored = sent.mapInPandas(run, "label int, scores array<double>")
    return scored.select("label", F.posexplode("scores").alias("round", "score")).withColumn("round", F.col("round") + 1)


def fit_until_no_gain(estimator: GBTClassifier, train: DataFrame, validation: DataFrame, label: str, patience: int = 30) -> GBTClassificationModel:
    """Boosted trees cut at the best round by validation average precision.

    Fits few trees first and more only while the last rounds still gain, up to the estimator's ``maxIter``.  A
    validation table without positives or rows gives no gain, so one round is kept.
    """
    most = estimator.getMaxIter()
    trees = min(_FIRST_TREES, most)
    train = training_rows(estimator, train)
    while True:
        model = estimator.copy({estimator.maxIter: trees}).fit(train)
        areas = metrics.curve_areas(scores_by_round(model, validation, label), ["round"])
        found = {r["round"]: r["average_precision"] for r in areas.collect()}
        best, stopped = chosen_round([found.get(k + 1, 0.0) for k in range(len(model.treeWeights))], patience)
        if stopped or trees == most:
            return shortened(model, best)
        trees = min(2 * trees, most)
