"""Scores of the models supplied in the table ``model_weights``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.clean import dedupe_rows
from eventrisk.operators.sequences import entity_sequences
from eventrisk.operators.spec import CARD_SPEC
from eventrisk.operators.supplied import FeatureModel, SequenceModel, nonfinite_report, read_arrays, score_events, score_rows
from eventrisk.plans.common import card_events
from eventrisk.session import run_dir
from eventrisk.sources.sinks import materialize, write_report
from eventrisk.sources.tables import ANON_FEATURES, read_table

_CARD_NUMBERS = ["valor", "hour", "saldo_antes", "saldo_depois"]


def _with_report(spark: SparkSession, scored: DataFrame, folder: str) -> DataFrame:
    """Scores written for later evaluation, beside a count of those that aren't finite."""
    stored = materialize(spark, scored, os.path.join(folder, "scores"))
    write_report(nonfinite_report(stored), os.path.join(folder, "report"))
    return stored


def card_model_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores each customer's last 64 card events with the supplied sequence model ``card_seq``.

    Every event is judged by itself and the events before it, so later ones never change its score.
    """
    weights = read_table(spark, data_dir, "model_weights").where("model = 'card_seq'")
    model = SequenceModel(read_arrays(weights), len(_CARD_NUMBERS), ["tipo", "merchant"])
    events = card_events(spark, data_dir).withColumn("hour", F.hour("timestamp"))
    recent = entity_sequences(events, CARD_SPEC, ["event_id", *_CARD_NUMBERS, "tipo", "merchant"], 64)
    return _with_report(spark, score_events(recent, model, "event_id", _CARD_NUMBERS), out_dir or run_dir(spark, "card_model_scores"))


def anon_card_model_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores distinct anonymised card rows with the supplied model ``anon_card``, with the attention on each feature."""
    weights = read_table(spark, data_dir, "model_weights").where("model = 'anon_card'")
    features = [*ANON_FEATURES, "Amount", "Time"]
    model = FeatureModel(read_arrays(weights), len(features))
    rows = dedupe_rows(read_table(spark, data_dir, "anon_card_tx"))
    return _with_report(spark, score_rows(rows, model, features, ["Time", "Amount", "Class"]), out_dir or run_dir(spark, "anon_card_model_scores"))
