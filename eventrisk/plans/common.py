"""Inputs shared by several jobs: cleaned card events and scored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.clean import clean_card_events, dedupe_rows
from eventrisk.sources.tables import read_table

# DuckDB preamble: kept card events (trimmed non-blank key, one row per event_id),
# distinct score-log rows joined to them, and the rows with a usable score.
SCORED_CTE = """
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, trim(clienteID) AS clienteID, timestamp, tipo, merchant,
           valor, isFraud
    FROM card_events
    WHERE clienteID IS NOT NULL AND trim(clienteID) <> ''
),
sl AS (SELECT DISTINCT * FROM score_log),
scored_all AS (
    SELECT sl.event_id, sl.model, sl.split, sl.logit, sl.score, ev.clienteID, ev.merchant, ev.valor,
           ev.timestamp, ev.isFraud AS label
    FROM sl JOIN ev USING (event_id)
),
scored AS (SELECT * FROM scored_all WHERE score IS NOT NULL AND NOT isnan(score))
"""

CARD_CTE = """
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, trim(clienteID) AS clienteID, timestamp, tipo, merchant,
           valor, saldo_antes, saldo_depois, isFraud
    FROM card_events
    WHERE clienteID IS NOT NULL AND trim(clienteID) <> ''
)
"""


def card_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card events with a usable customer key, each event once."""
    return clean_card_events(read_table(spark, data_dir, "card_events"))


def scored_events(spark: SparkSession, data_dir: str, usable_scores: bool = True) -> DataFrame:
    """Distinct score-log rows joined to kept card events, with ``label`` = isFraud.

    With ``usable_scores`` rows whose score is null or NaN are dropped.
    """
    scores = dedupe_rows(read_table(spark, data_dir, "score_log"))
    events = card_events(spark, data_dir).select(
        "event_id", "clienteID", "merchant", "valor", "timestamp", F.col("isFraud").alias("label")
    )
    out = scores.join(events, "event_id")
    if usable_scores:
        out = out.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return out
