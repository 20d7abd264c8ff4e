"""Burst and step-up alerts on a stream of card events.

Event time is the event timestamp; rows are released once the watermark has passed
them, and handled in (timestamp, event_id) order by the rules of the batch jobs.  Of each
customer the events of the trailing window and the last two are kept for later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions import epoch_micros, is_blank, trimmed
from eventrisk.operators.history import burst_counts, step_up_challenge
from eventrisk.operators.spec import CARD_SPEC
from eventrisk.session import run_dir
from eventrisk.sources.tables import SCHEMAS, table_path
from eventrisk.streaming.runner import run_stream

WITHIN_SECONDS = 3600
LATE_SECONDS = 3600 + 1


def timed_events(source: DataFrame) -> DataFrame:
    """The events of a card-event stream that have a customer, with their event time."""
    s = source.where(~is_blank("clienteID")).withColumn("clienteID", trimmed("clienteID"))
    s = s.withColumn("event_time", F.timestamp_micros(epoch_micros("timestamp")))
    return s.select("event_id", "event_time", "clienteID", "timestamp", "valor")


def judged_events(rows: DataFrame, past: DataFrame | None, k: int = 3, below: float = 10.0) -> DataFrame:
    """Marks released events in a burst, and those that follow two small ones in quick succession."""
    both = rows.withColumn("_new", F.lit(True))
    if past is not None:
        past = past.join(rows.select("clienteID").distinct(), "clienteID", "left_semi")
        both = both.unionByName(past.select(*rows.columns, F.lit(False).alias("_new")))
    x = burst_counts(both, CARD_SPEC, "timestamp", WITHIN_SECONDS, k)
    return x.withColumn("challenge", step_up_challenge(CARD_SPEC, "timestamp", below, WITHIN_SECONDS)).where("_new").drop("_new")


def last_events(judged: DataFrame) -> DataFrame:
    """What later events need of each customer: the last two events and those of the trailing window."""
    newest_first = Window.partitionBy("clienteID").orderBy(*[F.col(c).desc() for c in CARD_SPEC.order])
    at = epoch_micros("timestamp")
    age = F.first(at).over(newest_first) - at
    x = judged.withColumn("_near", (F.row_number().over(newest_first) <= 2) | (age <= WITHIN_SECONDS * 1_000_000))
    return x.where("_near").drop("_near")


def stream_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Burst and step-up alerts on card events as they arrive, late events dropped and counted."""
    out_dir = out_dir or run_dir(spark, "stream_rules")
    alerts = run_stream(spark, table_path(data_dir, "card_events"), SCHEMAS["card_events"], timed_events, "event_id", LATE_SECONDS,
                        judged_events, last_events, out_dir, "alerts")
    return alerts.select("event_id", "clienteID", "timestamp", "recent", "burst", "challenge")
