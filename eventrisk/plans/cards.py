"""Card-testing jobs over card events: early-warning labels, precursor rules and profiles.

Card events are cleaned once (trimmed non-blank customer key, one row per
event_id) and ordered per customer by timestamp then event_id.  Every window
below shares that partitioning and order, so a job that combines several of
them shuffles the events once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions import epoch_micros, ratio_or_null, ratio_or_zero
from eventrisk.operators.history import (
    attack_episodes as _episodes,
    burst_counts,
    micro_precursors as _precursors,
    position_in_entity,
    preventive_label,
    step_up_challenge,
)
from eventrisk.operators.sequences import entity_sequences
from eventrisk.operators.spec import CARD_SPEC
from eventrisk.operators.split import split_entities
from eventrisk.plans.common import CARD_CTE, card_events
from eventrisk.session import run_dir
from eventrisk.sources.sinks import write_partitioned

_W = "WINDOW w AS (PARTITION BY clienteID ORDER BY timestamp, event_id)"


def preventive_labels(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each strike and the ``n`` events before it carry the early-warning label."""
    ev = card_events(spark, data_dir)
    out = preventive_label(ev, CARD_SPEC, n)
    return out.select("event_id", "clienteID", F.col("isFraud").alias("label"), "preventive")


PREVENTIVE_LABELS_SQL = CARD_CTE + """
SELECT event_id, clienteID, isFraud AS label,
       coalesce(max(isFraud) OVER (PARTITION BY clienteID ORDER BY timestamp, event_id
                                   ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING), 0) AS preventive
FROM ev
"""


def micro_precursors(spark: SparkSession, data_dir: str, n: int = 2, below: float = 10.0) -> DataFrame:
    """Marks strikes preceded by ``n`` micro purchases, and those micro purchases."""
    out = _precursors(card_events(spark, data_dir), CARD_SPEC, n, below)
    return out.select("event_id", "clienteID", "strike", "precursor")


MICRO_PRECURSORS_SQL = CARD_CTE + """
, s AS (
    SELECT *, isFraud = 1 AND coalesce(count(*) FILTER (WHERE valor < 10) OVER (PARTITION BY clienteID ORDER BY timestamp, event_id
                                                     ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), 0) = 2 AS strike
    FROM ev
)
SELECT event_id, clienteID, strike,
       coalesce(bool_or(strike) OVER (PARTITION BY clienteID ORDER BY timestamp, event_id
                                      ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), false) AS precursor
FROM s
"""


def attack_episodes(spark: SparkSession, data_dir: str, n: int = 2, below: float = 10.0) -> DataFrame:
    """The three rows of every micro, micro, strike episode; overlapping episodes repeat rows."""
    return _episodes(card_events(spark, data_dir), CARD_SPEC, ["event_id", "clienteID", "timestamp", "valor"], n, below)


ATTACK_EPISODES_SQL = CARD_CTE + """
, seq AS (
    SELECT *, lag(valor, 1) OVER w AS v1, lag(valor, 2) OVER w AS v2,
           lag(event_id, 1) OVER w AS e1, lag(event_id, 2) OVER w AS e2,
           lag(timestamp, 1) OVER w AS t1, lag(timestamp, 2) OVER w AS t2
    FROM ev """ + _W + """
), strikes AS (SELECT * FROM seq WHERE isFraud = 1 AND v1 < 10 AND v2 < 10)
SELECT event_id AS strike_event_id, 0 AS position, e2 AS event_id, clienteID, t2 AS timestamp, v2 AS valor FROM strikes
UNION ALL SELECT event_id, 1, e1, clienteID, t1, v1 FROM strikes
UNION ALL SELECT event_id, 2, event_id, clienteID, timestamp, valor FROM strikes
"""


def burst_alerts(spark: SparkSession, data_dir: str, k: int = 3, within_seconds: int = 3600) -> DataFrame:
    """Events preceded by a burst: at least ``k`` events of the customer within the trailing hour."""
    out = burst_counts(card_events(spark, data_dir), CARD_SPEC, "timestamp", within_seconds, k)
    return out.select("event_id", "clienteID", "recent", "burst")


BURST_ALERTS_SQL = CARD_CTE + """
, x AS (SELECT *, epoch_us(timestamp) AS us FROM ev)
SELECT event_id, clienteID, count(*) OVER (PARTITION BY clienteID ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS recent,
       count(*) OVER (PARTITION BY clienteID ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) >= 3 AS burst
FROM x
"""


def step_up_challenges(spark: SparkSession, data_dir: str, below: float = 10.0, within_seconds: int = 3600) -> DataFrame:
    """Challenges the next event after two micro purchases made less than an hour apart."""
    ev = card_events(spark, data_dir)
    return ev.select("event_id", "clienteID", step_up_challenge(CARD_SPEC, "timestamp", below, within_seconds).alias("challenge"))


STEP_UP_CHALLENGES_SQL = CARD_CTE + """
, x AS (
    SELECT *, lag(valor, 1) OVER w AS v1, lag(valor, 2) OVER w AS v2,
           epoch_us(lag(timestamp, 1) OVER w) - epoch_us(lag(timestamp, 2) OVER w) AS d
    FROM ev """ + _W + """
)
SELECT event_id, clienteID, coalesce(v1 < 10 AND v2 < 10 AND d < 3600000000, false) AS challenge FROM x
"""


def cold_start_flags(spark: SparkSession, data_dir: str, min_events: int = 3) -> DataFrame:
    """Flags events whose customer has fewer than ``min_events`` events up to and including them."""
    ev = card_events(spark, data_dir)
    pos = position_in_entity(CARD_SPEC)
    return ev.select("event_id", "clienteID", pos.alias("position")).withColumn("cold", F.col("position") < min_events)


COLD_START_FLAGS_SQL = CARD_CTE + """
SELECT event_id, clienteID, (row_number() OVER w)::INT AS position, row_number() OVER w < 3 AS cold FROM ev """ + _W


def card_customer_sequences(spark: SparkSession, data_dir: str, max_len: int = 64, out_dir: str | None = None) -> DataFrame:
    """Each customer's last ``max_len`` events with true and preventive labels, written by customer split."""
    ev = preventive_label(card_events(spark, data_dir), CARD_SPEC, 2)
    ev = ev.withColumn("hour", F.hour("timestamp")).withColumn("label", F.col("isFraud"))
    seq = entity_sequences(ev, CARD_SPEC, ["event_id", "valor", "hour", "tipo", "merchant", "label", "preventive"], max_len)
    splits = split_entities(
        card_events(spark, data_dir).select("clienteID", "isFraud"), "clienteID", label="isFraud"
    ).select("clienteID", "split").distinct()
    write_partitioned(seq.join(splits, "clienteID"), out_dir or run_dir(spark, "card_customer_sequences"))
    return seq


CARD_CUSTOMER_SEQUENCES_SQL = CARD_CTE + """
, p AS (
    SELECT *, coalesce(max(isFraud) OVER (PARTITION BY clienteID ORDER BY timestamp, event_id
                                          ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING), 0) AS preventive,
           row_number() OVER (PARTITION BY clienteID ORDER BY timestamp DESC, event_id DESC) AS back
    FROM ev
)
SELECT clienteID,
       list({'event_id': event_id, 'valor': valor, 'hour': hour(timestamp)::INT, 'tipo': tipo, 'merchant': merchant,
             'label': isFraud, 'preventive': preventive::INT} ORDER BY timestamp, event_id) AS events,
       count(*)::INT AS length
FROM p WHERE back <= 64 GROUP BY clienteID
"""


def clean_customers(spark: SparkSession, data_dir: str, min_events: int = 5) -> DataFrame:
    """Customers with no fraud and at least ``min_events`` events."""
    ev = card_events(spark, data_dir)
    per = ev.groupBy("clienteID").agg(F.count(F.lit(1)).cast("bigint").alias("events"), F.max("isFraud").alias("_f"))
    return per.where((F.col("_f") != 1) & (F.col("events") >= min_events)).select("clienteID", "events")


CLEAN_CUSTOMERS_SQL = CARD_CTE + """
SELECT clienteID, count(*) AS events FROM ev GROUP BY clienteID HAVING max(isFraud) <> 1 AND count(*) >= 5
"""


def example_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example fraud customer showing the card-testing pattern, and one clean customer."""
    ev = _precursors(card_events(spark, data_dir), CARD_SPEC)
    per = ev.groupBy("clienteID").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.max(F.col("precursor").cast("int")).alias("_p"),
        F.max("isFraud").alias("_f"),
    )
    fraud = per.where((F.col("_p") == 1) | (F.col("_f") == 1)).agg(
        F.min(F.when(F.col("_p") == 1, F.struct("clienteID", "events"))).alias("_with"),
        F.min(F.when(F.col("_f") == 1, F.struct("clienteID", "events"))).alias("_any"),
    )
    fraud_row = fraud.select(
        F.lit("fraud").alias("role"),
        F.coalesce(F.col("_with.clienteID"), F.col("_any.clienteID")).alias("clienteID"),
        F.col("_with").isNotNull().alias("has_pattern"),
        F.coalesce(F.col("_with.events"), F.col("_any.events")).alias("events"),
    )
    clean = per.where((F.col("_f") != 1) & (F.col("events") >= 5)).agg(F.min(F.struct("clienteID", "events")).alias("_c"))
    clean_row = clean.select(
        F.lit("clean").alias("role"), F.col("_c.clienteID").alias("clienteID"), F.lit(False).alias("has_pattern"),
        F.col("_c.events").alias("events"),
    )
    return fraud_row.unionByName(clean_row).where(F.col("clienteID").isNotNull())


EXAMPLE_CUSTOMERS_SQL = CARD_CTE + """
, s AS (
    SELECT *, isFraud = 1 AND coalesce(count(*) FILTER (WHERE valor < 10) OVER (PARTITION BY clienteID ORDER BY timestamp, event_id
                                                     ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), 0) = 2 AS strike
    FROM ev
), p AS (
    SELECT *, coalesce(bool_or(strike) OVER (PARTITION BY clienteID ORDER BY timestamp, event_id
                                             ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), false) AS precursor FROM s
), per AS (SELECT clienteID, count(*) AS events, bool_or(precursor) AS has_p, max(isFraud) AS f FROM p GROUP BY clienteID),
fr AS (
    SELECT coalesce(min(clienteID) FILTER (WHERE has_p), min(clienteID) FILTER (WHERE f = 1)) AS clienteID,
           min(clienteID) FILTER (WHERE has_p) IS NOT NULL AS has_pattern
    FROM per
)
SELECT 'fraud' AS role, fr.clienteID, has_pattern, per.events FROM fr JOIN per USING (clienteID)
UNION ALL
SELECT 'clean', clienteID, false, events FROM per
WHERE clienteID = (SELECT min(clienteID) FROM per WHERE f <> 1 AND events >= 5)
"""


def customer_timeline(spark: SparkSession, data_dir: str, ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Chosen customers' events in order, with gaps, amount range and count of micro purchases.

    ``ids`` is a list of clienteID values or a one-column DataFrame of them; by
    default the customers picked by ``example_customers``.  The choice is
    applied as a semi join before any window, so only those customers shuffle.
    """
    ev = card_events(spark, data_dir)
    if ids is None:
        ids = example_customers(spark, data_dir).select("clienteID")
    if isinstance(ids, DataFrame):
        chosen = ev.join(ids.select("clienteID").distinct(), "clienteID", "left_semi")
    else:
        chosen = ev.where(F.col("clienteID").isin(list(ids)))
    w = CARD_SPEC.window()
    whole = Window.partitionBy("clienteID")
    prev = F.lag(epoch_micros("timestamp")).over(w)
    return chosen.select(
        "clienteID",
        position_in_entity(CARD_SPEC).alias("position"),
        "event_id", "timestamp", "valor", "isFraud",
        ((epoch_micros("timestamp") - prev) / 1e6).alias("gap_seconds"),
        F.min("valor").over(whole).alias("min_valor"),
        F.max("valor").over(whole).alias("max_valor"),
        F.count_if(F.col("valor") < 10).over(whole).cast("bigint").alias("micro_count"),
    )


def hourly_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, frauds and fraud rate per hour of day."""
    ev = card_events(spark, data_dir)
    out = ev.groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), F.count_if(F.col("isFraud") == 1).cast("bigint").alias("positives")
    )
    return out.withColumn("rate", ratio_or_zero("positives", "events"))


HOURLY_FRAUD_PROFILE_SQL = CARD_CTE + """
SELECT hour(timestamp)::INT AS hour, count(*) AS events, count(*) FILTER (WHERE isFraud = 1) AS positives,
       count(*) FILTER (WHERE isFraud = 1) / count(*) AS rate
FROM ev GROUP BY ALL
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by event and by customer, and frauds per affected customer."""
    ev = card_events(spark, data_dir)
    per = ev.groupBy("clienteID").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("isFraud") == 1).alias("_p"))
    out = per.agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.sum("_p").cast("bigint").alias("positives"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("_p") > 0).cast("bigint").alias("positive_customers"),
    )
    return out.select(
        "events", "positives", ratio_or_zero("positives", "events").alias("event_rate"),
        "customers", "positive_customers", ratio_or_zero("positive_customers", "customers").alias("customer_rate"),
        ratio_or_null("positives", "positive_customers").alias("positives_per_affected"),
    )


CLASS_BALANCE_SQL = CARD_CTE + """
, per AS (SELECT clienteID, count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS p FROM ev GROUP BY clienteID)
SELECT sum(n)::BIGINT AS events, sum(p)::BIGINT AS positives, sum(p) / sum(n) AS event_rate, count(*) AS customers,
       count(*) FILTER (WHERE p > 0) AS positive_customers, count(*) FILTER (WHERE p > 0) / count(*) AS customer_rate,
       sum(p) / nullif(count(*) FILTER (WHERE p > 0), 0) AS positives_per_affected
FROM per
"""
