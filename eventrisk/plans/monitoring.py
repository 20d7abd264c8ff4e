"""Watching deployed models: score drift, daily shadow reports, precursors alerted, and rules against models.

All jobs read the score log, with each (event, model) once.  A score that is null
or NaN counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions import ratio_or_null
from eventrisk.operators.clean import dedupe_rows
from eventrisk.operators.history import burst_counts, preventive_label, step_up_challenge
from eventrisk.operators.spec import CARD_SPEC
from eventrisk.plans.common import CARD_CTE, SCORED_CTE, card_events, scored_events
from eventrisk.sources.tables import read_table

BUCKETS = 10
SMALLEST_SHARE = 0.0001
RULES = ["night_large", "burst", "step_up"]
# The targets that a policy must reach: recall above the first, false-positive rate below the second.
MIN_RECALL, MAX_FPR = 0.85, 0.03


def usable_score() -> F.Column:
    return F.col("score").isNotNull() & ~F.isnan("score")


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged (event, model) once."""
    return dedupe_rows(read_table(spark, data_dir, "score_log").select("event_id", "model", "split", "score"))


def score_drift(spark: SparkSession, data_dir: str, base: str = "train") -> DataFrame:
    """Population stability of each model's scores, per score bucket, from split ``base`` to every other split."""
    bucket = sum(((F.col("score") >= b / BUCKETS).cast("int") for b in range(1, BUCKETS)), F.lit(0))
    scores = logged_scores(spark, data_dir).where(usable_score()).withColumn("_b", bucket)
    per_split = scores.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("_n"), F.array(*[F.count_if(F.col("_b") == b) for b in range(BUCKETS)]).alias("_counts")
    )
    before = per_split.where(F.col("split") == base).select("model", F.col("_n").alias("_base_n"), F.col("_counts").alias("_base"))
    rows = per_split.where(F.col("split") != base).join(before, "model", "left")
    rows = rows.select("*", F.posexplode("_counts").alias("bucket", "rows")).select(
        "model", "split", "bucket", "rows",
        (F.col("rows") / F.col("_n")).alias("share"),
        (F.get("_base", F.col("bucket")) / F.col("_base_n")).alias("base_share"),
    )
    s, t = F.greatest("share", F.lit(SMALLEST_SHARE)), F.greatest("base_share", F.lit(SMALLEST_SHARE))
    rows = rows.withColumn("psi", F.when(F.col("base_share").isNotNull(), (s - t) * F.ln(s / t)))
    return rows.withColumn("psi_total", F.sum("psi").over(Window.partitionBy("model", "split")))


SCORE_DRIFT_SQL = """
WITH s AS (
    SELECT model, split, least(greatest(floor(round(score * 10, 9)), 0), 9)::INT AS bucket
    FROM (SELECT DISTINCT * FROM score_log) WHERE score IS NOT NULL AND NOT isnan(score)
), c AS (SELECT model, split, bucket, count(*) AS rows FROM s GROUP BY ALL),
n AS (SELECT model, split, count(*) AS total FROM s GROUP BY ALL),
g AS (
    SELECT n.model, n.split, b.bucket::INT AS bucket, coalesce(rows, 0) AS rows, coalesce(rows, 0) / total AS share
    FROM n CROSS JOIN range(10) b(bucket) LEFT JOIN c ON c.model = n.model AND c.split = n.split AND c.bucket = b.bucket
), j AS (
    SELECT g.*, t.share AS base_share,
           CASE WHEN t.share IS NOT NULL THEN (greatest(g.share, 0.0001) - greatest(t.share, 0.0001))
                * ln(greatest(g.share, 0.0001) / greatest(t.share, 0.0001)) END AS psi
    FROM g LEFT JOIN g t ON t.model = g.model AND t.bucket = g.bucket AND t.split = 'train' WHERE g.split <> 'train'
)
SELECT *, sum(psi) OVER (PARTITION BY model, split) AS psi_total FROM j
"""


def preventive_recall_by_split(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Share of the events before a strike that scores alert on, each event weighing the same."""
    labels = preventive_label(card_events(spark, data_dir), CARD_SPEC, 2).select("event_id", "preventive")
    precursor = (F.col("preventive") == 1) & (F.col("label") == 0)
    return scored_events(spark, data_dir).join(labels, "event_id").groupBy("model", "split").agg(
        F.count_if(precursor).alias("precursors"), F.count_if(precursor & (F.col("score") >= t)).alias("alerted")
    ).withColumn("preventive_recall", ratio_or_null("alerted", "precursors"))


PREVENTIVE_RECALL_BY_SPLIT_SQL = SCORED_CTE + """
, p AS (
    SELECT event_id FROM (
        SELECT event_id, isFraud, max(isFraud) OVER (PARTITION BY clienteID ORDER BY timestamp, event_id
                                                     ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING) AS later FROM ev
    ) WHERE isFraud = 0 AND later = 1
)
SELECT model, split, count(p.event_id) AS precursors, count(p.event_id) FILTER (WHERE score >= 0.5) AS alerted,
       count(p.event_id) FILTER (WHERE score >= 0.5) / nullif(count(p.event_id), 0) AS preventive_recall
FROM scored LEFT JOIN p USING (event_id) GROUP BY model, split
"""


def rules_versus_models(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Alerts, recall and false-positive rate of each rule and each model on the events that all models scored in test."""
    hour = F.hour("timestamp")
    events = burst_counts(card_events(spark, data_dir), CARD_SPEC, "timestamp").select(
        "event_id", "isFraud",
        ((F.col("valor") > 1000) & ((hour >= 23) | (hour < 6))).alias("night_large"),
        "burst",
        step_up_challenge(CARD_SPEC, "timestamp").alias("step_up"),
    )
    test = logged_scores(spark, data_dir).where(F.col("split") == "test")
    models = test.select("model").distinct()
    n_models = models.count()
    verdicts = test.where(usable_score()).groupBy("event_id").agg(
        F.collect_list(F.struct(F.lit("model").alias("kind"), F.col("model").alias("policy"), (F.col("score") >= t).alias("alert"))).alias("_models")
    )
    judged = events.join(verdicts, "event_id", "left").where(F.coalesce(F.size("_models"), F.lit(0)) == n_models)
    of_rules = F.array(*[F.struct(F.lit("rule").alias("kind"), F.lit(r).alias("policy"), F.col(r).alias("alert")) for r in RULES])
    per_policy = judged.select("isFraud", F.inline(F.concat(of_rules, F.coalesce("_models", F.filter(of_rules, lambda _: F.lit(False)))))).groupBy(
        "kind", "policy"
    ).agg(
        F.count_if("alert").alias("alerts"),
        F.avg(F.when(F.col("isFraud") == 1, F.col("alert").cast("int"))).alias("recall"),
        F.avg(F.when(F.col("isFraud") == 0, F.col("alert").cast("int"))).alias("fpr"),
    )
    policies = spark.createDataFrame([("rule", r) for r in RULES], "kind string, policy string").unionAll(models.select(F.lit("model"), "model"))
    return policies.join(per_policy, ["kind", "policy"], "left").select(
        "kind", "policy", F.coalesce("alerts", F.lit(0)).alias("alerts"), "recall", "fpr",
        F.coalesce((F.col("recall") > MIN_RECALL) & (F.col("fpr") < MAX_FPR), F.lit(False)).alias("meets_target"),
    )


RULES_VERSUS_MODELS_SQL = CARD_CTE + """
, r AS (
    SELECT event_id, isFraud, valor > 1000 AND (hour(timestamp) >= 23 OR hour(timestamp) < 6) AS night_large,
           count(*) OVER (PARTITION BY clienteID ORDER BY epoch_us(timestamp) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) >= 3 AS burst,
           coalesce(lag(valor, 1) OVER w < 10 AND lag(valor, 2) OVER w < 10
                    AND epoch_us(lag(timestamp, 1) OVER w) - epoch_us(lag(timestamp, 2) OVER w) < 3600000000, false) AS step_up
    FROM ev WINDOW w AS (PARTITION BY clienteID ORDER BY timestamp, event_id)
), t AS (SELECT DISTINCT * FROM score_log WHERE split = 'test'),
j AS (
    SELECT event_id FROM t WHERE score IS NOT NULL AND NOT isnan(score)
    GROUP BY event_id HAVING count(*) = (SELECT count(DISTINCT model) FROM t)
), a AS (
    SELECT 'rule' AS kind, policy, isFraud, alert FROM (UNPIVOT r ON night_large, burst, step_up INTO NAME policy VALUE alert) JOIN j USING (event_id)
    UNION ALL SELECT 'model', model, isFraud, score >= 0.5 FROM t JOIN j USING (event_id) JOIN r USING (event_id)
), m AS (
    SELECT kind, policy, count(*) FILTER (WHERE alert) AS alerts, avg(alert::INT) FILTER (WHERE isFraud = 1) AS recall,
           avg(alert::INT) FILTER (WHERE isFraud = 0) AS fpr
    FROM a GROUP BY ALL
)
SELECT *, coalesce(recall > 0.85 AND fpr < 0.03, false) AS meets_target FROM m
"""


def shadow_mode_daily(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Per day and model: events, missing scores, would-be alerts, frauds caught and amount missed.

    The few model names are attached to every event, so that events which a model
    never scored count as well.
    """
    log = logged_scores(spark, data_dir)
    models = log.agg(F.collect_set("model").alias("_names"))
    per_event = log.where(usable_score()).groupBy("event_id").agg(
        F.collect_set("model").alias("_scored"), F.collect_set(F.when(F.col("score") >= t, F.col("model"))).alias("_alerted")
    )
    none = F.array().cast("array<string>")
    events = card_events(spark, data_dir).select("event_id", F.to_date("timestamp").alias("day"), "isFraud", "valor")
    rows = events.join(per_event, "event_id", "left").crossJoin(F.broadcast(models)).select("*", F.explode("_names").alias("model"))
    rows = rows.withColumns({
        "_scored": F.array_contains(F.coalesce("_scored", none), F.col("model")),
        "_alert": F.array_contains(F.coalesce("_alerted", none), F.col("model")),
    })
    fraud = F.col("isFraud") == 1
    return rows.groupBy("day", "model").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("_scored")).alias("unscored"),
        F.count_if("_alert").alias("alerts"),
        F.count_if(fraud).alias("frauds"),
        F.avg(F.when(fraud, F.col("_alert").cast("int"))).alias("recall"),
        F.avg(F.when(F.col("isFraud") == 0, F.col("_alert").cast("int"))).alias("fpr"),
        F.coalesce(F.sum(F.when(fraud & ~F.col("_alert"), F.col("valor"))), F.lit(0.0)).alias("amount_missed"),
    )


SHADOW_MODE_DAILY_SQL = CARD_CTE + """
, s AS (SELECT DISTINCT * FROM score_log), m AS (SELECT DISTINCT model FROM s),
x AS (
    SELECT timestamp::DATE AS day, m.model, isFraud, valor, score IS NOT NULL AND NOT isnan(score) AS scored,
           coalesce(score >= 0.5 AND NOT isnan(score), false) AS alert
    FROM ev CROSS JOIN m LEFT JOIN s ON s.event_id = ev.event_id AND s.model = m.model
)
SELECT day, model, count(*) AS events, count(*) FILTER (WHERE NOT scored) AS unscored, count(*) FILTER (WHERE alert) AS alerts,
       count(*) FILTER (WHERE isFraud = 1) AS frauds, avg(alert::INT) FILTER (WHERE isFraud = 1) AS recall,
       avg(alert::INT) FILTER (WHERE isFraud = 0) AS fpr, coalesce(sum(valor) FILTER (WHERE isFraud = 1 AND NOT alert), 0) AS amount_missed
FROM x GROUP BY day, model
"""
