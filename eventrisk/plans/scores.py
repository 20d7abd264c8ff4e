"""Evaluation jobs over logged model scores on card events.

Every job starts from ``scored_events``: distinct score-log rows joined to the
kept card events on event_id, label = isFraud, and (unless stated) rows with a
usable score.  Metrics are per (model, split) unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions import ratio_or_null, ratio_or_zero
from eventrisk.operators import metrics as M
from eventrisk.operators.clean import dedupe_rows, nonfinite_counts, repair_nonfinite
from eventrisk.operators.history import attack_episodes, preventive_label
from eventrisk.operators.quantiles import exact_quantiles
from eventrisk.operators.spec import CARD_SPEC
from eventrisk.operators.split import audit_overlap
from eventrisk.plans.common import CARD_CTE, SCORED_CTE, card_events, scored_events
from eventrisk.session import run_dir
from eventrisk.sources.sinks import write_report, write_table
from eventrisk.sources.tables import read_table

BY = ["model", "split"]


def score_confusion(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Confusion counts and rates at threshold ``t``."""
    c = M.confusion(scored_events(spark, data_dir), BY, t=t)
    return c.select(*BY, "tp", "fp", "fn", "tn", "precision", "recall", "f1", "fpr", "accuracy")


SCORE_CONFUSION_SQL = SCORED_CTE + """
, c AS (
    SELECT model, split,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
           count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn
    FROM scored GROUP BY model, split
)
SELECT model, split, tp, fp, fn, tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
                / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0), 0) AS f1,
       coalesce(fp / nullif(fp + tn, 0), 0) AS fpr,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy
FROM c
"""


def class_report(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means."""
    return M.class_report(scored_events(spark, data_dir), BY, t=t)


CLASS_REPORT_SQL = SCORED_CTE + """
, c AS (
    SELECT model, split,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label <> 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1)::DOUBLE AS fn,
           count(*) FILTER (WHERE score < 0.5 AND label <> 1)::DOUBLE AS tn
    FROM scored GROUP BY model, split
), r AS (
    SELECT model, split,
           coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0, tn + fp AS s0,
           coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1, tp + fn AS s1
    FROM c
), f AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM r
)
SELECT model, split, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model, split, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT model, split, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT model, split, 'weighted',
       coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0), (s0 + s1)::BIGINT FROM f
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and alert volume at 0.1, 0.2, 0.3, 0.5, 0.7 and 0.9."""
    return M.threshold_sweep(scored_events(spark, data_dir), BY)


THRESHOLD_SWEEP_SQL = SCORED_CTE + """
, t AS (SELECT unnest([0.1, 0.2, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS threshold),
c AS (
    SELECT model, split, threshold,
           count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
           count(*) FILTER (WHERE score >= threshold AND label <> 1) AS fp,
           count(*) FILTER (WHERE score < threshold AND label = 1) AS fn,
           count(*) FILTER (WHERE score < threshold AND label <> 1) AS tn
    FROM scored, t GROUP BY model, split, threshold
)
SELECT model, split, threshold, tp, fp, fn, tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
                / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0), 0) AS f1,
       tp + fp AS alerts
FROM c
"""

_POINTS_SQL = """
, pts AS (
    SELECT model, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM scored GROUP BY model, split, score
), cum AS (
    SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
           sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N
    FROM pts WINDOW w AS (PARTITION BY model, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False- and true-positive rate at each distinct score."""
    return M.roc_curve(scored_events(spark, data_dir), BY)


ROC_CURVE_SQL = SCORED_CTE + _POINTS_SQL + """
SELECT model, split, score, coalesce(cum_neg / nullif(N, 0), 0) AS fpr, coalesce(cum_pos / nullif(P, 0), 0) AS tpr FROM cum
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at each distinct score, with the base rate."""
    return M.pr_curve(scored_events(spark, data_dir), BY)


PR_CURVE_SQL = SCORED_CTE + _POINTS_SQL + """
SELECT model, split, score, coalesce(cum_pos / nullif(cum_pos + cum_neg, 0), 0) AS precision,
       coalesce(cum_pos / nullif(P, 0), 0) AS recall, coalesce(P / nullif(P + N, 0), 0) AS base_rate
FROM cum
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area, ties counting one half."""
    return M.curve_areas(scored_events(spark, data_dir), BY).select(*BY, "roc_auc")


ROC_AUC_SQL = SCORED_CTE + """
, pos AS (SELECT model, split, score FROM scored WHERE label = 1),
neg AS (SELECT model, split, score FROM scored WHERE label <> 1),
groups AS (SELECT DISTINCT model, split FROM scored),
pairs AS (
    SELECT p.model, p.split,
           sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins,
           count(*) AS total
    FROM pos p JOIN neg n ON p.model = n.model AND p.split = n.split
    GROUP BY p.model, p.split
)
SELECT g.model, g.split, pairs.wins / pairs.total AS roc_auc
FROM groups g LEFT JOIN pairs USING (model, split)
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision."""
    return M.curve_areas(scored_events(spark, data_dir), BY).select(*BY, "average_precision")


AVERAGE_PRECISION_SQL = SCORED_CTE + _POINTS_SQL + """
SELECT model, split, coalesce(sum(pos * cum_pos / (cum_pos + cum_neg)) / nullif(max(P), 0), 0) AS average_precision
FROM cum GROUP BY model, split
"""


def midpoint_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halfway between the lowest positive score and the highest negative score."""
    return M.midpoint_threshold(scored_events(spark, data_dir), BY)


MIDPOINT_THRESHOLD_SQL = SCORED_CTE + """
SELECT model, split, min(score) FILTER (WHERE label = 1) AS min_positive,
       max(score) FILTER (WHERE label <> 1) AS max_negative,
       (min(score) FILTER (WHERE label = 1) + max(score) FILTER (WHERE label <> 1)) / 2 AS threshold
FROM scored GROUP BY model, split
"""


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score summary per class, and whether class means differ by at least 0.01."""
    out = M.score_separation(scored_events(spark, data_dir), BY)
    return out.select(*BY, F.col("label").cast("int"), "rows", "mean", "median", "min", "max", "separates")


SCORE_SEPARATION_SQL = SCORED_CTE + """
, per AS (
    SELECT model, split, label, count(*) AS rows, avg(score) AS mean, quantile_cont(score, 0.5) AS median,
           min(score) AS min, max(score) AS max
    FROM scored GROUP BY model, split, label
)
SELECT *, abs(max(CASE WHEN label = 1 THEN mean END) OVER g - max(CASE WHEN label = 0 THEN mean END) OVER g) >= 0.01
          AS separates
FROM per WINDOW g AS (PARTITION BY model, split)
"""


def _metric_table(scored: DataFrame, by: list[str], t: float = 0.5) -> DataFrame:
    """precision, recall, f1, fpr, roc_auc and average_precision per group, one row per group."""
    conf = M.confusion(scored, by, t=t)
    areas = M.curve_areas(scored, by)
    return conf.join(areas, by, "left")


def compare_models(spark: SparkSession, data_dir: str, baseline: str = "gbt_v1", split: str = "test") -> DataFrame:
    """Test metrics per model with absolute and relative gain over ``baseline``."""
    s = scored_events(spark, data_dir).where(F.col("split") == split)
    m = _metric_table(s, ["model"])
    names = ["precision", "recall", "f1", "roc_auc", "average_precision"]
    long = m.select("model", F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])))
    base = long.where(F.col("model") == baseline).select("metric", F.col("value").alias("_base"))
    out = long.join(base, "metric", "left")
    gain = F.col("value") - F.col("_base")
    return out.select(
        "model", "metric", "value", gain.alias("gain"),
        F.when(F.col("_base") != 0, gain / F.col("_base")).alias("relative_gain"),
    )


COMPARE_MODELS_SQL = SCORED_CTE + """
, s AS (SELECT * FROM scored WHERE split = 'test'),
c AS (
    SELECT model,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label <> 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1)::DOUBLE AS fn
    FROM s GROUP BY model
), pr AS (
    SELECT model, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c
), pts AS (
    SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM s GROUP BY model, score
), cum AS (
    SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
           sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
    FROM pts WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), areas AS (
    SELECT model,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - cum_neg + 0.5 * neg)) / (max(P) * max(N)) END AS roc_auc,
           coalesce(sum(pos * cum_pos / (cum_pos + cum_neg)) / nullif(max(P), 0), 0) AS average_precision
    FROM cum GROUP BY model
), m AS (
    SELECT pr.model, precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           roc_auc, average_precision
    FROM pr JOIN areas USING (model)
), long AS (
    UNPIVOT m ON precision, recall, f1, roc_auc, average_precision INTO NAME metric VALUE value
), base AS (SELECT metric, value AS b FROM long WHERE model = 'gbt_v1')
SELECT long.model, long.metric, long.value, long.value - base.b AS gain,
       CASE WHEN base.b <> 0 THEN (long.value - base.b) / base.b END AS relative_gain
FROM long LEFT JOIN base USING (metric)
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy of logged logits; the weighted form weighs positives by the train negative/positive ratio."""
    s = scored_events(spark, data_dir, usable_scores=False).where(F.col("logit").isNotNull() & ~F.isnan("logit"))
    w = (
        s.where(F.col("split") == "train")
        .groupBy("model")
        .agg((F.count_if(F.col("label") != 1) / F.greatest(F.count_if(F.col("label") == 1), F.lit(1))).alias("_w"))
    )
    x = s.join(w, "model", "left")
    weight = F.when(F.col("label") == 1, F.coalesce(F.col("_w"), F.lit(0.0))).otherwise(F.lit(1.0))
    return M.log_loss(x, BY, "logit", "label", weight)


LOG_LOSS_SQL = SCORED_CTE + """
, s AS (SELECT * FROM scored_all WHERE logit IS NOT NULL AND NOT isnan(logit)),
w AS (
    SELECT model, count(*) FILTER (WHERE label <> 1) / greatest(count(*) FILTER (WHERE label = 1), 1) AS w
    FROM s WHERE split = 'train' GROUP BY model
), t AS (
    SELECT s.model, s.split, CASE WHEN label = 1 THEN coalesce(w.w, 0) ELSE 1.0 END AS weight,
           greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit))) AS term
    FROM s LEFT JOIN w USING (model)
)
SELECT model, split, count(*) AS rows, avg(term) AS loss, sum(weight * term) / count(*) AS weighted_loss
FROM t GROUP BY model, split
"""


def focal_loss(spark: SparkSession, data_dir: str, alpha: float = 0.25, gamma: float = 2.0) -> DataFrame:
    """Focal loss of logged logits (alpha 0.25, gamma 2)."""
    s = scored_events(spark, data_dir, usable_scores=False).where(F.col("logit").isNotNull() & ~F.isnan("logit"))
    return M.focal_loss(s, BY, "logit", "label", alpha, gamma)


FOCAL_LOSS_SQL = SCORED_CTE + """
, s AS (SELECT *, 1 / (1 + exp(-logit)) AS p FROM scored_all WHERE logit IS NOT NULL AND NOT isnan(logit))
SELECT model, split, count(*) AS rows,
       avg(CASE WHEN label = 1 THEN 0.25 ELSE 0.75 END * pow(1 - CASE WHEN label = 1 THEN p ELSE 1 - p END, 2)
           * (greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit))))) AS focal
FROM s GROUP BY model, split
"""


def operating_point(spark: SparkSession, data_dir: str, max_fpr: float = 0.05, min_precision: float = 0.95) -> DataFrame:
    """Each model's threshold chosen on validation (best recall within a limit), reported on test."""
    s = scored_events(spark, data_dir)
    pts = M.score_points(s.where(F.col("split") == "val"), ["model"])
    rates = pts.select(
        "model", "score",
        ratio_or_zero("cum_pos", "P").alias("recall"),
        ratio_or_zero("cum_neg", "N").alias("fpr"),
        ratio_or_zero("cum_pos", F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
    )
    rules = {"max_fpr": F.col("fpr") <= max_fpr, "min_precision": F.col("precision") >= min_precision}
    picks = None
    for name, cond in rules.items():
        best = rates.where(cond).groupBy("model").agg(F.max(F.struct("recall", "score")).alias("_b"))
        one = best.select("model", F.lit(name).alias("rule"), F.col("_b.score").alias("threshold"), F.col("_b.recall").alias("val_recall"))
        picks = one if picks is None else picks.unionByName(one)
    models = s.select("model").distinct()
    rule_names = F.array(*[F.lit(r) for r in rules])
    grid = models.select("model", F.explode(rule_names).alias("rule"))
    chosen = grid.join(picks, ["model", "rule"], "left")
    test = s.where(F.col("split") == "test").select("model", "score", "label")
    joined = test.join(chosen.where(F.col("threshold").isNotNull()), "model")
    counts = joined.groupBy("model", "rule").agg(
        F.count_if((F.col("score") >= F.col("threshold")) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("score") >= F.col("threshold")) & (F.col("label") != 1)).alias("fp"),
        F.count_if((F.col("score") < F.col("threshold")) & (F.col("label") == 1)).alias("fn"),
        F.count_if((F.col("score") < F.col("threshold")) & (F.col("label") != 1)).alias("tn"),
    )
    out = chosen.join(counts, ["model", "rule"], "left")
    has = F.col("threshold").isNotNull()
    r = M.rate_columns()
    return out.select(
        "model", "rule", "threshold", "val_recall",
        F.when(has, F.coalesce(r["precision"], F.lit(0.0))).alias("test_precision"),
        F.when(has, F.coalesce(r["recall"], F.lit(0.0))).alias("test_recall"),
        F.when(has, F.coalesce(r["fpr"], F.lit(0.0))).alias("test_fpr"),
    )


OPERATING_POINT_SQL = SCORED_CTE + """
, v AS (SELECT * FROM scored WHERE split = 'val'),
pts AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM v GROUP BY model, score),
cum AS (
    SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
           sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
    FROM pts WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), rates AS (
    SELECT model, score, coalesce(cp / nullif(P, 0), 0) AS recall, coalesce(cn / nullif(N, 0), 0) AS fpr,
           coalesce(cp / nullif(cp + cn, 0), 0) AS precision FROM cum
), cand AS (
    SELECT model, 'max_fpr' AS rule, score, recall FROM rates WHERE fpr <= 0.05
    UNION ALL SELECT model, 'min_precision', score, recall FROM rates WHERE precision >= 0.95
), best AS (
    SELECT model, rule, arg_max(score, (recall, score)) AS threshold, max(recall) AS val_recall FROM cand GROUP BY model, rule
), grid AS (
    SELECT model, rule FROM (SELECT DISTINCT model FROM scored), (VALUES ('max_fpr'), ('min_precision')) r(rule)
), chosen AS (SELECT * FROM grid LEFT JOIN best USING (model, rule)),
t AS (
    SELECT c.model, c.rule,
           count(*) FILTER (WHERE s.score >= c.threshold AND s.label = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE s.score >= c.threshold AND s.label <> 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE s.score < c.threshold AND s.label = 1)::DOUBLE AS fn,
           count(*) FILTER (WHERE s.score < c.threshold AND s.label <> 1)::DOUBLE AS tn
    FROM chosen c JOIN scored s ON s.model = c.model AND s.split = 'test'
    WHERE c.threshold IS NOT NULL GROUP BY c.model, c.rule
)
SELECT chosen.model, chosen.rule, threshold, val_recall,
       CASE WHEN threshold IS NOT NULL THEN coalesce(tp / nullif(tp + fp, 0), 0) END AS test_precision,
       CASE WHEN threshold IS NOT NULL THEN coalesce(tp / nullif(tp + fn, 0), 0) END AS test_recall,
       CASE WHEN threshold IS NOT NULL THEN coalesce(fp / nullif(fp + tn, 0), 0) END AS test_fpr
FROM chosen LEFT JOIN t USING (model, rule)
"""


def segment_capture(spark: SparkSession, data_dir: str, t: float = 0.5, split: str = "test") -> DataFrame:
    """Fraud recall and amount caught or lost per merchant and overall (merchant null), per model."""
    s = scored_events(spark, data_dir).where(F.col("split") == split)
    fraud = F.col("label") == 1
    caught = fraud & (F.col("score") >= t)
    aggs = [
        F.count_if(fraud).cast("bigint").alias("frauds"),
        F.count_if(caught).cast("bigint").alias("caught"),
        F.coalesce(F.sum(F.when(caught, F.col("valor"))), F.lit(0.0)).alias("amount_caught"),
        F.coalesce(F.sum(F.when(fraud & ~caught, F.col("valor"))), F.lit(0.0)).alias("amount_lost"),
    ]
    out = s.rollup("model", "merchant").agg(F.grouping_id().alias("_g"), *aggs).where(F.col("_g") < 3)
    return out.select("model", "merchant", "frauds", "caught", ratio_or_zero("caught", "frauds").alias("recall"),
                      "amount_caught", "amount_lost")


SEGMENT_CAPTURE_SQL = SCORED_CTE + """
, s AS (SELECT * FROM scored WHERE split = 'test')
SELECT model, merchant, count(*) FILTER (WHERE label = 1) AS frauds,
       count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS caught,
       coalesce(count(*) FILTER (WHERE label = 1 AND score >= 0.5) / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS recall,
       coalesce(sum(valor) FILTER (WHERE label = 1 AND score >= 0.5), 0) AS amount_caught,
       coalesce(sum(valor) FILTER (WHERE label = 1 AND score < 0.5), 0) AS amount_lost
FROM s GROUP BY GROUPING SETS ((model, merchant), (model))
"""


def generalization_gap(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Test minus validation of precision, recall, F1, false-positive rate and average precision."""
    s = scored_events(spark, data_dir).where(F.col("split").isin("val", "test"))
    m = _metric_table(s, BY, t)
    names = ["precision", "recall", "f1", "fpr", "average_precision"]
    long = m.select("model", "split", F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])))
    wide = long.groupBy("model", "metric").agg(
        F.max(F.when(F.col("split") == "val", F.col("value"))).alias("val"),
        F.max(F.when(F.col("split") == "test", F.col("value"))).alias("test"),
    )
    return wide.withColumn("gap", F.col("test") - F.col("val"))


GENERALIZATION_GAP_SQL = SCORED_CTE + """
, s AS (SELECT * FROM scored WHERE split IN ('val', 'test')),
c AS (
    SELECT model, split,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label <> 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1)::DOUBLE AS fn,
           count(*) FILTER (WHERE score < 0.5 AND label <> 1)::DOUBLE AS tn
    FROM s GROUP BY model, split
), pr AS (
    SELECT model, split, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(fp / nullif(fp + tn, 0), 0) AS fpr FROM c
), pts AS (
    SELECT model, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM s GROUP BY model, split, score
), cum AS (
    SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, sum(pos) OVER (PARTITION BY model, split) AS P
    FROM pts WINDOW w AS (PARTITION BY model, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ap AS (
    SELECT model, split, coalesce(sum(pos * cum_pos / (cum_pos + cum_neg)) / nullif(max(P), 0), 0) AS average_precision
    FROM cum GROUP BY model, split
), m AS (
    SELECT pr.model, pr.split, precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           fpr, average_precision
    FROM pr JOIN ap USING (model, split)
), long AS (UNPIVOT m ON precision, recall, f1, fpr, average_precision INTO NAME metric VALUE value)
SELECT model, metric, max(value) FILTER (WHERE split = 'val') AS val, max(value) FILTER (WHERE split = 'test') AS test,
       max(value) FILTER (WHERE split = 'test') - max(value) FILTER (WHERE split = 'val') AS gap
FROM long GROUP BY model, metric
"""


def decision_tiers(spark: SparkSession, data_dir: str, low: float = 0.62, high: float = 0.95) -> DataFrame:
    """Allow below ``low``, block above ``high``, step-up between; unusable scores are 'unscored'."""
    s = scored_events(spark, data_dir, usable_scores=False)
    sc = F.col("score")
    tier = (
        F.when(sc.isNull() | F.isnan(sc), F.lit("unscored"))
        .when(sc < low, F.lit("allow"))
        .when(sc > high, F.lit("block"))
        .otherwise(F.lit("step_up"))
    )
    return s.groupBy("model", "split", tier.alias("tier")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("frauds"),
        F.sum("valor").alias("amount"),
    )


DECISION_TIERS_SQL = SCORED_CTE + """
SELECT model, split,
       CASE WHEN score IS NULL OR isnan(score) THEN 'unscored' WHEN score < 0.62 THEN 'allow'
            WHEN score > 0.95 THEN 'block' ELSE 'step_up' END AS tier,
       count(*) AS rows, count(*) FILTER (WHERE label = 1) AS frauds, sum(valor) AS amount
FROM scored_all GROUP BY ALL
"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, customers, positives and positive rate per model and split; unusable scores kept."""
    s = scored_events(spark, data_dir, usable_scores=False)
    out = s.groupBy(*BY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("clienteID").cast("bigint").alias("customers"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("positives"),
    )
    return out.withColumn("rate", ratio_or_zero("positives", "rows"))


SPLIT_SUMMARY_SQL = SCORED_CTE + """
SELECT model, split, count(*) AS rows, count(DISTINCT clienteID) AS customers,
       count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM scored_all GROUP BY model, split
"""


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers shared between each pair of a model's splits, and customers in two or more splits."""
    s = scored_events(spark, data_dir, usable_scores=False).select("model", "split", "clienteID")
    return audit_overlap(s, "clienteID", "split", by=["model"])


SPLIT_AUDIT_SQL = SCORED_CTE + """
, cs AS (SELECT DISTINCT model, split, clienteID FROM scored_all),
names AS (SELECT DISTINCT model, split FROM cs),
pairs AS (SELECT a.model, a.split AS split_a, b.split AS split_b FROM names a JOIN names b ON a.model = b.model AND a.split < b.split),
shared AS (
    SELECT x.model, x.split AS split_a, y.split AS split_b, count(*) AS shared
    FROM cs x JOIN cs y ON x.model = y.model AND x.clienteID = y.clienteID AND x.split < y.split
    GROUP BY ALL
), multi AS (
    SELECT model, count(*) FILTER (WHERE n >= 2) AS shared
    FROM (SELECT model, clienteID, count(*) AS n FROM cs GROUP BY ALL) GROUP BY model
)
SELECT p.model, p.split_a, p.split_b, coalesce(s.shared, 0) AS shared FROM pairs p LEFT JOIN shared s USING (model, split_a, split_b)
UNION ALL SELECT model, NULL, NULL, shared FROM multi
"""


def model_disagreements(spark: SparkSession, data_dir: str, a: str = "gbt_v1", b: str = "seq_v2", t: float = 0.5) -> DataFrame:
    """Events where models ``a`` and ``b`` decide differently at ``t``, and which one was right.

    One aggregation by event_id lays both models' scores side by side, so no self-join is needed.
    """
    s = scored_events(spark, data_dir).where(F.col("model").isin(a, b))
    per = s.groupBy("event_id").agg(
        F.max(F.when(F.col("model") == a, F.col("score"))).alias("score_a"),
        F.max(F.when(F.col("model") == b, F.col("score"))).alias("score_b"),
        F.max(F.when(F.col("model") == a, F.col("split"))).alias("split"),
        F.max("label").alias("label"),
    )
    both = per.where(F.col("score_a").isNotNull() & F.col("score_b").isNotNull())
    da, db = F.col("score_a") >= t, F.col("score_b") >= t
    diff = both.where(da != db)
    right = F.when(da.cast("int") == F.col("label"), F.lit("a")).otherwise(F.lit("b"))
    return diff.select("event_id", "split", F.col("label").cast("int"), "score_a", "score_b", right.alias("right"))


MODEL_DISAGREEMENTS_SQL = SCORED_CTE + """
, per AS (
    SELECT event_id, max(score) FILTER (WHERE model = 'gbt_v1') AS score_a, max(score) FILTER (WHERE model = 'seq_v2') AS score_b,
           max(split) FILTER (WHERE model = 'gbt_v1') AS split, max(label) AS label
    FROM scored GROUP BY event_id
)
SELECT event_id, split, label, score_a, score_b,
       CASE WHEN (score_a >= 0.5)::INT = label THEN 'a' ELSE 'b' END AS "right"
FROM per WHERE score_a IS NOT NULL AND score_b IS NOT NULL AND (score_a >= 0.5) <> (score_b >= 0.5)
"""


def nonfinite_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts NaN, infinite and null logits and NaN scores per model, writes the repaired logits.

    A score row without a labelled card event stops the job: the check is an
    expression in the plan, so it fails the write on the executors.
    """
    scores = dedupe_rows(read_table(spark, data_dir, "score_log"))
    labels = dedupe_rows(read_table(spark, data_dir, "card_events").select("event_id", "isFraud"), ["event_id"])
    x = scores.join(labels, "event_id", "left")
    checked = x.withColumn(
        "isFraud",
        F.when(F.col("isFraud").isNull(), F.raise_error(F.concat(F.lit("missing label for event_id "), F.col("event_id").cast("string")))).otherwise(F.col("isFraud")),
    )
    repaired = checked.select("event_id", "model", "split", repair_nonfinite("logit").alias("logit"), "score", "isFraud")
    write_table(repaired, out_dir or run_dir(spark, "nonfinite_audit"))
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *nonfinite_counts(scores, [], "logit"),
        F.count_if(F.isnan("score")).cast("bigint").alias("nan_score"),
    ).select("model", "rows", "nan_logit", "inf_logit", "null_logit", "nan_score")


NONFINITE_AUDIT_SQL = """
SELECT model, count(*) AS rows, count(*) FILTER (WHERE isnan(logit)) AS nan_logit,
       count(*) FILTER (WHERE isinf(logit)) AS inf_logit, count(*) FILTER (WHERE logit IS NULL) AS null_logit,
       count(*) FILTER (WHERE isnan(score)) AS nan_score
FROM (SELECT DISTINCT * FROM score_log) GROUP BY model
"""


def blind_spot(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """How models score card-testing precursors against the strikes they precede."""
    ev = card_events(spark, data_dir)
    ep = attack_episodes(ev, CARD_SPEC, ["event_id"])
    roles = ep.select(
        "event_id", F.when(F.col("position") == 2, F.lit("strike")).otherwise(F.lit("precursor")).alias("role")
    ).distinct()
    s = scored_events(spark, data_dir).select("event_id", "model", "split", "score")
    x = s.join(roles, "event_id")
    groups = ["model", "split", "role"]
    figures = x.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("score").alias("mean"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
        F.avg((F.col("score") < t).cast("double")).alias("missed"),
    )
    out = figures.join(exact_quantiles(x, groups, "score", [0.5]), groups)
    return out.select(*groups, "rows", "mean", F.col("quantiles")[0].alias("median"), "min", "max", "missed")


_EPISODE_SQL = """
, seq AS (
    SELECT *, lag(valor, 1) OVER w AS v1, lag(valor, 2) OVER w AS v2,
           lag(event_id, 1) OVER w AS e1, lag(event_id, 2) OVER w AS e2
    FROM ev WINDOW w AS (PARTITION BY clienteID ORDER BY timestamp, event_id)
), strikes AS (SELECT * FROM seq WHERE isFraud = 1 AND v1 < 10 AND v2 < 10),
roles AS (
    SELECT DISTINCT event_id, 'strike' AS role FROM strikes
    UNION SELECT e1, 'precursor' FROM strikes UNION SELECT e2, 'precursor' FROM strikes
)
"""

BLIND_SPOT_SQL = SCORED_CTE + _EPISODE_SQL + """
SELECT model, split, role, count(*) AS rows, avg(score) AS mean, quantile_cont(score, 0.5) AS median,
       min(score) AS min, max(score) AS max, avg((score < 0.5)::DOUBLE) AS missed
FROM scored JOIN roles USING (event_id) GROUP BY model, split, role
"""


def card_early_alert_eval(spark: SparkSession, data_dir: str, t: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Share of precursors alerted, share of customers with an alerted precursor, and strike recall."""
    ev = preventive_label(card_events(spark, data_dir), CARD_SPEC, 2).select("event_id", "preventive")
    s = scored_events(spark, data_dir).join(ev, "event_id")
    alert = F.col("score") >= t
    prec = (F.col("preventive") == 1) & (F.col("label") == 0)
    per_customer = s.groupBy("model", "split", "clienteID").agg(
        F.count_if(prec).alias("_p"), F.count_if(prec & alert).alias("_pa"),
        F.count_if(F.col("label") == 1).alias("_s"), F.count_if((F.col("label") == 1) & alert).alias("_sa"),
    )
    out = per_customer.groupBy("model", "split").agg(
        F.sum("_p").cast("bigint").alias("precursors"),
        F.sum("_pa").alias("_pa"),
        F.count_if(F.col("_p") > 0).cast("bigint").alias("customers_with_precursors"),
        F.count_if(F.col("_pa") > 0).alias("_ca"),
        F.sum("_s").alias("_s"),
        F.sum("_sa").alias("_sa"),
    )
    result = out.select(
        "model", "split", "precursors",
        ratio_or_null("_pa", "precursors").alias("preventive_recall"),
        "customers_with_precursors",
        ratio_or_null("_ca", "customers_with_precursors").alias("early_alert_rate"),
        ratio_or_null("_sa", "_s").alias("strike_recall"),
    )
    write_report(result, out_dir or run_dir(spark, "card_early_alert_eval"))
    return result


CARD_EARLY_ALERT_EVAL_SQL = SCORED_CTE + """
, prev AS (
    SELECT event_id, coalesce(max(isFraud) OVER (PARTITION BY clienteID ORDER BY timestamp, event_id
                                                ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING), 0) AS preventive
    FROM ev
), s AS (SELECT scored.*, preventive, preventive = 1 AND label = 0 AS prec, score >= 0.5 AS alert FROM scored JOIN prev USING (event_id)),
pc AS (
    SELECT model, split, clienteID, count(*) FILTER (WHERE prec) AS p, count(*) FILTER (WHERE prec AND alert) AS pa,
           count(*) FILTER (WHERE label = 1) AS st, count(*) FILTER (WHERE label = 1 AND alert) AS sa
    FROM s GROUP BY ALL
)
SELECT model, split, sum(p)::BIGINT AS precursors, sum(pa) / nullif(sum(p), 0) AS preventive_recall,
       count(*) FILTER (WHERE p > 0) AS customers_with_precursors,
       count(*) FILTER (WHERE pa > 0) / nullif(count(*) FILTER (WHERE p > 0), 0) AS early_alert_rate,
       sum(sa) / nullif(sum(st), 0) AS strike_recall
FROM pc GROUP BY model, split
"""
