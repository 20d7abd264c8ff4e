"""Exact evaluation metrics for rare-event scores.

Every operator takes ``by`` columns (model, split, segment, ...) and returns a
small DataFrame.  Confusion counts at any number of thresholds come from one
aggregation pass; curve metrics (ROC, PR, ROC area, average precision) first
collapse rows to one point per distinct score, then take running totals in
score-range buckets (see ``running_totals``), so no window ever holds a whole
(model, split) group in one task.

Conventions: an alert is ``score >= t``; NaN scores are treated as missing;
ratios with an empty denominator are 0 unless stated; average precision is the
step-wise sum, not a trapezoid; ROC area counts ties as one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrisk.functions import f1_score, logistic_loss_term, ratio_or_null, ratio_or_zero, sigmoid
from eventrisk.operators.quantiles import exact_quantiles

SWEEP_THRESHOLDS = [0.1, 0.2, 0.3, 0.5, 0.7, 0.9]
_BUCKETS = 4096


def _is_pos(label: str) -> Column:
    return F.col(label) == 1


def confusion_aggs(score: str = "score", label: str = "label", t: float = 0.5, suffix: str = "") -> list[Column]:
    alert = F.col(score) >= F.lit(t)
    pos = _is_pos(label)
    return [
        F.count_if(alert & pos).cast("bigint").alias(f"tp{suffix}"),
        F.count_if(alert & ~pos).cast("bigint").alias(f"fp{suffix}"),
        F.count_if(~alert & pos).cast("bigint").alias(f"fn{suffix}"),
        F.count_if(~alert & ~pos).cast("bigint").alias(f"tn{suffix}"),
    ]


def rate_columns(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> dict[str, Column]:
    """Precision, recall, F1, false-positive rate and accuracy, 0 on empty denominators."""
    TP, FP, FN, TN = (F.col(c) for c in (tp, fp, fn, tn))
    precision = ratio_or_zero(TP, TP + FP)
    recall = ratio_or_zero(TP, TP + FN)
    return {
        "precision": precision,
        "recall": recall,
        "f1": f1_score(precision, recall),
        "fpr": ratio_or_zero(FP, FP + TN),
        "accuracy": ratio_or_zero(TP + TN, TP + FP + FN + TN),
    }


def confusion(df: DataFrame, by: list[str], score: str = "score", label: str = "label", t: float = 0.5) -> DataFrame:
    """TP, FP, FN, TN and their rates per group."""
    counts = df.groupBy(*by).agg(*confusion_aggs(score, label, t))
    return counts.withColumns(rate_columns())


def threshold_sweep(
    df: DataFrame, by: list[str], thresholds: list[float] = SWEEP_THRESHOLDS, score: str = "score", label: str = "label"
) -> DataFrame:
    """Confusion counts, rates and alert volume at each threshold.

    All thresholds are counted in one aggregation (four conditional counts per
    threshold), then unpivoted: the rows are never multiplied by the thresholds.
    """
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += confusion_aggs(score, label, t, suffix=f"_{i}")
    wide = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            *[F.col(f"{m}_{i}").alias(m) for m in ("tp", "fp", "fn", "tn")],
        )
        for i, t in enumerate(thresholds)
    ]
    long = wide.select(*by, F.inline(F.array(*structs)))
    rates = rate_columns()
    return long.select(
        *by, "threshold", "tp", "fp", "fn", "tn",
        rates["precision"].alias("precision"), rates["recall"].alias("recall"), rates["f1"].alias("f1"),
        (F.col("tp") + F.col("fp")).cast("bigint").alias("alerts"),
    )


def class_report(df: DataFrame, by: list[str], score: str = "score", label: str = "label", t: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted means."""
    c = df.groupBy(*by).agg(*confusion_aggs(score, label, t))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    c = c.select(
        *by,
        p0.alias("p0"), r0.alias("r0"), f1_score(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_score(p1, r1).alias("f1_"), s1.alias("s1"),
    )
    n = F.col("s0") + F.col("s1")

    def wmean(a: str, b: str) -> Column:
        return ratio_or_zero(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    rows = F.array(
        F.struct(F.lit("0").alias("row_name"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("row_name"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1_").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro").alias("row_name"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1_")) / 2).alias("f1"),
                 n.alias("support")),
        F.struct(F.lit("weighted").alias("row_name"), wmean("p0", "p1").alias("precision"),
                 wmean("r0", "r1").alias("recall"), wmean("f0", "f1_").alias("f1"), n.alias("support")),
    )
    out = c.select(*by, F.inline(rows))
    return out.withColumn("support", F.col("support").cast("bigint"))


# --- curves -------------------------------------------------------------------------------------------


def running_totals(
    df: DataFrame, by: list[str], order: str, values: list[str], bucket: Column, descending: bool = True
) -> DataFrame:
    """Inclusive running sums of ``values`` along ``order`` within each ``by`` group.

    ``bucket`` must be monotone in the traversal order (ascending bucket = the
    order of traversal).  Rows are totalled per bucket, the bucket offsets
    summed over a table of at most groups x buckets rows, and the running sum
    finished inside each bucket, so the work is spread over buckets instead of
    one task per group.
    """
    x = df.withColumn("_bk", bucket)
    tot = x.groupBy(*by, "_bk").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(
        *by, "_bk", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    x = x.join(offs, [*by, "_bk"])
    o = F.col(order).desc() if descending else F.col(order).asc()
    inner = Window.partitionBy(*by, "_bk").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    return x.select(
        *[c for c in x.columns if not c.startswith("_o_") and c != "_bk"],
        *[(F.col(f"_o_{v}") + F.sum(v).over(inner)).alias(f"cum_{v}") for v in values],
    )


def probability_bucket(score: str, descending: bool = True) -> Column:
    """Bucket of a probability in [0, 1]; values outside are clamped to the end buckets."""
    b = F.floor(F.col(score) * _BUCKETS)
    b = F.least(F.greatest(b, F.lit(0)), F.lit(_BUCKETS))
    return (F.lit(_BUCKETS) - b) if descending else b


def score_points(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: positives and negatives at it, running counts at or above it, and class totals."""
    pts = df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(_is_pos(label)).cast("bigint").alias("pos"),
        F.count_if(~_is_pos(label)).cast("bigint").alias("neg"),
    )
    cum = running_totals(pts, by, "score", ["pos", "neg"], probability_bucket("score"), descending=True)
    totals = pts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, by) if by else cum.join(totals)


def roc_curve(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    p = score_points(df, by, score, label)
    return p.select(
        *by, "score",
        ratio_or_zero("cum_neg", "N").alias("fpr"),
        ratio_or_zero("cum_pos", "P").alias("tpr"),
    )


def pr_curve(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    p = score_points(df, by, score, label)
    return p.select(
        *by, "score",
        ratio_or_zero("cum_pos", F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        ratio_or_zero("cum_pos", "P").alias("recall"),
        ratio_or_zero("P", F.col("P") + F.col("N")).alias("base_rate"),
    )


def curve_areas(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """ROC area (ties half; null when a class is empty) and step-wise average precision (0 without positives)."""
    p = score_points(df, by, score, label)
    below = F.col("N") - F.col("cum_neg")  # negatives strictly below this score
    auc_term = F.col("pos") * (below + 0.5 * F.col("neg"))
    ap_term = F.col("pos") * ratio_or_zero("cum_pos", F.col("cum_pos") + F.col("cum_neg"))
    agg = p.groupBy(*by).agg(
        F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap"), F.first("P").alias("P"), F.first("N").alias("N")
    )
    return agg.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / F.col("P") / F.col("N")).alias("roc_auc"),
        ratio_or_zero("_ap", "P").alias("average_precision"),
    )


def midpoint_threshold(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Halfway between the lowest positive score and the highest negative score."""
    agg = df.groupBy(*by).agg(
        F.min(F.when(_is_pos(label), F.col(score))).alias("min_positive"),
        F.max(F.when(~_is_pos(label), F.col(score))).alias("max_negative"),
    )
    return agg.withColumn("threshold", (F.col("min_positive") + F.col("max_negative")) / 2)


def score_separation(df: DataFrame, by: list[str], score: str = "score", label: str = "label", gap: float = 0.01) -> DataFrame:
    """Per class: rows, mean, exact median, min and max; whether class means differ by at least ``gap``."""
    df = df.select(*by, F.col(label).alias("label"), F.col(score).alias("_score"))
    per = df.groupBy(*by, "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("_score").alias("mean"),
        F.min("_score").alias("min"),
        F.max("_score").alias("max"),
    )
    medians = exact_quantiles(df, [*by, "label"], "_score", [0.5])
    per = per.join(medians, [*by, "label"]).select(*by, "label", "rows", "mean", F.col("quantiles")[0].alias("median"), "min", "max")
    w = Window.partitionBy(*by)
    m1 = F.max(F.when(F.col("label") == 1, F.col("mean"))).over(w)
    m0 = F.max(F.when(F.col("label") == 0, F.col("mean"))).over(w)
    return per.withColumn("separates", F.abs(m1 - m0) >= F.lit(gap))


def log_loss(df: DataFrame, by: list[str], logit: str, label: str, weight: Column) -> DataFrame:
    """Mean cross-entropy, and the weighted sum divided by the row count (not by the weight sum)."""
    term = logistic_loss_term(logit, label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(term).alias("loss"),
        (F.sum(weight * term) / F.count(F.lit(1))).alias("weighted_loss"),
    )


def focal_loss(df: DataFrame, by: list[str], logit: str, label: str, alpha: float = 0.25, gamma: float = 2.0) -> DataFrame:
    """Mean of alpha_t * (1 - p_t)^gamma * cross-entropy."""
    z, y = F.col(logit), F.col(label)
    p = sigmoid(z)
    pt = F.when(y == 1, p).otherwise(1 - p)
    at = F.when(y == 1, F.lit(alpha)).otherwise(F.lit(1 - alpha))
    term = at * F.pow(1 - pt, F.lit(gamma)) * logistic_loss_term(z, y)
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(term).alias("focal"))


def regression_metrics(df: DataFrame, prediction: str, target: str) -> DataFrame:
    """Mean squared error and R squared (against the population variance of the target)."""
    err = F.col(target) - F.col(prediction)
    return df.agg(F.avg(err * err).alias("mse"), F.var_pop(target).alias("_v"), F.count(F.lit(1)).alias("rows")).select(
        "mse", (1 - ratio_or_null("mse", "_v")).alias("r2"), F.col("rows").cast("bigint")
    )


def rule_backtest(df: DataFrame, rules: dict[str, Column], label: str) -> DataFrame:
    """Hits, hit rate, true positives, precision and recall per named Boolean rule, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(label) == 1).alias("_pos")]
    for name, cond in rules.items():
        aggs += [
            F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_h_{name}"),
            F.count_if(F.coalesce(cond, F.lit(False)) & (F.col(label) == 1)).alias(f"_t_{name}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("rule"), F.col(f"_h_{name}").alias("hits"), F.col(f"_t_{name}").alias("true_positives"))
        for name in rules
    ]
    long = wide.select("_rows", "_pos", F.inline(F.array(*structs)))
    return long.select(
        "rule",
        F.col("hits").cast("bigint").alias("hits"),
        ratio_or_zero("hits", "_rows").alias("hit_rate"),
        F.col("true_positives").cast("bigint").alias("true_positives"),
        ratio_or_zero("true_positives", "hits").alias("precision"),
        ratio_or_zero("true_positives", "_pos").alias("recall"),
    )
