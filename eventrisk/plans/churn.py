"""Churn jobs: snapshot cleaning and models, event aggregates, type shares and flattened sequences.

Churn events are distinct rows ordered per customer by evento_num (the day
column is not monotonic), with tipo breaking ties.  The customer label is
churn at the lowest evento_num.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions import ratio_or_zero
from eventrisk.operators import metrics as M
from eventrisk.operators import models
from eventrisk.operators.clean import binarize, coerce_numeric, dedupe_rows
from eventrisk.operators.encode import index_fitted, sorted_vocabulary, zscore
from eventrisk.operators.quantiles import exact_median
from eventrisk.operators.sequences import first_value, flatten_sequence
from eventrisk.operators.spec import EventSpec
from eventrisk.operators.split import hash_folds, split_keys
from eventrisk.session import run_dir
from eventrisk.sources.sinks import materialize, write_partitioned, write_report
from eventrisk.sources.tables import read_table

CHURN_SPEC = EventSpec(entity="cliente_id", order=("evento_num", "tipo", "dia", "churn"), label="churn", kind="tipo")
# Event types counted per customer, in output column order.
ACTIVITY_TYPES = ["support_call", "complaint", "refund", "plan_down", "plan_up", "late_payment", "payment_ok", "app_crash", "cancel_request"]
SNAPSHOT_CATEGORIES = ["gender", "Contract", "PaymentMethod", "InternetService"]
SNAPSHOT_NUMBERS = ["SeniorCitizen", "tenure", "MonthlyCharges", "total_charges_filled"]

_EV_CTE = "WITH e AS (SELECT DISTINCT * FROM churn_events)\n"


def snapshot_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Snapshot rows with parsed charges, 0/1 churn and an 80/20 split stratified by churn."""
    s = read_table(spark, data_dir, "churn_snapshot")
    s = s.withColumn("total_charges", coerce_numeric("TotalCharges")).withColumn("churn", binarize("Churn", "Yes"))
    return split_keys(s, ["customerID"], (0.8, 0.2), ("train", "test"), seed, ["churn"])


def churn_snapshot_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Charges as numbers, training-median imputation, 0/1 label and a stratified split; fitted state saved."""
    out_dir = out_dir or run_dir(spark, "churn_snapshot_clean")
    s = snapshot_split(spark, data_dir)
    train = s.where(F.col("split") == "train")
    median = exact_median(train, "total_charges")
    filled = s.withColumn("total_charges_filled", F.coalesce(F.col("total_charges"), F.lit(median).cast("double")))
    path = write_partitioned(filled.select("customerID", "total_charges", "total_charges_filled", "churn", "split"), os.path.join(out_dir, "split_table"))
    tr = filled.where(F.col("split") == "train")
    state = [("median_total_charges", str(median))]
    for c in SNAPSHOT_CATEGORIES:
        state.append((f"vocab_{c}", "|".join(sorted_vocabulary(tr, c))))
    st = tr.agg(*[F.avg(c).alias(f"m_{c}") for c in SNAPSHOT_NUMBERS], *[F.stddev_pop(c).alias(f"s_{c}") for c in SNAPSHOT_NUMBERS]).first()
    for c in SNAPSHOT_NUMBERS:
        state.append((f"mean_{c}", str(st[f"m_{c}"])))
        state.append((f"std_{c}", str(st[f"s_{c}"])))
    write_report(spark.createDataFrame(state, "name string, value string"), os.path.join(out_dir, "fitted_state"))
    return spark.read.parquet(path).select("customerID", "total_charges", "total_charges_filled", "churn", "split")


CHURN_SNAPSHOT_CLEAN_SQL = """
WITH s AS (
    SELECT customerID, TRY_CAST(trim(TotalCharges) AS DOUBLE) AS total_charges,
           CASE WHEN Churn IS NULL THEN NULL WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS churn
    FROM churn_snapshot
), r AS (
    SELECT *, row_number() OVER (PARTITION BY churn ORDER BY ('0x' || substr(md5('42:' || customerID), 1, 15))::BIGINT, customerID) - 1 AS rk,
           count(*) OVER (PARTITION BY churn) AS n
    FROM s
), sp AS (SELECT *, CASE WHEN rk < (n * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM r),
m AS (SELECT quantile_cont(total_charges, 0.5) AS med FROM sp WHERE split = 'train')
SELECT customerID, total_charges, coalesce(total_charges, med) AS total_charges_filled, churn, split FROM sp, m
"""


def churn_snapshot_models(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Logistic regression, random forest and boosted trees on the snapshot; test metrics per model."""
    stored = snapshot_split(spark, data_dir, seed).where(F.col("churn").isNotNull()).cache()
    s, folder = stored, run_dir(spark, "churn_snapshot_models")
    train = s.where(F.col("split") == "train")
    median = exact_median(train, "total_charges")
    s = s.withColumn("total_charges_filled", F.coalesce(F.col("total_charges"), F.lit(median).cast("double")))
    train = s.where(F.col("split") == "train")
    st = train.agg(*[F.avg(c).alias(f"m_{c}") for c in SNAPSHOT_NUMBERS], *[F.stddev_pop(c).alias(f"s_{c}") for c in SNAPSHOT_NUMBERS]).first()
    cols = {}
    for c in SNAPSHOT_NUMBERS:
        cols[f"z_{c}"] = zscore(F.col(c).cast("double"), st[f"m_{c}"], st[f"s_{c}"])
    for c in SNAPSHOT_CATEGORIES:
        vocab = sorted_vocabulary(train, c)
        cols[f"i_{c}"] = index_fitted(c, vocab, start=0, unknown=len(vocab)).cast("double")
    x = s.withColumns(cols).withColumn("label_d", F.col("churn").cast("double"))
    feats = list(cols)
    learners = {
        "logistic": models.logistic("label_d", max_iter=1000, reg=1.0 / max(1, train.count())),
        "random_forest": models.random_forest("label_d", trees=200, depth=6, seed=seed),
        "boosted_trees": models.boosted_trees("label_d", trees=200, depth=4, rate=0.05, subsample=0.8, seed=seed),
    }
    rows = None
    for name, est in learners.items():
        m = models.fit_pipeline(x.where(F.col("split") == "train"), feats, est)
        scored = models.score(m, x.where(F.col("split") == "test")).select("customerID", "churn", "score", F.lit(name).alias("model"))
        rows = scored if rows is None else rows.unionByName(scored)
    rows = materialize(spark, rows, os.path.join(folder, "test_scores"))  # the metrics read the scores several times
    stored.unpersist()
    return materialize(spark, _classifier_metrics(rows, "churn"), os.path.join(folder, "metrics"))


def _classifier_metrics(scored: DataFrame, label: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at 0.5, and ROC area (ties half), per model."""
    s = scored.withColumn("label", F.col(label))
    conf = M.confusion(s, ["model"])
    areas = M.curve_areas(s, ["model"])
    return conf.join(areas, "model").select("model", "accuracy", "precision", "recall", "f1", "roc_auc")


def _fold_scores(train: DataFrame, rows: DataFrame, trees: int, seed: int) -> DataFrame:
    """Adds ``score`` to ``rows``; everything fitted comes from ``train``."""
    n = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("churn") == 1).alias("p")).first()
    if n["p"] in (0, n["n"]):  # nothing to tell apart: the smoothed share of churners
        return rows.withColumn("score", F.lit((n["p"] + 1.0) / (n["n"] + 2.0)))
    inputs = {f"n_{c}": F.col(c).cast("double") for c in SNAPSHOT_NUMBERS if c != "total_charges_filled"}
    inputs["n_total_charges"] = F.coalesce(F.col("total_charges"), F.lit(exact_median(train, "total_charges")).cast("double"), F.lit(0.0))
    for c in SNAPSHOT_CATEGORIES:
        vocab = sorted_vocabulary(train, c)
        inputs[f"i_{c}"] = index_fitted(c, vocab, start=0, unknown=len(vocab)).cast("double")
    forest = models.random_forest("label_d", trees=trees, depth=5, seed=seed)
    model = models.fit_pipeline(train.withColumns(inputs).withColumn("label_d", F.col("churn").cast("double")), list(inputs), forest)
    return models.score(model, rows.withColumns(inputs))


def ranked_by_score(df: DataFrame, score: str, key: str, name: str, buckets: int = 4096) -> DataFrame:
    """Adds the place of each row by falling ``score`` in [0, 1], ties by ``key``.

    Rows are ranked inside score ranges, to which the sizes of the higher ranges are added, so no task sorts
    the whole table.
    """
    cut = df.withColumn("_b", F.floor((1 - F.col(score)) * buckets))
    higher = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_b", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_b").orderBy(F.desc(score), key))
    return cut.join(F.broadcast(before), "_b").withColumn(name, F.col("_before") + place).drop("_b", "_before")


def churn_contact_list(spark: SparkSession, data_dir: str, folds: int = 5, trees: int = 30, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Subscribers ranked for retention contact by a churn score from a model that never saw their own row.

    Each of ``folds`` groups is scored by a forest fitted, with its median and vocabularies, to the other groups.
    Rows are laid out in a fixed order first, so that the forests' samples, and with them the scores, repeat.
    Writes the subscribers to contact in rank order.
    """
    out_dir = out_dir or run_dir(spark, "churn_contact_list")
    s = read_table(spark, data_dir, "churn_snapshot")
    s = s.withColumn("total_charges", coerce_numeric("TotalCharges")).withColumn("churn", binarize("Churn", "Yes"))
    s = hash_folds(s, ["customerID"], folds, seed).repartition(8, "customerID").sortWithinPartitions("customerID")
    s = materialize(spark, s, os.path.join(out_dir, "folds"))
    known, scored = s.where(F.col("churn").isNotNull()), None
    for fold in range(folds):
        mine = F.col("fold") == fold
        part = _fold_scores(known.where(~mine), s.where(mine), trees, seed).select("customerID", "churn", "score")
        scored = part if scored is None else scored.unionAll(part)
    scored = materialize(spark, scored, os.path.join(out_dir, "scores"))
    contact = ranked_by_score(scored.where("churn is null or churn = 0"), "score", "customerID", "contact_rank")
    contact.orderBy("contact_rank").write.parquet(os.path.join(out_dir, "contact_list"))
    return contact.unionAll(scored.where("churn = 1").withColumn("contact_rank", F.lit(None).cast("bigint")))


def churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_rows(read_table(spark, data_dir, "churn_events"))


def activity_features(ev: DataFrame) -> DataFrame:
    return ev.groupBy("cliente_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.max("dia").cast("int").alias("last_day"),
        *[F.count_if(F.col("tipo") == t).cast("bigint").alias(f"n_{t}") for t in ACTIVITY_TYPES],
        first_value(CHURN_SPEC, "churn").cast("int").alias("label"),
    )


def churn_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: events, last active day, counts of nine event types and the label."""
    return activity_features(churn_events(spark, data_dir))


CHURN_ACTIVITY_FEATURES_SQL = _EV_CTE + "SELECT cliente_id, count(*) AS events, max(dia)::INT AS last_day, " + ", ".join(
    f"count(*) FILTER (WHERE tipo = '{t}') AS n_{t}" for t in ACTIVITY_TYPES) + """,
       arg_min(churn, (evento_num, tipo)) AS label
FROM e GROUP BY cliente_id
"""


def churn_type_share(spark: SparkSession, data_dir: str, gap: float = 3.0) -> DataFrame:
    """Each event type's percentage within churners and non-churners, flagging gaps over three points."""
    ev = churn_events(spark, data_dir)
    per = ev.groupBy("tipo").agg(F.count_if(F.col("churn") == 0).alias("_c0"), F.count_if(F.col("churn") == 1).alias("_c1"))
    w = Window.partitionBy(F.lit(1))
    s0 = ratio_or_zero(100.0 * F.col("_c0"), F.sum("_c0").over(w))
    s1 = ratio_or_zero(100.0 * F.col("_c1"), F.sum("_c1").over(w))
    out = per.select("tipo", s0.alias("share_0"), s1.alias("share_1"))
    return out.withColumn("gap", F.col("share_1") - F.col("share_0")).withColumn("flagged", F.abs("gap") > gap)


CHURN_TYPE_SHARE_SQL = _EV_CTE + """
, c AS (SELECT tipo, count(*) FILTER (WHERE churn = 0) AS c0, count(*) FILTER (WHERE churn = 1) AS c1 FROM e GROUP BY tipo),
s AS (SELECT tipo, coalesce(100.0 * c0 / nullif(sum(c0) OVER (), 0), 0) AS share_0, coalesce(100.0 * c1 / nullif(sum(c1) OVER (), 0), 0) AS share_1 FROM c)
SELECT tipo, share_0, share_1, share_1 - share_0 AS gap, abs(share_1 - share_0) > 3 AS flagged FROM s
"""


def flat_sequences(ev: DataFrame, n: int = 20) -> DataFrame:
    vocab = sorted_vocabulary(ev, "tipo")
    spec = EventSpec(entity="cliente_id", order=("evento_num", "tipo"))
    flat = flatten_sequence(ev, spec, "tipo", "evento_num", vocab, n)
    lab = ev.groupBy("cliente_id").agg(first_value(CHURN_SPEC, "churn").cast("int").alias("label"))
    return flat.join(lab, "cliente_id"), vocab


def churn_flat_sequences(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Each customer's last 20 events as one vector of one-hot types and event number / 20, right padded."""
    out, _ = flat_sequences(churn_events(spark, data_dir), n)
    return out


CHURN_FLAT_SEQUENCES_SQL = _EV_CTE + """
, v AS (SELECT list(DISTINCT tipo ORDER BY tipo) AS vocab FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY evento_num DESC, tipo DESC) AS back FROM e),
g AS (
    SELECT cliente_id, flatten(list(list_concat(list_transform(vocab, lambda t: CASE WHEN t = tipo THEN 1.0 ELSE 0.0 END), [evento_num / 20.0])
                                    ORDER BY evento_num, tipo)) AS body, count(*)::INT AS length
    FROM r, v WHERE back <= 20 GROUP BY cliente_id
), lab AS (SELECT cliente_id, arg_min(churn, (evento_num, tipo)) AS label FROM e GROUP BY cliente_id)
SELECT cliente_id, list_concat(body, list_transform(range((20 - length) * (len(vocab) + 1)), lambda x: 0.0)) AS vector, length, label
FROM g JOIN lab USING (cliente_id), v
"""


def churn_events_models(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Boosted trees on activity aggregates against boosted trees on flattened sequences, same test customers."""
    ev = churn_events(spark, data_dir)
    agg = activity_features(ev)
    flat, vocab = flat_sequences(ev, 20)
    splits = split_keys(agg.select("cliente_id", "label"), ["cliente_id"], (0.8, 0.2), ("train", "test"), seed, ["label"]).select("cliente_id", "split")
    agg_cols = ["events", "last_day", *[f"n_{t}" for t in ACTIVITY_TYPES]]
    data = agg.join(flat.select("cliente_id", "vector"), "cliente_id").join(splits, "cliente_id").withColumn("label_d", F.col("label").cast("double"))
    data = data.cache()
    inputs = {
        "aggregates": array_to_vector(F.array(*[F.col(c).cast("double") for c in agg_cols])),
        "sequences": array_to_vector("vector"),
    }
    rows = None
    for name, vec in inputs.items():
        m = models.fit_vectors(data.where(F.col("split") == "train"), vec, models.boosted_trees("label_d", trees=100, depth=4, seed=seed))
        s = models.score_vectors(m, data.where(F.col("split") == "test"), vec).select("cliente_id", "label", "score").withColumn("model", F.lit(name))
        rows = s if rows is None else rows.unionByName(s)
    rows = materialize(spark, rows, os.path.join(run_dir(spark, "churn_events_models"), "test_scores"))
    res = _classifier_metrics(rows, "label").collect()
    b = next((r["roc_auc"] for r in res if r["model"] == "aggregates"), None)
    final = [(r["model"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["roc_auc"],
              None if (b is None or r["roc_auc"] is None) else r["roc_auc"] - b) for r in res]
    data.unpersist()
    return spark.createDataFrame(final, "model string, accuracy double, precision double, recall double, f1 double, roc_auc double, gain_auc double")
