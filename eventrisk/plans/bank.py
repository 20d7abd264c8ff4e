"""Bank-app event jobs: per-customer risk aggregates, tokenised sequences, flags, rules and models.

Events are distinct rows, ordered per customer by evento_num and then by the
remaining columns.  The customer label is fraude at the lowest evento_num.
fase_critica is a source flag that reveals the label, so no job uses it as a
feature.
"""

from __future__ import annotations

import math
import os
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.functions import ratio_or_zero
from eventrisk.operators import metrics as M
from eventrisk.operators import models
from eventrisk.operators.clean import dedupe_rows
from eventrisk.operators.encode import index_fixed, vocabulary
from eventrisk.operators.sequences import first_value, last_events
from eventrisk.operators.spec import EventSpec
from eventrisk.operators.split import split_keys
from eventrisk.session import run_dir
from eventrisk.sources.sinks import materialize, write_table
from eventrisk.sources.tables import read_table

BANK_SPEC = EventSpec(
    entity="cliente_id",
    order=("evento_num", "tipo", "pais", "device", "valor", "hora", "fase_critica", "fraude"),
    amount="valor",
    label="fraude",
    kind="tipo",
)
RISKY_TYPES = ["wire_out", "pwd_change", "limit_raise", "new_payee"]
HOME_COUNTRY = "BR"
BARRED_COUNTRIES = ["NG", "RO"]

_BANK_CTE = "WITH b AS (SELECT DISTINCT * FROM bank_events)\n"


def bank_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_rows(read_table(spark, data_dir, "bank_events"))


def customer_features(ev: DataFrame) -> DataFrame:
    """Per-customer risk aggregates (no fase_critica) and the first event's label."""
    return ev.groupBy("cliente_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("tipo") == "pwd_change").cast("bigint").alias("pwd_changes"),
        F.count_if(F.col("tipo") == "declined").cast("bigint").alias("declines"),
        F.count_if(F.col("pais") != HOME_COUNTRY).cast("bigint").alias("foreign"),
        F.count_if(F.col("device") == "unknown").cast("bigint").alias("unknown_device"),
        F.count_if(F.col("hora") < 6).cast("bigint").alias("night"),
        F.avg("valor").alias("mean_valor"),
        F.max("valor").alias("max_valor"),
        F.avg("hora").alias("mean_hora"),
        first_value(BANK_SPEC, "fraude").cast("int").alias("label"),
    )


def bank_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: counts of risky actions, foreign and night events, amount statistics and the label."""
    return customer_features(bank_events(spark, data_dir))


BANK_CUSTOMER_FEATURES_SQL = _BANK_CTE + """
SELECT cliente_id, count(*) AS events, count(*) FILTER (WHERE tipo = 'pwd_change') AS pwd_changes,
       count(*) FILTER (WHERE tipo = 'declined') AS declines, count(*) FILTER (WHERE pais <> 'BR') AS foreign,
       count(*) FILTER (WHERE device = 'unknown') AS unknown_device, count(*) FILTER (WHERE hora < 6) AS night,
       avg(valor) AS mean_valor, max(valor) AS max_valor, avg(hora) AS mean_hora,
       arg_min(fraude, evento_num) AS label
FROM b GROUP BY cliente_id
"""


def token_fields(vocab: DataFrame) -> dict:
    """Per-event token: vocabulary codes of tipo, pais and device (0 unknown), scaled amount and hour."""
    v = vocab
    return {
        "tipo": index_fixed("tipo", vocabulary(v, "tipo")),
        "pais": index_fixed("pais", vocabulary(v, "pais")),
        "device": index_fixed("device", vocabulary(v, "device")),
        "amount": F.when(F.col("valor").isNull(), F.lit(None).cast("double")).otherwise(F.least(F.col("valor") / 10000.0, F.lit(1.0))),
        "hour": (F.col("hora") / 23.0).cast("double"),
    }


def last_ten(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    ev = bank_events(spark, data_dir)
    fields = token_fields(read_table(spark, data_dir, "vocab"))
    return last_events(ev, BANK_SPEC, fields, n, label="fraude").withColumn("label", F.col("label").cast("int"))


def bank_last_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's last 10 tokenised events, left padded with zero tokens, with a mask and the label."""
    return last_ten(spark, data_dir).select("cliente_id", "tokens", "mask", "length", "label")


BANK_LAST_EVENTS_SQL = _BANK_CTE + """
, v AS (SELECT * FROM vocab),
t AS (
    SELECT b.*, coalesce(vt.code, 0) AS ct, coalesce(vp.code, 0) AS cp, coalesce(vd.code, 0) AS cd,
           row_number() OVER (PARTITION BY cliente_id ORDER BY evento_num DESC, tipo DESC, pais DESC, device DESC NULLS LAST, valor DESC, hora DESC) AS back
    FROM b LEFT JOIN v vt ON vt.field = 'tipo' AND vt.token = b.tipo LEFT JOIN v vp ON vp.field = 'pais' AND vp.token = b.pais
         LEFT JOIN v vd ON vd.field = 'device' AND vd.token = b.device
), g AS (
    SELECT cliente_id, list({'tipo': ct, 'pais': cp, 'device': cd, 'amount': CASE WHEN valor IS NULL THEN NULL ELSE least(valor / 10000, 1) END,
                             'hour': hora / 23} ORDER BY evento_num, tipo, pais, device NULLS FIRST, valor, hora) AS real, count(*)::INT AS length
    FROM t WHERE back <= 10 GROUP BY cliente_id
), lab AS (SELECT cliente_id, arg_min(fraude, evento_num) AS label FROM b GROUP BY cliente_id)
SELECT cliente_id,
       list_concat(list_transform(range(10 - length), lambda x: {'tipo': 0, 'pais': 0, 'device': 0, 'amount': 0.0::DOUBLE, 'hour': 0.0::DOUBLE}), real) AS tokens,
       list_concat(list_transform(range(10 - length), lambda x: 0), list_transform(range(length), lambda x: 1)) AS mask,
       length, label
FROM g JOIN lab USING (cliente_id)
"""


def bank_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """suspicious in the small hours (hora < 6), otherwise alert for a risky type, otherwise normal."""
    ev = bank_events(spark, data_dir)
    flag = F.when(F.col("hora") < 6, F.lit("suspicious")).when(F.col("tipo").isin(RISKY_TYPES), F.lit("alert")).otherwise(F.lit("normal"))
    return ev.select("cliente_id", "evento_num", "tipo", "valor", "hora", flag.alias("flag")).distinct()


BANK_EVENT_FLAGS_SQL = _BANK_CTE + """
SELECT DISTINCT cliente_id, evento_num, tipo, valor, hora,
       CASE WHEN hora < 6 THEN 'suspicious' WHEN tipo IN ('wire_out', 'pwd_change', 'limit_raise', 'new_payee') THEN 'alert' ELSE 'normal' END AS flag
FROM b
"""


def bank_static_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of named static rules: large amount, barred country, large amount at night."""
    ev = bank_events(spark, data_dir)
    rules = {
        "large": F.col("valor") > 5000,
        "barred": F.col("pais").isin(BARRED_COUNTRIES),
        "night_large": (F.col("valor") > 1000) & ((F.col("hora") >= 23) | (F.col("hora") < 6)),
    }
    return M.rule_backtest(ev, rules, "fraude")


BANK_STATIC_RULES_SQL = _BANK_CTE + """
, r AS (
    SELECT 'large' AS rule, valor > 5000 AS hit, fraude FROM b
    UNION ALL SELECT 'barred', pais IN ('NG', 'RO'), fraude FROM b
    UNION ALL SELECT 'night_large', valor > 1000 AND (hora >= 23 OR hora < 6), fraude FROM b
)
SELECT rule, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit) / count(*) AS hit_rate,
       count(*) FILTER (WHERE hit AND fraude = 1) AS true_positives,
       coalesce(count(*) FILTER (WHERE hit AND fraude = 1) / nullif(count(*) FILTER (WHERE hit), 0), 0) AS precision,
       coalesce(count(*) FILTER (WHERE hit AND fraude = 1) / nullif(count(*) FILTER (WHERE fraude = 1), 0), 0) AS recall
FROM r GROUP BY rule
"""


def sinusoid(position: F.Column, dim: int) -> F.Column:
    """sin at even and cos at odd indices of position / 10000^(2i/dim)."""
    parts = []
    for i in range(dim // 2):
        angle = position.cast("double") / F.lit(math.pow(10000.0, 2.0 * i / dim))
        parts += [F.sin(angle), F.cos(angle)]
    return F.array(*parts)


def positional_features(spark: SparkSession, data_dir: str, dim: int = 8, n: int = 10) -> DataFrame:
    """Sinusoidal position features for every slot of each customer's left-padded last-10 window."""
    ev = bank_events(spark, data_dir)
    lengths = ev.groupBy("cliente_id").agg(F.least(F.count(F.lit(1)), F.lit(n)).alias("length"))
    slots = lengths.select("cliente_id", "length", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("position"))
    return slots.select("cliente_id", F.col("position").cast("int"), (F.col("position") >= n - F.col("length")).alias("real"),
                        sinusoid(F.col("position"), dim).alias("pe"))


POSITIONAL_FEATURES_SQL = _BANK_CTE + """
, l AS (SELECT cliente_id, least(count(*), 10) AS length FROM b GROUP BY cliente_id)
SELECT cliente_id, p.position::INT AS position, p.position >= 10 - length AS real,
       [sin(p.position / pow(10000, 0 / 8)), cos(p.position / pow(10000, 0 / 8)), sin(p.position / pow(10000, 2 / 8)),
        cos(p.position / pow(10000, 2 / 8)), sin(p.position / pow(10000, 4 / 8)), cos(p.position / pow(10000, 4 / 8)),
        sin(p.position / pow(10000, 6 / 8)), cos(p.position / pow(10000, 6 / 8))] AS pe
FROM l, range(10) p(position)
"""

AGGREGATE_FEATURES = ["events", "pwd_changes", "declines", "foreign", "unknown_device", "night", "mean_valor", "max_valor", "mean_hora"]


def number(value: F.Column) -> F.Column:
    """A vector's element: NaN where the value is missing."""
    return F.coalesce(value.cast("double"), F.lit(float("nan")))


def bank_sequence_vs_aggregate(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """A classifier on each customer's last 10 tokens against boosted trees on aggregates, on the same test customers.

    Both share one stratified 70/15/15 customer split; each model's decision
    threshold is the validation midpoint (0.5 when a class is missing there).
    Writes test scores per customer and model, and the customers on which the
    two models disagree with which one was right.
    """
    out_dir = out_dir or run_dir(spark, "bank_sequence_vs_aggregate")
    seqs = last_ten(spark, data_dir)
    fields = ("tipo", "pais", "device", "amount", "hour")
    slots = F.zip_with("tokens", "mask", lambda t, m: F.array(*[number(t[f]) for f in fields], number(m)))
    flat = seqs.select("cliente_id", "label", F.flatten(slots).alias("sequence"))
    agg = customer_features(bank_events(spark, data_dir))
    splits = split_keys(agg.select("cliente_id", "label"), ["cliente_id"], seed=seed, strata=["label"]).select("cliente_id", "split")
    agg = agg.select("cliente_id", F.array(*[number(F.col(c)) for c in AGGREGATE_FEATURES]).alias("aggregate"))
    data = flat.join(agg, "cliente_id").join(splits, "cliente_id")
    data = data.withColumn("label_d", F.col("label").cast("double")).cache()
    train = data.where(F.col("split") == "train")
    w = models.ratio_weight(train, "label")
    train = train.withColumn("weight", models.positive_weight_column("label", w))
    names = ("sequence", "aggregate")
    learner = models.boosted_trees("label_d", trees=100, depth=4, rate=0.1, weight="weight", seed=seed)
    fitted = models.side_by_side([partial(models.fit_vectors, train, array_to_vector(name), learner) for name in names])
    scored = None
    for name, model in zip(names, fitted):
        s = models.score_vectors(model, data, array_to_vector(name)).select("cliente_id", "split", "label", F.lit(name).alias("model"), "score")
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.cache()
    mids = M.midpoint_threshold(scored.where(F.col("split") == "val"), ["model"]).select("model", F.coalesce("threshold", F.lit(0.5)).alias("t"))
    test = scored.where(F.col("split") == "test").join(mids, "model", "left").withColumn("t", F.coalesce("t", F.lit(0.5)))
    test = test.withColumn("alert", F.col("score") >= F.col("t"))
    write_table(test.select("cliente_id", "model", "score", "label"), os.path.join(out_dir, "test_scores"))
    side = test.groupBy("cliente_id").agg(
        F.max(F.when(F.col("model") == "sequence", F.col("alert"))).alias("a_seq"),
        F.max(F.when(F.col("model") == "aggregate", F.col("alert"))).alias("a_agg"),
        F.max("label").alias("label"),
    )
    disagree = side.where(F.col("a_seq") != F.col("a_agg")).withColumn(
        "right", F.when(F.col("a_seq").cast("int") == F.col("label"), F.lit("sequence")).otherwise(F.lit("aggregate")))
    write_table(disagree, os.path.join(out_dir, "disagreements"))
    n_dis = spark.read.parquet(os.path.join(out_dir, "disagreements")).count()
    areas = M.curve_areas(test, ["model"])
    conf = test.groupBy("model").agg(
        F.count_if(F.col("alert") & (F.col("label") == 1)).alias("tp"), F.count_if(F.col("alert") & (F.col("label") != 1)).alias("fp"),
        F.count_if(~F.col("alert") & (F.col("label") == 1)).alias("fn"),
    )
    out = areas.join(conf, "model").select(
        "model", "roc_auc", "average_precision", ratio_or_zero("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero("tp", F.col("tp") + F.col("fn")).alias("recall"), F.lit(n_dis).cast("bigint").alias("disagreements"),
    )
    result = materialize(spark, out, os.path.join(out_dir, "metrics"))
    data.unpersist()
    scored.unpersist()
    return result
