"""Attention and embedding inference jobs over the event tables.

Models are described by their weights (seeded here, or supplied by the
caller as a name-to-array mapping).  Relational attention (banded card-event
attention, top-attended bank events) is written with window frames and array
functions, so every weight is an exact table row; whole-model forward passes
run in NumPy on Arrow batches.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions import epoch_micros
from eventrisk.operators import neural as N
from eventrisk.operators.encode import index_fixed, vocabulary
from eventrisk.operators.spec import CARD_SPEC
from eventrisk.plans.anon import prepared_rows
from eventrisk.plans.bank import BANK_SPEC, bank_events, last_ten
from eventrisk.plans.cards import card_events
from eventrisk.plans.transfers import CONTEXT_COLUMNS, modelled_transfers, payee_contexts
from eventrisk.operators.sequences import entity_sequences
from eventrisk.session import run_dir
from eventrisk.sources.sinks import materialize, write_report
from eventrisk.sources.tables import ANON_FEATURES, read_table


def _linear(xs: list[Column], w: np.ndarray, b: np.ndarray | None = None) -> list[Column]:
    """x @ w (+ b) written out as column arithmetic, for small fixed weight matrices."""
    outs = []
    for j in range(w.shape[1]):
        e = F.lit(float(b[j])) if b is not None else F.lit(0.0)
        for i, x in enumerate(xs):
            e = e + x * F.lit(float(w[i, j]))
        outs.append(e)
    return outs


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


# --- event embeddings ------------------------------------------------------------------------------


def event_embeddings(
    spark: SparkSession, data_dir: str, dim: int = 8, fused: bool = True, out_dim: int = 32, seed: int = 42, weights: dict[str, np.ndarray] | None = None
) -> DataFrame:
    """One vector per bank event: embedding lookups of tipo, pais and device plus projections of amount and hour.

    Unfused, the five field vectors are concatenated (5 x ``dim``); fused, the
    concatenation passes through a linear layer, ReLU and layer norm to
    ``out_dim`` values.  Unknown categories use the reserved row 0.
    """
    vocab = read_table(spark, data_dir, "vocab")
    maps = {f: vocabulary(vocab, f) for f in ("tipo", "pais", "device")}
    shapes = {f"emb_{f}": (max(m.values(), default=0) + 1, dim) for f, m in maps.items()}
    shapes.update({"amount_w": (1, dim), "amount_b": (dim,), "hour_w": (1, dim), "hour_b": (dim,),
                   "fuse_w": (5 * dim, out_dim), "fuse_b": (out_dim,), "fuse_gamma": (out_dim,), "fuse_beta": (out_dim,)})
    w = N.chosen_weights(shapes, weights, seed)
    ev = bank_events(spark, data_dir).select(
        "cliente_id", "evento_num", *[index_fixed(f, maps[f]).alias(f"{f}_code") for f in maps],
        F.coalesce(F.least(F.col("valor") / 10000.0, F.lit(1.0)), F.lit(0.0)).alias("amount"), (F.col("hora") / 23.0).alias("hour"),
    )

    def run(batches):
        for pdf in batches:
            parts = [w[f"emb_{f}"][pdf[f"{f}_code"].to_numpy()] for f in ("tipo", "pais", "device")]
            parts.append(pdf["amount"].to_numpy(float)[:, None] @ w["amount_w"] + w["amount_b"])
            parts.append(pdf["hour"].to_numpy(float)[:, None] @ w["hour_w"] + w["hour_b"])
            h = np.concatenate(parts, axis=1)
            if fused:
                h = N.layer_norm(np.maximum(h @ w["fuse_w"] + w["fuse_b"], 0.0), w["fuse_gamma"], w["fuse_beta"])
            yield pd.DataFrame({"cliente_id": pdf["cliente_id"], "evento_num": pdf["evento_num"], "embedding": list(h)})

    return ev.mapInPandas(run, "cliente_id bigint, evento_num int, embedding array<double>")


# --- banded attention over card events ---------------------------------------------------------------


def _card_features() -> list[Column]:
    w = CARD_SPEC.window()
    t = epoch_micros("timestamp")
    gap_h = F.coalesce((t - F.lag(t).over(w)) / 3.6e9, F.lit(0.0))
    return [
        F.log1p(F.greatest(F.col("valor"), F.lit(0.0))) / 8.0,
        (F.col("valor") < 10).cast("double"),
        F.hour("timestamp") / 23.0,
        F.least(gap_h, F.lit(72.0)) / 72.0,
        F.lit(1.0),
    ]


def event_attention(spark: SparkSession, data_dir: str, heads: int = 4, d_head: int = 4, band: int = 5, seed: int = 42) -> DataFrame:
    """Per customer and head, causal banded attention weights of each event over itself and the ``band - 1`` before it.

    Queries and keys are linear projections of per-event features; the keys
    of the band come from a bounded window frame, so each event carries at
    most ``band`` keys and the output has at most events x heads x band rows.
    Weights of each (customer, head, query) sum to 1.
    """
    ev = card_events(spark, data_dir)
    feats = _card_features()
    f = len(feats)
    w = N.seeded_weights({"q": (heads, f, d_head), "k": (heads, f, d_head)}, seed)
    x = ev.select("clienteID", "event_id", "timestamp", *[c.alias(f"_f{i}") for i, c in enumerate(feats)])
    xs = [F.col(f"_f{i}") for i in range(f)]
    pos = F.row_number().over(CARD_SPEC.window()) - 1
    cols = {"position": pos}
    for h in range(heads):
        cols[f"_q{h}"] = F.array(*_linear(xs, w["q"][h]))
        cols[f"_k{h}"] = F.array(*_linear(xs, w["k"][h]))
    x = x.withColumns(cols)
    frame = CARD_SPEC.frame(-(band - 1), 0)
    scale = 1.0 / math.sqrt(d_head)
    keyed = x.withColumns({
        f"_keys{h}": F.collect_list(F.struct(F.col("position").alias("p"), F.col(f"_k{h}").alias("k"))).over(frame) for h in range(heads)
    })
    per_head = [F.struct(F.lit(h).alias("head"), F.col(f"_keys{h}").alias("keys"), F.col(f"_q{h}").alias("q")) for h in range(heads)]
    y = keyed.select("clienteID", F.col("position").alias("query_pos"), F.inline(F.array(*per_head)))
    scored = y.withColumn("_s", F.transform("keys", lambda e: F.struct(e["p"].alias("p"), (_dot(F.col("q"), e["k"]) * scale).alias("s"))))
    mx = F.array_max(F.transform("_s", lambda e: e["s"]))
    ex = F.transform("_s", lambda e: F.struct(e["p"].alias("p"), F.exp(e["s"] - mx).alias("e")))
    tot = F.aggregate(ex, F.lit(0.0), lambda a, e: a + e["e"])
    z = scored.select("clienteID", "head", "query_pos", F.inline(F.transform(ex, lambda e: F.struct(e["p"].alias("key_pos"), (e["e"] / tot).alias("weight")))))
    return z.select("clienteID", F.col("head").cast("int"), F.col("query_pos").cast("int"), F.col("key_pos").cast("int"), "weight")


# --- top attended bank events -------------------------------------------------------------------------


def top_attended_events(spark: SparkSession, data_dir: str, heads: int = 4, d_head: int = 4, k: int = 3, n: int = 10, seed: int = 42) -> DataFrame:
    """For each customer and head, the ``k`` events its last real event attends to most, within its last ``n`` events."""
    vocab = read_table(spark, data_dir, "vocab")
    maps = {f: vocabulary(vocab, f) for f in ("tipo", "pais", "device")}
    ev = bank_events(spark, data_dir)
    back = F.row_number().over(Window.partitionBy(BANK_SPEC.entity).orderBy(*[F.col(c).desc() for c in BANK_SPEC.order]))
    recent = ev.withColumn("_back", back).where(F.col("_back") <= n)
    feats = [index_fixed(fn, maps[fn]).cast("double") / F.lit(float(max(len(maps[fn]), 1))) for fn in ("tipo", "pais", "device")]
    feats += [F.coalesce(F.least(F.col("valor") / 10000.0, F.lit(1.0)), F.lit(0.0)), F.col("hora") / 23.0, F.lit(1.0)]
    w = N.seeded_weights({"q": (heads, len(feats), d_head), "k": (heads, len(feats), d_head)}, seed)
    per_head = F.array(*[
        F.struct(F.lit(h).alias("head"), F.array(*_linear(feats, w["q"][h])).alias("q"), F.array(*_linear(feats, w["k"][h])).alias("k"))
        for h in range(heads)
    ])
    x = recent.select("cliente_id", "evento_num", "_back", F.inline(per_head))
    grp = Window.partitionBy("cliente_id", "head")
    q_last = F.first(F.when(F.col("_back") == 1, F.col("q")), ignorenulls=True).over(grp)
    s = x.withColumn("_s", _dot(q_last, F.col("k")) / math.sqrt(d_head))
    e = s.withColumn("_e", F.exp(F.col("_s") - F.max("_s").over(grp)))
    wt = e.withColumn("weight", F.col("_e") / F.sum("_e").over(grp))
    rank = F.row_number().over(grp.orderBy(F.col("weight").desc(), F.col("evento_num")))
    out = wt.withColumn("rank", rank).where(F.col("rank") <= k)
    return out.select("cliente_id", F.col("head").cast("int"), F.col("rank").cast("int"), "evento_num", "weight")


# --- feature attention over anonymised rows ---------------------------------------------------------


def creditcard_feature_attention(
    spark: SparkSession, data_dir: str, d: int = 16, heads: int = 4, maps: bool = True, seed: int = 42, weights: dict[str, np.ndarray] | None = None
) -> DataFrame:
    """Attention across each anonymised row's 30 feature tokens (V1..V28, scaled amount and time), with a CLS read-out.

    Each feature value becomes a token ``x_f * w_f + b_f``; a CLS token leads
    the sequence; one pre-norm attention block with a GELU feed-forward and a
    final norm give the CLS logit.  With ``maps`` the CLS row of the attention,
    averaged over heads, is returned per feature.
    """
    rows = prepared_rows(spark, data_dir)
    cols = [*ANON_FEATURES, "amount_z", "time_z"]
    nf = len(cols)
    shapes = {"tok_w": (nf, d), "tok_b": (nf, d), "cls": (1, d), "ln0_gamma": (d,), "ln0_beta": (d,), "att_q": (d, d), "att_k": (d, d),
              "att_v": (d, d), "att_o": (d, d), "ln1_gamma": (d,), "ln1_beta": (d,), "ff1_w": (d, 2 * d), "ff1_b": (2 * d,),
              "ff2_w": (2 * d, d), "ff2_b": (d,), "lnf_gamma": (d,), "lnf_beta": (d,), "out_w": (d, 1), "out_b": (1,)}
    w = N.chosen_weights(shapes, weights, seed)
    x = rows.select("row_hash", "split", "Class", F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))

    def run(batches):
        for pdf in N.sliced(batches):
            xv = np.stack(pdf["x"].to_numpy())
            tok = xv[:, :, None] * w["tok_w"][None] + w["tok_b"][None]
            cls = np.repeat(w["cls"][None], len(xv), axis=0)
            h = np.concatenate([cls, tok], axis=1)
            mask = np.ones(h.shape[:2], dtype=bool)
            a, att = N.multi_head_attention(N.layer_norm(h, w["ln0_gamma"], w["ln0_beta"]), mask, w, heads)
            h = h + a
            h = h + N.gelu(N.layer_norm(h, w["ln1_gamma"], w["ln1_beta"]) @ w["ff1_w"] + w["ff1_b"]) @ w["ff2_w"] + w["ff2_b"]
            z = (N.layer_norm(h[:, 0], w["lnf_gamma"], w["lnf_beta"]) @ w["out_w"] + w["out_b"])[:, 0]
            out = {"row_hash": pdf["row_hash"], "split": pdf["split"], "Class": pdf["Class"], "logit": z, "score": N.sigmoid(z)}
            out["attention"] = list(att[:, :, 0, 1:].mean(axis=1)) if maps else [None] * len(z)
            yield pd.DataFrame(out)

    return x.mapInPandas(run, "row_hash string, split string, Class int, logit double, score double, attention array<double>")


# --- sequence scoring -----------------------------------------------------------------------------


def _score_sequences(df: DataFrame, key: str, source: str, f: int, length: int, w: dict, heads: int) -> DataFrame:
    """Scores rows holding ``_x`` (flattened [length, f] values) and ``_m`` (length mask values)."""

    def run(batches):
        for pdf in N.sliced(batches):
            x = np.stack(pdf["_x"].to_numpy()).reshape(len(pdf), length, f)
            m = np.stack(pdf["_m"].to_numpy()).astype(bool)
            logit, pooled, _ = N.encode_sequences(x, m, w, heads)
            finite = np.isfinite(logit) & np.isfinite(pooled).all(axis=1)
            yield pd.DataFrame({"source": source, "key": pdf[key].astype(str), "logit": logit, "probability": N.sigmoid(logit),
                                "embedding": list(pooled), "finite": finite})

    return df.select(key, "_x", "_m").mapInPandas(run, "source string, key string, logit double, probability double, embedding array<double>, finite boolean")


def sequence_scoring(
    spark: SparkSession, data_dir: str, d: int = 16, heads: int = 4, seed: int = 42, weights: dict[str, np.ndarray] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Batch inference of one encoder over three sequence tables: bank customers (last 10 tokens),
    card customers (last 64 events) and transfers (prior-13 context windows).

    Returns logit, probability and pooled embedding per customer or event; ``finite`` marks outputs without
    NaN or infinity, which a report beside the written scores counts per table.  ``weights`` are the arrays of
    a model (``read_arrays`` takes them from a table); without them a seeded model is used.
    """
    out = []
    f = 5
    w = N.chosen_weights(N.encoder_shapes(f, d, 2 * d), weights, seed)
    bank = last_ten(spark, data_dir).select(
        F.col("cliente_id").cast("string").alias("k"),
        F.flatten(F.transform("tokens", lambda t: F.array(t["tipo"].cast("double") / 8.0, t["pais"].cast("double") / 7.0,
                                                         t["device"].cast("double") / 5.0, F.coalesce(t["amount"], F.lit(0.0)), t["hour"]))).alias("_x"),
        F.col("mask").alias("_m"))
    out.append(_score_sequences(bank, "k", "bank", f, 10, w, heads))
    ev = card_events(spark, data_dir).withColumn("hour", F.hour("timestamp"))
    seq = entity_sequences(ev, CARD_SPEC, ["valor", "saldo_antes", "hour", "isFraud"], 64)
    pad = F.lit(64) - F.col("length")
    card = seq.select(
        F.col("clienteID").alias("k"),
        F.concat(F.flatten(F.transform("events", lambda e: F.array(F.log1p(F.greatest(e["valor"], F.lit(0.0))) / 8.0,
                                                                   (e["valor"] < 10).cast("double"), e["hour"] / 23.0,
                                                                   F.signum(e["saldo_antes"]), F.lit(1.0)))),
                 F.array_repeat(F.lit(0.0), pad * f)).alias("_x"),
        F.concat(F.array_repeat(F.lit(1), F.col("length")), F.array_repeat(F.lit(0), pad)).alias("_m"))
    out.append(_score_sequences(card, "k", "card", f, 64, w, heads))
    ctx = payee_contexts(modelled_transfers(spark, data_dir, CONTEXT_COLUMNS), 13)
    pad = F.lit(13) - F.col("length")
    tr = ctx.select(
        F.col("tx_id").cast("string").alias("k"),
        F.concat(F.array_repeat(F.lit(0.0), pad * f), F.flatten(F.transform("context", lambda e: F.array(
            e["kind"] / 4.0, F.log1p(F.greatest(e["amount"], F.lit(0.0))) / 16.0, F.least(e["gap"] / 24.0, F.lit(1.0)),
            F.log1p(F.greatest(F.coalesce(e["old_balance"], F.lit(0.0)), F.lit(0.0))) / 16.0,
            F.log1p(F.greatest(F.coalesce(e["new_balance"], F.lit(0.0)), F.lit(0.0))) / 16.0)))).alias("_x"),
        F.concat(F.array_repeat(F.lit(0), pad), F.array_repeat(F.lit(1), F.col("length"))).alias("_m"))
    out.append(_score_sequences(tr, "k", "transfers", f, 13, w, heads))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    folder = out_dir or run_dir(spark, "sequence_scoring")
    scored = materialize(spark, res, os.path.join(folder, "scores"))
    write_report(scored.groupBy("source").agg(F.count("*").alias("scored"), F.count_if(~F.col("finite")).alias("nonfinite")), os.path.join(folder, "report"))
    return scored
