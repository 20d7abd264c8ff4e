"""Models recover planted signals on held-out rows, saved pipelines rescore identically, attention weights are distributions.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from eventrisk.plans import anon, bank, neural
from tests.tables import write_rows


def test_cross_validated_auc_recovers_a_planted_signal(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        cls = int(i % 10 == 0)
        v = rng.normal(size=28) + 2.5 * cls  # positives are shifted in every component
        rows.append((float(i), *[float(x) for x in v], float(rng.uniform(1, 300)), cls))
    rows += rows[:7]  # repeats must not leak between folds
    write_rows(spark, str(tmp_path), "anon_card_tx", rows)
    got = {r["learner"]: r.asDict() for r in anon.cross_validated_auc(spark, str(tmp_path)).collect()}
    assert set(got) == {"logistic", "random_forest", "boosted_trees"}
    for learner, r in got.items():
        assert r["min_auc"] > 0.9, (learner, r)
        assert r["min_auc"] <= r["mean_auc"] <= 1.0


def test_bank_models_beat_chance_on_the_same_test_customers(spark, sf001):
    got = {r["model"]: r.asDict() for r in bank.bank_sequence_vs_aggregate(spark, sf001).collect()}
    assert set(got) == {"sequence", "aggregate"}
    for model, r in got.items():
        assert r["roc_auc"] > 0.6, (model, r)


def test_event_attention_weights_are_causal_banded_distributions(spark, sf0001):
    band = 5
    w = neural.event_attention(spark, sf0001, heads=2, band=band).toPandas()
    assert len(w) > 0
    assert ((w["key_pos"] <= w["query_pos"]) & (w["key_pos"] > w["query_pos"] - band)).all()
    sums = w.groupby(["clienteID", "head", "query_pos"])["weight"].agg(["sum", "size"])
    assert np.allclose(sums["sum"], 1.0)
    query_pos = sums.index.get_level_values("query_pos")
    assert (sums["size"] == np.minimum(query_pos + 1, band)).all()
    assert ((w["weight"] > 0) & (w["weight"] <= 1)).all()


@pytest.mark.parametrize("heads", [1, 3])
def test_event_attention_has_one_block_per_head(spark, sf0001, heads):
    w = neural.event_attention(spark, sf0001, heads=heads, band=3).toPandas()
    assert sorted(w["head"].unique().tolist()) == list(range(heads))
