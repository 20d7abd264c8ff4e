"""Attention over long sequences works on few rows at a time.  All rows are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd

from eventrisk.operators import neural as N
from eventrisk.plans import neural
from eventrisk.plans.neural import _score_sequences


def test_large_batches_are_cut_into_slices_without_loss():
    batches = [pd.DataFrame({"k": range(start, start + n)}) for start, n in ((0, 1000), (1000, 0), (1000, 5))]
    slices = list(N.sliced(batches, 300))
    assert max(map(len, slices)) == 300
    assert pd.concat(slices)["k"].tolist() == list(range(1005))


class OneBatch:
    """Stands for a table, and runs what maps its rows here, on all of them in one batch."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows

    def select(self, *cols):
        return self

    def mapInPandas(self, run, schema):
        return pd.concat(run([self.rows]))


def few_rows_only(monkeypatch, name: str):
    """Makes a function of the attention module refuse more rows than a slice holds; returns the function as it was."""
    whole = getattr(N, name)

    def checked(x, *rest):
        assert len(x) <= N.SLICE_ROWS
        return whole(x, *rest)

    monkeypatch.setattr(N, name, checked)
    return whole


def test_scoring_sees_few_rows_at_once_and_scores_all(monkeypatch):
    length, f = 3, 5
    w = N.seeded_weights(N.encoder_shapes(f, 4, 8))
    encode = few_rows_only(monkeypatch, "encode_sequences")
    rows = pd.DataFrame({"k": [str(i) for i in range(2 * N.SLICE_ROWS + 1)]})
    rows["_x"], rows["_m"] = [[i / 100] * (length * f) for i in range(len(rows))], [[0, 1, 1]] * len(rows)
    scored = _score_sequences(OneBatch(rows), "k", "made up", f, length, w, 2)
    logit, *_ = encode(np.stack(rows["_x"]).reshape(-1, length, f), np.stack(rows["_m"]).astype(bool), w, 2)
    assert scored["key"].tolist() == rows["k"].tolist()
    assert np.allclose(scored["logit"], logit)


def test_feature_attention_sees_few_rows_at_once(spark, monkeypatch):
    few_rows_only(monkeypatch, "multi_head_attention")
    n = 2 * N.SLICE_ROWS + 1
    rows = pd.DataFrame({"row_hash": [str(i) for i in range(n)], "split": "test", "Class": 0, "x": [[i / n] * 30 for i in range(n)]})
    monkeypatch.setattr(neural, "prepared_rows", lambda *_: OneBatch(rows))
    scored = neural.creditcard_feature_attention(spark, "")
    assert scored["row_hash"].tolist() == rows["row_hash"].tolist()
    assert scored["attention"].map(len).eq(30).all()
