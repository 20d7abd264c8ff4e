"""Jobs without reference SQL, checked against pandas and NumPy on small tables the tests build, or on exact properties.

All rows here are made up for the tests unless they are read from the shared test tables.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from eventrisk.plans import anon, cards, transfers
from eventrisk.sources.tables import ALL_ANON_COLUMNS, ANON_FEATURES
from tests.tables import write_rows


def _transfer_rows():
    rows = [
        (1, 1, "TRANSFER", 9500.0, "C1", 9500.0, 0.0, "C0000000777", 0.0, 9500.0, 0, 0),
        (2, 1, "CASH_OUT", 9500.0, "C2", 9500.0, 0.0, "C0000000777", None, None, 1, 0),
        (3, 2, "PAYMENT", 12.5, "C3", 100.0, 87.5, "M0000000001", 0.0, 0.0, 0, 0),
        (4, 700, "CASH_IN", 2.0e7, "C4", 0.0, 2.0e7, "C0000000009", 5.0, None, 0, 1),
        (5, 3, "DEBIT", 0.0, "C5", 0.0, 0.0, "C0000000009", 0.0, 0.0, 0, 0),
    ]
    return rows + [rows[1], rows[1]]  # repeats are counted by the profile


def test_table_profile_matches_pandas(spark, tmp_path):
    root = str(tmp_path)
    rows = _transfer_rows()
    write_rows(spark, root, "transfers", rows)
    got = {r["column"]: r.asDict() for r in transfers.table_profile(spark, root).collect()}
    pdf = pd.DataFrame(rows, columns=["tx_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
                                      "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"])
    assert list(got) == list(pdf.columns)
    for c in pdf.columns:
        col = pdf[c]
        r = got[c]
        assert r["rows"] == len(pdf)
        assert r["nulls"] == int(col.isna().sum()), c
        assert r["distinct"] == col.dropna().nunique(), c
        if col.dtype == object:
            assert (r["min_value"], r["max_value"]) == (col.dropna().min(), col.dropna().max()), c
        else:
            assert float(r["min_value"]) == col.min() and float(r["max_value"]) == col.max(), c


def _anon_rows(n_neg=12, n_pos=3, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_neg + n_pos):
        cls = int(i >= n_neg)
        v = rng.normal(size=28) * np.linspace(3.0, 0.2, 28) + (2.0 * cls)
        rows.append((float(i * 17), *[float(x) for x in v], float(round(rng.uniform(0, 500), 2)), cls))
    return rows + [rows[0], rows[-1]]  # exact repeats


def test_negative_sample_keeps_every_positive_and_a_nested_hash_sample(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = _anon_rows()
    write_rows(spark, root, "anon_card_tx", rows)
    distinct = set(rows)
    pos = {r for r in distinct if r[-1] == 1}
    neg = {r for r in distinct if r[-1] == 0}

    runs = iter(range(100))

    def run(n):
        out_dir = str(tmp_path / f"run{next(runs)}")
        out = [tuple(r) for r in anon.negative_sample(spark, root, n=n, out_dir=out_dir).collect()]
        assert len(out) == len(set(out))
        return set(out)

    small, large, everything = run(4), run(7), run(100)
    for got, n in ((small, 4), (large, 7), (everything, 100)):
        assert {r for r in got if r[-1] == 1} == pos
        assert len({r for r in got if r[-1] == 0}) == min(n, len(neg))
        assert got <= distinct
    assert small <= large <= everything
    assert everything == distinct
    assert run(4) == small


def test_pca_projection_matches_numpy(spark, tmp_path):
    root = str(tmp_path)
    rows = _anon_rows(n_neg=40, n_pos=5)
    write_rows(spark, root, "anon_card_tx", rows)
    got = pd.DataFrame([r.asDict() for r in anon.pca_projection(spark, root).collect()])
    distinct = pd.DataFrame(sorted(set(rows)), columns=ALL_ANON_COLUMNS)
    assert len(got) == len(distinct)
    cols = [*ANON_FEATURES, "Amount"]
    x = distinct[cols].to_numpy()
    centred = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(centred, full_matrices=False)
    expected = centred @ vt[:2].T
    merged = got.merge(distinct.assign(e1=expected[:, 0], e2=expected[:, 1]), on=ALL_ANON_COLUMNS)
    assert len(merged) == len(distinct)
    for a, b in (("pc1", "e1"), ("pc2", "e2")):
        sign = np.sign(np.dot(merged[a], merged[b]))
        assert np.allclose(merged[a] * sign, merged[b], atol=1e-6), a


def _card(event_id, client, ts, valor, fraud=0):
    return (event_id, client, ts, "compra", "loja", valor, 1000.0, 1000.0 - valor, fraud)


def test_customer_timeline_matches_pandas(spark, tmp_path):
    t0 = datetime(2024, 3, 1, 8, 0, 0)
    rows = [
        _card(3, "CL1", t0 + timedelta(hours=5), 3.0),
        _card(1, "CL1", t0, 250.0),
        _card(2, "CL1", t0 + timedelta(hours=5), 4.0),  # same instant as event 3: event_id orders them
        _card(4, "CL1", t0 + timedelta(hours=5, minutes=40), 1500.0, 1),
        _card(5, "CL2", t0, 10.0),  # exactly 10 is not a micro purchase
        _card(6, " CL2", t0 + timedelta(seconds=90, microseconds=5), 9.99),
        _card(7, "CL3", t0, 1.0),
        _card(8, None, t0, 1.0),
    ]
    rows.append(rows[0])
    root = str(tmp_path)
    write_rows(spark, root, "card_events", rows)
    got = [r.asDict() for r in cards.customer_timeline(spark, root, ["CL1", "CL2"]).collect()]
    pdf = pd.DataFrame(list(dict.fromkeys(rows)), columns=["event_id", "clienteID", "timestamp", "tipo", "merchant", "valor", "a", "b", "isFraud"])
    pdf = pdf[pdf["clienteID"].notna()].assign(clienteID=lambda d: d["clienteID"].str.strip())
    pdf = pdf[pdf["clienteID"].isin(["CL1", "CL2"])].sort_values(["clienteID", "timestamp", "event_id"])
    assert len(got) == len(pdf)
    by_id = {r["event_id"]: r for r in got}
    for cid, g in pdf.groupby("clienteID"):
        gaps = g["timestamp"].diff().dt.total_seconds().tolist()
        for pos, (row, gap) in enumerate(zip(g.itertuples(), gaps), start=1):
            r = by_id[row.event_id]
            assert r["clienteID"] == cid and r["position"] == pos
            assert (r["gap_seconds"] is None) if pos == 1 else r["gap_seconds"] == pytest.approx(gap)
            assert r["min_valor"] == g["valor"].min() and r["max_valor"] == g["valor"].max()
            assert r["micro_count"] == int((g["valor"] < 10).sum())


def test_approx_payee_quantiles_stay_within_the_rank_error(spark, sf001):
    got = {(r["measure"], r["q"]): r["value"] for r in transfers.approx_payee_quantiles(spark, sf001).collect()}
    t = pd.read_parquet(os.path.join(sf001, "transfers.parquet")).drop_duplicates("tx_id")
    values = {"rows_per_payee": np.sort(t.groupby("nameDest").size().to_numpy().astype(float)), "amount": np.sort(t["amount"].to_numpy())}
    err = 1.0 / 10000 + 1.0 / min(len(v) for v in values.values())
    assert len(got) == 2 * len(transfers.CENSUS_QS)
    for (measure, q), v in got.items():
        x = values[measure]
        below = np.searchsorted(x, v, "left") / len(x)
        at_or_below = np.searchsorted(x, v, "right") / len(x)
        assert below - err <= q <= at_or_below + err, (measure, q, v)


def test_creditcard_prep_splits_are_disjoint_complete_and_stratified(spark, sf001, tmp_path):
    got = anon.creditcard_prep(spark, sf001, out_dir=str(tmp_path / "prep")).toPandas()
    d = pd.read_parquet(os.path.join(sf001, "anon_card_tx.parquet")).drop_duplicates()
    assert len(got) == len(d) and got["row_hash"].is_unique
    for cls, g in got.groupby("Class"):
        n = int((d["Class"] == cls).sum())
        sizes = g["split"].value_counts().to_dict()
        assert sizes.get("train", 0) == (n * 7) // 10 and sizes.get("val", 0) == (n * 3) // 20, (cls, sizes)
    train = got[got["split"] == "train"]
    assert train["amount_z"].mean() == pytest.approx(0.0, abs=1e-9)
    assert train["amount_z"].std(ddof=0) == pytest.approx(1.0, rel=1e-9)
    clusters = anon.positive_clusters(spark, sf001).toPandas()
    assert clusters["size"].sum() == int((train["Class"] == 1).sum())
    assert len(clusters) <= 3
