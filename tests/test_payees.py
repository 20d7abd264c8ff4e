"""Payee jobs against plain computations over small tables."""

from __future__ import annotations

import math

from eventrisk.plans.payees import apply_day, payee_age_rule, payee_history_summary, payee_states
from tests.tables import write_rows


def transfer(tx_id, step, payee, amount=100.0, kind="TRANSFER", fraud=0):
    return (tx_id, step, kind, amount, "C1", 0.0, 0.0, payee, 0.0, 0.0, fraud, 0)


def test_payee_is_young_for_exactly_720_hours(spark, tmp_path):
    rows = [transfer(1, 19, "A", fraud=1), transfer(2, 20, "A"), transfer(3, 700, "B", kind="PAYMENT")]
    write_rows(spark, str(tmp_path), "transfers", rows + rows[:1])
    write_rows(spark, str(tmp_path), "payee_registry", [(1, "A", -700), (2, "A", 5), (3, "A", None)])
    got = {r["type"]: r.asDict() for r in payee_age_rule(spark, str(tmp_path)).collect()}
    assert got["TRANSFER"] == {"type": "TRANSFER", "rows": 2, "hits": 1, "frauds": 1, "true_positives": 1, "precision": 1.0, "recall": 1.0, "fpr": 0.0}
    assert (got["PAYMENT"]["hits"], got["PAYMENT"]["recall"]) == (1, 0.0)


def test_applying_days_in_turn_equals_one_pass_and_a_repeat_changes_nothing(spark, tmp_path):
    days = {1: [transfer(i, 1 + i, "A", float(i)) for i in range(20)] + [transfer(50, 3, "B")],
            2: [transfer(60 + i, 30, "A", 1.0) for i in range(3)] + [transfer(70, 31, "C")]}
    write_rows(spark, str(tmp_path), "transfers", days[1], days[2])
    whole = spark.read.parquet(str(tmp_path / "transfers.parquet"))
    state_dir = str(tmp_path / "states")
    for day in (1, 2, 2, 1):
        got = apply_day(spark, state_dir, day, whole.where(f"ceil(step / 24) = {day}"))
    assert sorted(got.collect()) == sorted(payee_states(whole).collect())
    assert [r["tx_id"] for r in got.where("name_dest = 'A'").first()["recent"]] == [*range(10, 20), 60, 61, 62]


def test_history_summary_equals_attention_computed_by_hand(spark, tmp_path):
    rows = [transfer(i, 5 * i + i % 3, "A", 900.0 * i, "CASH_OUT" if i % 4 else "TRANSFER") for i in range(30)] + [transfer(99, 7, "B", 1e9)]
    write_rows(spark, str(tmp_path), "transfers", rows)
    got = {r["tx_id"]: r for r in payee_history_summary(spark, str(tmp_path), (1.0, 0.5, 0.0, 2.0)).collect()}
    assert len(got) == len(rows)
    for last, row in enumerate(rows):
        history = [r for r in rows[: last + 1] if r[7] == row[7]]
        gaps = [0, *[b[1] - a[1] for a, b in zip(history, history[1:])]]
        x = []
        for p, (r, gap) in enumerate(list(zip(history, gaps))[-13:]):
            base = (min(r[3] / 10000, 1), float(r[2] == "TRANSFER"), 0, 0)
            place = (math.sin(p), math.cos(p), math.sin(p / 100), math.cos(p / 100))
            x.append([b + s + w * gap / 720 for b, s, w in zip(base, place, (1.0, 0.5, 0.0, 2.0))])
        e = [math.exp(sum(a * b for a, b in zip(x[-1], v)) / 2) for v in x]
        weights = [v / sum(e) for v in e]
        summary = [sum(w * v[k] for w, v in zip(weights, x)) for k in range(4)]
        out = got[row[0]]
        assert out["length"] == len(x)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip([*out["weights"], *out["summary"]], [*weights, *summary], strict=True))
