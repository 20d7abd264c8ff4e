"""The retention contact list ranks everybody who has not churned."""

from __future__ import annotations

from eventrisk.plans.churn import churn_contact_list
from tests.tables import write_rows


def subscriber(i, churn):
    return (f"{i:04d}-X", "F", 0, i % 70, "monthly" if churn == "Yes" else "yearly", "card", "dsl", 20.0 + i % 9, "n/a" if i % 11 == 0 else str(20.0 * i), churn)


def test_contact_list_ranks_by_score_then_key(spark, tmp_path):
    rows = [subscriber(i, "Yes" if i % 3 == 0 else None if i % 10 == 1 else "No") for i in range(90)]
    write_rows(spark, str(tmp_path), "churn_snapshot", rows)
    out = str(tmp_path / "out")
    got = churn_contact_list(spark, str(tmp_path), trees=5, out_dir=out).collect()
    assert sorted(r["customerID"] for r in got) == [r[0] for r in rows]
    assert all(r["score"] is not None and (r["contact_rank"] is None) == (r["churn"] == 1) for r in got)
    contact = sorted((r for r in got if r["contact_rank"]), key=lambda r: (-r["score"], r["customerID"]))
    assert [r["contact_rank"] for r in contact] == list(range(1, len(contact) + 1))
    assert spark.read.parquet(f"{out}/contact_list").count() == len(contact)


def test_scores_without_any_churner(spark, tmp_path):
    write_rows(spark, str(tmp_path), "churn_snapshot", [subscriber(i, "No") for i in range(1, 4)])
    assert all(0 < r["score"] < 0.5 for r in churn_contact_list(spark, str(tmp_path)).collect())
