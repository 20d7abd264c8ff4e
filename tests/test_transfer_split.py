"""Payees are split from the table itself, not from features that take several windows to compute."""

from __future__ import annotations

from eventrisk.plans import transfers


def test_payees_are_split_without_computing_features(spark, sf001, monkeypatch):
    plans = []

    def noted(df, entity, population=None):
        plans.append((df if population is None else population)._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(transfers, "split_entities", noted)
    transfers.transfer_features(spark, sf001)
    assert len(plans) == 1 and "Window" not in plans[0]
