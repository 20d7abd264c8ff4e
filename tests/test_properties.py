"""Properties that make the features safe to train on: no look-ahead, and splits that do not depend on layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventrisk.operators.history import velocity_features
from eventrisk.operators.spec import TRANSFER_SPEC
from eventrisk.operators.split import split_entities
from eventrisk.plans.transfers import modelled_transfers

FEATURES = ["tx_id", "gap", "prior_count", "prior_sum", "prior_max", "recent_sum", "recent_count", "signal"]


def _features(df, **kw):
    return {r["tx_id"]: tuple(r) for r in velocity_features(df, TRANSFER_SPEC, **kw).select(*FEATURES).collect()}


def _same(a, b):
    """Equal, except that running sums (prior_sum, recent_sum) may differ in the last bits of a double.

    Amounts are added block by block, so the order of additions can change.
    """
    sums = {FEATURES.index("prior_sum"), FEATURES.index("recent_sum")}
    for i, (x, y) in enumerate(zip(a, b)):
        if i in sums:
            if abs(x - y) > 1e-9 * max(1.0, abs(x)):
                return False
        elif x != y:
            return False
    return True


def test_later_events_never_change_earlier_features(spark, sf001):
    """Features of rows up to a step are the same whether or not the later rows exist, for wide and narrow blocks."""
    t = modelled_transfers(spark, sf001)
    cut = 400
    for kw in ({"width": 24}, {"width": 5}):
        whole = _features(t, **kw)
        early = _features(t.where(F.col("step") <= cut), **kw)
        assert len(early) > 0 and len(early) < len(whole)
        assert all(_same(whole[k], v) for k, v in early.items())


def test_entity_splits_do_not_depend_on_partitioning(spark, sf001):
    t = modelled_transfers(spark, sf001).select("tx_id", "nameDest", "isFraud")
    layouts = [t.repartition(1), t.repartition(7, "tx_id"), t.repartition(13, "nameDest")]
    results = [{r["tx_id"]: r["split"] for r in split_entities(x, "nameDest").collect()} for x in layouts]
    assert results[0] == results[1] == results[2]
    stratified = [{r["tx_id"]: r["split"] for r in split_entities(x, "nameDest", label="isFraud").collect()} for x in layouts]
    assert stratified[0] == stratified[1] == stratified[2]
    per_payee = {}
    for tx_id, split in results[0].items():
        per_payee.setdefault(split, set()).add(tx_id)
    assert set(per_payee) == {"train", "val", "test"}
    payee_of = {r["tx_id"]: r["nameDest"] for r in t.collect()}
    owners = {}
    for tx_id, split in results[0].items():
        owners.setdefault(payee_of[tx_id], set()).add(split)
    assert all(len(s) == 1 for s in owners.values())
