"""Blocked history scans give exactly the results of one window over each payee."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventrisk.operators.history import velocity_columns, velocity_features
from eventrisk.operators.spec import TRANSFER_SPEC
from eventrisk.plans.transfers import modelled_transfers
from tests.tables import write_rows

COLS = ["tx_id", "gap", "prior_count", "prior_max", "recent_count", "signal", "prior_sum", "recent_sum"]


@pytest.fixture(scope="module")
def transfers(spark, data_root):
    """All columns of the larger table, in which one payee receives a tenth of the rows."""
    return modelled_transfers(spark, os.path.join(data_root, "sf0.1")).withColumn("extra", F.lit("x"))


@pytest.mark.parametrize("width", [24, 5])
def test_velocity_equals_one_window_per_payee(transfers, width):
    plain = transfers.withColumns(velocity_columns(TRANSFER_SPEC)).select(*COLS)
    cut = velocity_features(transfers, TRANSFER_SPEC, width=width).select(*COLS)
    both = plain.join(cut.toDF(*[f"{c}_cut" for c in COLS]), F.col("tx_id") == F.col("tx_id_cut"), "full")
    same = [F.col(c).eqNullSafe(F.col(f"{c}_cut")) for c in COLS[:6]]
    same += [F.abs(F.col(c) - F.col(f"{c}_cut")) <= 1e-9 * F.greatest(F.abs(c), F.lit(1.0)) for c in COLS[6:]]
    wrong = F.lit(False)
    for s in same:
        wrong = wrong | ~F.coalesce(s, F.lit(False))
    assert both.where(wrong).count() == 0
    assert plain.count() == both.count()


def test_history_is_read_once_and_rows_without_a_step_count_only_as_earlier_ones(spark, tmp_path):
    """Made-up transfers: one comes twice, one has no step and one no payee."""
    made = [(1, None, 5.0, "a"), (2, 1, 7.0, "a"), (2, 1, 7.0, "a"), (3, 30, 2.0, "a"), (4, 1, 1.0, "b"), (5, 1, 1.0, None)]
    rows = [(tx, step, "TRANSFER", amount, "x", 0.0, 0.0, payee, 0.0, 0.0, 0, 0) for tx, step, amount, payee in made]
    write_rows(spark, str(tmp_path), "transfers", rows)
    found = velocity_features(modelled_transfers(spark, str(tmp_path)), TRANSFER_SPEC)
    assert sorted((r.tx_id, r.prior_count, r.prior_sum) for r in found.collect()) == [(2, 1, 5.0), (3, 2, 12.0), (4, 0, 0.0)]
    ran = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1
