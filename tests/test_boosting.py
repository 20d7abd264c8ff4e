"""Boosting rounds are chosen by validation average precision.  All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from eventrisk.operators.boosting import chosen_round


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    total, found = 0.0, labels.sum()
    for s in np.unique(scores[labels == 1]):
        above = scores >= s
        total += labels[scores == s].sum() * labels[above].sum() / above.sum()
    return total / found


def test_rounds_without_gain():
    rising = [k / 100 for k in range(50)]
    assert chosen_round(rising, 30) == (50, False)
    assert chosen_round([*rising, *[0.2] * 29], 30) == (50, False)
    assert chosen_round([*rising, *[0.49] * 30, 0.9], 30) == (50, True)
    assert chosen_round([0.0] * 40, 30) == (1, True)
