"""Exact quantiles and calibrated scores against plain computations.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from eventrisk.operators.quantiles import exact_median, exact_quantiles
from eventrisk.plans.calibration import calibrated_scores
from tests.tables import write_rows


def test_quantiles_equal_a_sort(spark):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(3, 2, 30_000).tolist(), "ties": [float(x) for x in rng.integers(0, 4, 5000)], "same": [2.5] * 999, "one": [7.0],
        "two": [1.0, 2.0], None: [3.0, 5.0, 4.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [("nothing", None)]
    shares = [0.0, 0.25, 0.5, 0.99, 1.0]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", shares).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g] == pytest.approx(np.percentile(values, [100 * p for p in shares]).tolist(), rel=1e-12)
    assert exact_median(df.where("g = 'two'"), "v") == 1.5 and exact_median(df.where("g = 'nothing'"), "v") is None


def rising_curve(points: dict[float, list[int]]) -> dict[float, float]:
    """Pools neighbouring scores until the shares of fraud never fall."""
    pools = []
    for score in sorted(points):
        pools.append([[score], sum(points[score]), len(points[score])])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return {s: frauds / rows for scores, frauds, rows in pools for s in scores}


def test_calibration_is_the_best_rising_curve(spark, tmp_path):
    rng = np.random.default_rng(2)
    events, log, points = [], [], {}
    for k in range(600):
        score = round(float(rng.random()), 1)
        fraud, split = int(rng.random() < score**2), ["val", "test"][k % 2]
        events.append((k, f"c{k % 9}", dt.datetime(2024, 3, 1), "pos", "m", 1.0, 1.0, 1.0, fraud))
        log.append((k, "m1", split, 0.0, score if split == "val" else score * 1.2 - 0.05))
        log.append((k, "never validated", "test", 0.0, score))
        if split == "val":
            points.setdefault(score, []).append(fraud)
    log += [log[0], (1, "m2", "val", 0.0, math.nan)]
    write_rows(spark, str(tmp_path), "card_events", events)
    write_rows(spark, str(tmp_path), "score_log", log)
    got = calibrated_scores(spark, str(tmp_path), out_dir=str(tmp_path / "curves")).collect()
    curve = rising_curve(points)
    assert len(got) == 1200
    for r in got:
        expected = None if r.model != "m1" else float(np.interp(r.score, sorted(curve), [curve[s] for s in sorted(curve)]))
        assert r.probability == (None if expected is None else pytest.approx(expected))
    assert spark.read.parquet(str(tmp_path / "curves" / "curves")).count() == 1
