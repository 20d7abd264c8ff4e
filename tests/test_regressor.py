"""The regression network: gradients against finite differences, and fits on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from eventrisk.operators.regressor import Network, fit_regressor, summed_gradient

NETWORKS = [Network(2, (5, 3)), Network(2, (4, 4), 0.01), Network(2, (6, 6), 0.0, True), Network(2, (4, 4, 4), 0.01, True)]


def _error(net, layers, x, y):
    return net.gradient(layers, x, y)[1]


@pytest.mark.parametrize("net", NETWORKS)
def test_gradients_equal_finite_differences(net):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(20, 2)), rng.normal(size=20)
    layers = [w + rng.normal(0, 0.1, w.shape) for w in net.initial(1)]
    grads, _, _ = net.gradient(layers, x, y)
    for layer, grad in zip(layers, grads):
        for at in np.ndindex(layer.shape):
            kept, step = layer[at], 1e-6
            layer[at] = kept + step
            above = _error(net, layers, x, y)
            layer[at] = kept - step
            below = _error(net, layers, x, y)
            layer[at] = kept
            assert grad[at] == pytest.approx((above - below) / (2 * step), rel=1e-4, abs=1e-5)


def test_a_residual_block_adds_its_normalised_layer_to_its_input():
    net = Network(1, (2,), 0.0, True)
    # x = 3 projects to h = (3, 1), which normalises to (1, -1); the block adds relu(2 * 1, -1) = (2, 0), and 5 + 1 is read out.
    layers = [np.array([[1.0, 0.0], [0.0, 1.0]]), np.array([[2.0, 0.0], [0.0, 1.0], [0.0, 0.0]]), np.array([[1.0], [1.0], [0.0]])]
    _, error, live = net.gradient(layers, np.array([[3.0]]), np.array([4.0]))
    assert error == pytest.approx(4.0, abs=1e-3) and live.tolist() == [1, 0]


def test_partitions_add_up_to_the_gradient_of_all_rows(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(200, 3))
    net = NETWORKS[2]
    layers = net.initial(7)
    df = spark.createDataFrame(rows.tolist(), "a double, b double, y double").repartition(7)
    grads, error, live, n = summed_gradient(df, ["a", "b"], "y", net, layers)
    expected = net.gradient(layers, rows[:, :2], rows[:, 2])
    assert n == 200 and error == pytest.approx(expected[1]) and live.tolist() == expected[2].tolist()
    for got, want in zip(grads, expected[0]):
        np.testing.assert_allclose(got, want, atol=1e-9)


@pytest.mark.parametrize("net", [Network(2, (16, 16)), NETWORKS[2]])
def test_the_network_learns_a_curve_no_line_fits(spark, net):
    x = np.linspace(-1.5, 1.5, 120)
    df = spark.createDataFrame([(float(v), 1.0, abs(float(v))) for v in x], "a double, b double, y double").coalesce(2).cache()
    _, history = fit_regressor(df, ["a", "b"], "y", net, epochs=60, rate=0.05)
    assert [h[0] for h in history] == list(range(1, 61))
    assert history[-1][1] < 0.5 * float(np.var(np.abs(x)))  # the best line leaves all of the variance
    assert all(0 < h[2] <= sum(net.hidden) for h in history)


def test_a_table_without_rows_gives_no_epochs(spark):
    layers, history = fit_regressor(spark.createDataFrame([], "a double, b double, y double"), ["a", "b"], "y", NETWORKS[0], 3, 0.1)
    assert history == [] and len(layers) == 3


def test_residual_blocks_need_one_width():
    with pytest.raises(ValueError):
        Network(2, (4, 5), residual=True)


def test_the_network_gets_few_rows_at_a_time(spark):
    class Noted(Network):
        """Counts the calls with many rows as its error."""

        def gradient(self, layers, x, y):
            grads, _, live = super().gradient(layers, x, y)
            return grads, float(len(x) > 2048), live

    net = Noted(1, (2,))
    df = spark.range(0, 9000, 1, 1).select(F.col("id").cast("double").alias("x"), F.lit(1.0).alias("y"))
    _, large_calls, _, rows = summed_gradient(df, ["x"], "y", net, net.initial(1))
    assert (large_calls, rows) == (0.0, 9000)
