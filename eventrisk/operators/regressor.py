"""A small regression network fitted by full-batch gradient descent.

In each epoch every partition adds up the gradient of its rows and Spark adds up the partitions, so the driver
receives one number per parameter, however many rows and partitions there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrisk.operators.neural import LN_EPS, layer_norm

_ROWS = 1024  # rows whose layers fit a core's own cache


def layer_norm_gradient(x: np.ndarray, upstream: np.ndarray) -> np.ndarray:
    """What a loss gains per unit of ``x``, given what it gains per unit of ``layer_norm(x)``."""
    y = layer_norm(x)
    centred = upstream - upstream.mean(axis=-1, keepdims=True) - y * (upstream * y).mean(axis=-1, keepdims=True)
    return centred / np.sqrt(x.var(axis=-1, keepdims=True) + LN_EPS)


@dataclass(frozen=True)
class Network:
    """Layers of the given widths with one output; ``slope`` is that of the activation below zero.

    With ``residual``, the inputs are first projected to the common width, and each hidden layer becomes a block
    ``h + act(norm(h) W + b)``.  A layer is one matrix whose last row is the bias.
    """

    inputs: int
    hidden: tuple[int, ...]
    slope: float = 0.0
    residual: bool = False

    def __post_init__(self):
        if not self.hidden or self.residual and len(set(self.hidden)) > 1:
            raise ValueError("a network needs hidden layers, and residual blocks need the same width throughout")

    def initial(self, seed: int) -> list[np.ndarray]:
        """He initialisation: normal weights of variance 2 / inputs, no bias."""
        rng = np.random.default_rng(seed)
        sizes = [self.inputs, *(self.hidden[:1] if self.residual else ()), *self.hidden, 1]
        return [np.vstack([rng.normal(0, math.sqrt(2.0 / a), (a, b)), np.zeros((1, b))]) for a, b in zip(sizes, sizes[1:])]

    def gradient(self, layers: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[list[np.ndarray], float, np.ndarray]:
        """Over all rows: the gradient of the summed squared error, that error, and the rows that each hidden unit is positive for."""
        first, last, ones = int(self.residual), len(layers) - 1, np.ones(len(x))
        h, seen, live = x, [], []
        for i, w in enumerate(layers):
            active = first <= i < last
            fed = layer_norm(h) if active and self.residual else h
            out, gain = fed @ w[:-1], None
            out += w[-1]
            if active:
                gain = (out > 0).astype(float)
                live.append(ones @ gain)
                if self.slope:
                    gain = self.slope + (1 - self.slope) * gain
                out *= gain
            seen.append((h, fed, gain))
            h = h + out if active and self.residual else out
        error = h - y[:, None]
        grads, upstream = [], 2 * error
        for i in range(last, -1, -1):
            h, fed, gain = seen[i]
            dz = upstream if gain is None else upstream * gain
            grads.append(np.vstack([fed.T @ dz, ones @ dz]))
            if i:  # nothing learns from the inputs' own gradient
                back = dz @ layers[i][:-1].T
                upstream = upstream + layer_norm_gradient(h, back) if gain is not None and self.residual else back
        return grads[::-1], float((error ** 2).sum()), np.concatenate(live)


def summed_gradient(df: DataFrame, features: list[str], target: str, net: Network, layers: list[np.ndarray]) -> tuple[list[np.ndarray], float, np.ndarray, int]:
    """``Network.gradient`` over all rows of a table, and their number."""

    def partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for rows in batches:
            x, y = rows[features].to_numpy(float), rows[target].to_numpy(float)
            for start in range(0, len(rows), _ROWS):
                part = slice(start, start + _ROWS)
                grads, error, live = net.gradient(layers, x[part], y[part])
                total = total + np.concatenate([*(g.ravel() for g in grads), live, [error, len(y[part])]])
        if np.ndim(total):
            yield pd.DataFrame({"slot": np.arange(len(total)), "total": total})

    sums = df.select(*features, target).mapInPandas(partition_sums, "slot int, total double").groupBy("slot").agg(F.sum("total").alias("total"))
    flat = sums.toPandas().sort_values("slot")["total"].to_numpy()
    if not len(flat):
        return [np.zeros_like(w) for w in layers], 0.0, np.zeros(sum(net.hidden)), 0
    *grads, rest = np.split(flat, np.cumsum([w.size for w in layers]))
    return [g.reshape(w.shape) for g, w in zip(grads, layers)], float(rest[-2]), rest[:-2], int(rest[-1])


def fit_regressor(
    df: DataFrame, features: list[str], target: str, net: Network, epochs: int, rate: float, seed: int = 42
) -> tuple[list[np.ndarray], list[tuple[int, float, int]]]:
    """Fitted layers, and per epoch its number, the mean squared error before its step and the live hidden units.

    A unit is live if it is positive for at least one row.  Mean gradients are clipped to [-1, 1] number by number.
    Rows must hold no nulls; a table without rows gives the initial layers and no epochs.
    """
    layers, history = net.initial(seed), []
    for epoch in range(1, epochs + 1):
        grads, error, live, n = summed_gradient(df, features, target, net, layers)
        if not n:
            break
        history.append((epoch, error / n, int((live > 0).sum())))
        layers = [w - rate * np.clip(g / n, -1, 1) for w, g in zip(layers, grads)]
    return layers, history
