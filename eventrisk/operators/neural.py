"""Batch inference of small attention models over event tables.

Weights are small arrays (at most a few hundred thousand numbers), either
supplied by the caller or drawn from a seeded generator, and travel to the
executors inside the task closure.  Dense algebra runs in NumPy on Arrow
batches (``mapInPandas``); Spark partitions and shuffles the rows, and no
batch ever holds more than one partition's sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

LN_EPS = 1e-5
SLICE_ROWS = 256


def sliced(batches: Iterable[pd.DataFrame], rows: int = SLICE_ROWS) -> Iterator[pd.DataFrame]:
    """The batches in slices of at most ``rows`` rows, since attention takes memory for each pair of a row's positions."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def seeded_weights(shapes: dict[str, tuple[int, ...]], seed: int = 42, scale: str = "xavier") -> dict[str, np.ndarray]:
    """Deterministic weights for the given shapes (biases and norms start at 0 and 1)."""
    rng = np.random.default_rng(seed)
    out = {}
    for name, shape in sorted(shapes.items()):
        if name.endswith("_b") or name.endswith("_beta"):
            out[name] = np.zeros(shape)
        elif name.endswith("_gamma"):
            out[name] = np.ones(shape)
        else:
            fan_in = shape[0] if len(shape) > 1 else 1
            fan_out = shape[-1]
            std = math.sqrt(2.0 / (fan_in + fan_out)) if scale == "xavier" else math.sqrt(2.0 / fan_in)
            out[name] = rng.normal(0.0, std, shape)
    return out


def chosen_weights(shapes: dict[str, tuple[int, ...]], supplied: dict[str, np.ndarray] | None, seed: int) -> dict[str, np.ndarray]:
    """The supplied arrays, all of which must be there in their shapes, or seeded ones if none are supplied."""
    if supplied is None:
        return seeded_weights(shapes, seed)
    for name, shape in shapes.items():
        if name not in supplied or supplied[name].shape != tuple(shape):
            raise ValueError(f"weight array {name!r} is missing or not of shape {tuple(shape)}")
    return supplied


def layer_norm(x: np.ndarray, gamma: np.ndarray | None = None, beta: np.ndarray | None = None, eps: float = LN_EPS) -> np.ndarray:
    mu = x.mean(axis=-1, keepdims=True)
    var = x.var(axis=-1, keepdims=True)
    y = (x - mu) / np.sqrt(var + eps)
    if gamma is not None:
        y = y * gamma + beta
    return y


def softmax(x: np.ndarray, mask: np.ndarray | None = None, axis: int = -1) -> np.ndarray:
    """Softmax with masked positions (mask False) given zero weight; an all-masked row stays all zero."""
    if mask is not None:
        x = np.where(mask, x, -np.inf)
    m = np.max(x, axis=axis, keepdims=True)
    m = np.where(np.isfinite(m), m, 0.0)
    e = np.exp(x - m)
    if mask is not None:
        e = np.where(mask, e, 0.0)
    s = e.sum(axis=axis, keepdims=True)
    return np.divide(e, s, out=np.zeros_like(e), where=s > 0)


_STEPS, _FURTHEST = 1024, 9  # grid points per unit, and where the distribution function is 0 or 1 in double precision


@lru_cache(1)
def _normal_grid() -> tuple[np.ndarray, np.ndarray]:
    """The standard normal distribution function and its density on a grid."""
    x = np.arange(-_FURTHEST * _STEPS, _FURTHEST * _STEPS + 1) / _STEPS
    share = np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) for v in x.tolist()])
    return share, np.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def gelu(x: np.ndarray) -> np.ndarray:
    """x times the standard normal distribution function at x, by its Taylor series at the nearest grid point, to about 1e-14."""
    share, density = _normal_grid()
    steps = np.clip(x, -_FURTHEST, _FURTHEST) * _STEPS
    near = np.rint(steps)
    k = np.fmax(near + _FURTHEST * _STEPS, 0).astype(int)  # 0 for NaN, which the rest passes on
    off, near = (steps - near) / _STEPS, near / _STEPS
    return x * (share[k] + density[k] * off * (1 - off * (near / 2 - off * (near * near - 1) / 6)))


def sinusoid_table(length: int, dim: int) -> np.ndarray:
    """sin at even and cos at odd dimensions of pos / 10000^(2i/dim)."""
    pos = np.arange(length)[:, None]
    i = np.arange(dim // 2)[None, :]
    ang = pos / np.power(10000.0, 2.0 * i / dim)
    out = np.zeros((length, dim))
    out[:, 0::2] = np.sin(ang)
    out[:, 1::2] = np.cos(ang)
    return out


def multi_head_attention(x: np.ndarray, mask: np.ndarray, w: dict, heads: int, prefix: str = "att") -> tuple[np.ndarray, np.ndarray]:
    """Self-attention over a batch [B, L, d] with key mask [B, L]; returns outputs and weights [B, H, L, L]."""
    b, length, d = x.shape
    dh = d // heads
    q = (x @ w[f"{prefix}_q"]).reshape(b, length, heads, dh).transpose(0, 2, 1, 3)
    k = (x @ w[f"{prefix}_k"]).reshape(b, length, heads, dh).transpose(0, 2, 1, 3)
    v = (x @ w[f"{prefix}_v"]).reshape(b, length, heads, dh).transpose(0, 2, 1, 3)
    scores = q @ k.transpose(0, 1, 3, 2) / math.sqrt(dh)
    att = softmax(scores, mask[:, None, None, :])
    out = (att @ v).transpose(0, 2, 1, 3).reshape(b, length, d) @ w[f"{prefix}_o"]
    return out, att


def encoder_shapes(f: int, d: int, ff: int) -> dict[str, tuple[int, ...]]:
    return {
        "in_w": (f, d), "in_b": (d,), "att_q": (d, d), "att_k": (d, d), "att_v": (d, d), "att_o": (d, d),
        "ln1_gamma": (d,), "ln1_beta": (d,), "ff1_w": (d, ff), "ff1_b": (ff,), "ff2_w": (ff, d), "ff2_b": (d,),
        "ln2_gamma": (d,), "ln2_beta": (d,), "out_w": (d, 1), "out_b": (1,),
    }


def encode_sequences(x: np.ndarray, mask: np.ndarray, w: dict, heads: int, positions: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One post-norm encoder layer with ReLU feed-forward, masked mean pooling and a linear read-out.

    x [B, L, f] and mask [B, L] (True = real).  Returns (logit [B], pooled [B, d], attention [B, H, L, L]).
    Values in padded slots never reach a real position, since keys are masked.
    """
    h = x @ w["in_w"] + w["in_b"]
    if positions:
        h = h + sinusoid_table(x.shape[1], h.shape[-1])[None]
    a, att = multi_head_attention(h, mask, w, heads)
    h = layer_norm(h + a, w["ln1_gamma"], w["ln1_beta"])
    ff = np.maximum(h @ w["ff1_w"] + w["ff1_b"], 0.0) @ w["ff2_w"] + w["ff2_b"]
    h = layer_norm(h + ff, w["ln2_gamma"], w["ln2_beta"])
    m = mask[..., None].astype(float)
    pooled = (h * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1.0)
    logit = (pooled @ w["out_w"] + w["out_b"])[:, 0]
    return logit, pooled, att


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))
