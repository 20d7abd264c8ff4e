"""Scoring with models that come as a table of weight arrays.

The table has one row per array: ``name``, ``shape`` and ``values`` row by row.  A linear map is
``NAME.weight`` (inputs by outputs) and ``NAME.bias``, a layer norm ``NAME.scale`` and ``NAME.shift``; the
encoder layers are ``layer1``, ``layer2`` and so on, each with ``query``, ``key``, ``value``, ``out``, ``up``,
``down``, ``norm1`` and ``norm2``.  A model has at most some hundred thousand numbers, so it travels to the tasks
whole; rows are scored where they lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrisk.operators.neural import LN_EPS, gelu, sigmoid, sinusoid_table

_ROWS = 128  # customers or table rows scored at once
_CACHED_ROWS = 8  # table rows whose layers fit a core's own cache


def read_arrays(weights: DataFrame) -> dict[str, np.ndarray]:
    """The arrays of one model by name; an array whose values don't fill its shape is an error."""
    arrays = {}
    for r in weights.select("name", "shape", "values").collect():
        if r.name in arrays:
            raise ValueError(f"weight array {r.name!r} comes twice")
        if r.shape is None or r["values"] is None or None in r["values"] or math.prod(r.shape) != len(r["values"]):
            raise ValueError(f"weight array {r.name!r} doesn't fill its shape {r.shape}")
        arrays[r.name] = np.array(r["values"], float).reshape(r.shape)
    return arrays


class Encoder:
    """A stack of attention layers with its read-out, checked for missing or misshapen arrays."""

    def __init__(self, arrays: dict[str, np.ndarray], heads: int = 4):
        self.arrays, self.heads = arrays, heads
        self.width = len(self.array("final.scale", None))
        self.array("final.shift", self.width)
        self.layers = len({n.split(".")[0] for n in arrays if n.startswith("layer")})
        if self.width % heads:
            raise ValueError(f"a width of {self.width} can't be split into {heads} heads")
        if not self.layers:
            raise ValueError("the model has no layers")
        for k in range(1, self.layers + 1):
            wide = self.array(f"layer{k}.up.bias", None).shape[0]
            for name in ("query", "key", "value", "out"):
                self.linear(f"layer{k}.{name}", self.width, self.width)
            self.linear(f"layer{k}.up", self.width, wide)
            self.linear(f"layer{k}.down", wide, self.width)
            for name in ("norm1.scale", "norm1.shift", "norm2.scale", "norm2.shift"):
                self.array(f"layer{k}.{name}", self.width)

    def array(self, name: str, *shape: int | None) -> np.ndarray:
        """An array of the given shape; None stands for any length."""
        if name not in self.arrays:
            raise ValueError(f"weight array {name!r} is missing")
        found = self.arrays[name]
        if found.ndim != len(shape) or any(n is not None and n != m for n, m in zip(shape, found.shape)):
            raise ValueError(f"weight array {name!r} has shape {found.shape}, not {shape}")
        return found

    def linear(self, name: str, inputs: int, outputs: int) -> None:
        self.array(f"{name}.weight", inputs, outputs)
        self.array(f"{name}.bias", outputs)

    def map(self, x: np.ndarray, name: str) -> np.ndarray:
        return x @ self.arrays[f"{name}.weight"] + self.arrays[f"{name}.bias"]

    def norm(self, x: np.ndarray, name: str) -> np.ndarray:
        centred = x - x.mean(axis=-1, keepdims=True)
        spread = np.sqrt((centred**2).mean(axis=-1, keepdims=True) + LN_EPS)
        return centred / spread * self.arrays[f"{name}.scale"] + self.arrays[f"{name}.shift"]

    def split(self, x: np.ndarray, name: str) -> np.ndarray:
        """A linear map with its outputs dealt to the heads."""
        return self.map(x, name).reshape(*x.shape[:-1], self.heads, -1)

    def widen(self, x: np.ndarray, layer: str) -> np.ndarray:
        return self.map(gelu(self.map(x, f"{layer}.up")), f"{layer}.down")


def _weighted(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis."""
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


class SequenceModel(Encoder):
    """Scores every event of a sequence by itself and the ``band - 1`` events before it in each layer.

    Numbers are scaled by ``input.mean`` and ``input.deviation``; a category adds the array ``FIELD=VALUE``, or
    zeros if there is none.  Layers normalise after each step.  Later events never reach earlier ones.
    """

    def __init__(self, arrays: dict[str, np.ndarray], numbers: int, fields: list[str], heads: int = 4, band: int = 5):
        super().__init__(arrays, heads)
        self.fields, self.band = fields, band
        self.array("input.mean", numbers)
        self.array("input.deviation", numbers)
        self.sizes = []
        for field in fields:
            known = [a for name, a in arrays.items() if name.startswith(f"{field}=")]
            self.sizes.append(len(known[0]) if known else 0)
            for name in arrays:
                if name.startswith(f"{field}="):
                    self.array(name, self.sizes[-1])
        self.linear("input", numbers + sum(self.sizes), self.width)
        self.linear("head", self.width, 1)

    def encode(self, numbers: np.ndarray, categories: list[list[str | None]], place: np.ndarray) -> np.ndarray:
        """Logits of events that lie one after another; ``place`` is each one's position in its own sequence."""
        parts = [(numbers - self.arrays["input.mean"]) / self.arrays["input.deviation"]]
        for field, size, values in zip(self.fields, self.sizes, categories):
            vectors = {v: self.arrays.get(f"{field}={v}", np.zeros(size)) for v in set(values)}
            parts.append(np.array([vectors[v] for v in values]).reshape(len(values), size))
        x = self.map(np.concatenate(parts, axis=1), "input")
        x = x + sinusoid_table(int(place.max(initial=0)) + 1, self.width)[place]
        for k in range(1, self.layers + 1):
            layer = f"layer{k}"
            x = self.norm(x + self.map(self._attended(x, place, layer), f"{layer}.out"), f"{layer}.norm1")
            x = self.norm(x + self.widen(x, layer), f"{layer}.norm2")
        return self.map(self.norm(x, "final"), "head")[:, 0]

    def _attended(self, x: np.ndarray, place: np.ndarray, layer: str) -> np.ndarray:
        query, key, value = (self.split(x, f"{layer}.{name}") for name in ("query", "key", "value"))
        back = np.arange(len(x))[:, None] - np.arange(self.band)  # the rows each event looks at
        seen = place[:, None] >= np.arange(self.band)
        back = np.where(seen, back, 0)
        scores = np.einsum("ehd,ebhd->ehb", query, key[back]) / math.sqrt(query.shape[-1])
        shares = _weighted(np.where(seen[:, None], scores, -np.inf))
        return np.einsum("ehb,ebhd->ehd", shares, value[back]).reshape(x.shape)


class FeatureModel(Encoder):
    """Scores rows of numbers, each number a token, read out at a leading token of its own.

    Layers normalise before each step.
    """

    def __init__(self, arrays: dict[str, np.ndarray], features: int, heads: int = 4):
        super().__init__(arrays, heads)
        for name in ("input.mean", "input.deviation"):
            self.array(name, features)
        for name in ("feature.weight", "feature.bias"):
            self.array(name, features, self.width)
        self.array("cls", self.width)
        hidden = self.array("hidden.bias", None).shape[0]
        self.linear("hidden", self.width, hidden)
        self.linear("head", hidden, 1)

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logit of each row, and the attention that the last layer's read-out gives each feature, over all heads."""
        scaled = (rows - self.arrays["input.mean"]) / self.arrays["input.deviation"]
        tokens = scaled[:, :, None] * self.arrays["feature.weight"] + self.arrays["feature.bias"]
        x = np.concatenate([np.broadcast_to(self.arrays["cls"], (len(rows), 1, self.width)), tokens], axis=1)
        for k in range(1, self.layers + 1):
            layer = f"layer{k}"
            normed = self.norm(x, f"{layer}.norm1")
            # Only the leading token is read out, so after the last layer's keys and values the others are no longer needed.
            asking = 1 if k == self.layers else x.shape[1]
            x = x[:, :asking]
            query = self.split(normed[:, :asking], f"{layer}.query").transpose(0, 2, 1, 3)
            key, value = (self.split(normed, f"{layer}.{name}").transpose(0, 2, 1, 3) for name in ("key", "value"))
            shares = _weighted(query @ key.transpose(0, 1, 3, 2) / math.sqrt(query.shape[-1]))
            x = x + self.map((shares @ value).transpose(0, 2, 1, 3).reshape(x.shape), f"{layer}.out")
            x = x + self.widen(self.norm(x, f"{layer}.norm2"), layer)
        logit = self.map(gelu(self.map(self.norm(x[:, 0], "final"), "hidden")), "head")[:, 0]
        return logit, shares[:, :, 0, 1:].mean(axis=1)


def score_events(sequences: DataFrame, model: SequenceModel, event_id: str, numbers: list[str]) -> DataFrame:
    """``event_id``, ``logit`` and ``score`` of every event in ``events``, oldest first, of each row of ``sequences``."""
    fields = model.fields
    columns = [F.col(f"events.{event_id}").alias("ids"), F.flatten(F.transform("events", lambda e: F.array(*[e[n].cast("double") for n in numbers]))).alias("numbers")]
    flat = sequences.select(*columns, *[F.col(f"events.{f}").alias(f"category{k}") for k, f in enumerate(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                place = np.concatenate([np.arange(n) for n in part["ids"].value_lengths().to_pylist()])
                values = part["numbers"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(place), -1)
                logit = model.encode(values, [part[f"category{k}"].flatten().to_pylist() for k in range(len(fields))], place)
                yield pa.RecordBatch.from_arrays([part["ids"].flatten(), pa.array(logit), pa.array(sigmoid(logit))], [event_id, "logit", "score"])

    kind = flat.schema["ids"].dataType.elementType.simpleString()
    return flat.mapInArrow(run, f"{event_id} {kind}, logit double, score double")


def score_rows(rows: DataFrame, model: FeatureModel, features: list[str], passed_on: list[str]) -> DataFrame:
    """``passed_on``, ``logit``, ``score`` and ``attention`` (one share per feature) of every row."""
    sent = rows.select(*passed_on, F.array(*[F.col(f).cast("double") for f in features]).alias("_features"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                values = part["_features"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(part.num_rows, -1)
                encoded = [model.encode(values[k : k + _CACHED_ROWS]) for k in range(0, len(values), _CACHED_ROWS)]
                logit, attention = (np.concatenate(x) for x in zip(*encoded))
                found = [pa.array(logit), pa.array(sigmoid(logit)), pa.array(list(attention), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in passed_on), *found], [*passed_on, "logit", "score", "attention"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sent.schema if f.name != "_features")
    return sent.mapInArrow(run, f"{kinds}, logit double, score double, attention array<double>")


def nonfinite_report(scored: DataFrame) -> DataFrame:
    """How many rows were scored, and how many logits are null, NaN or infinite."""
    usable = F.col("logit").isNotNull() & ~F.isnan("logit") & (F.abs("logit") < float("inf"))
    return scored.agg(F.count("*").alias("scored"), F.count_if(~usable).alias("nonfinite"))
