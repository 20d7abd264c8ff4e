"""Models supplied as weight tables, against logits worked out step by step.  All weights and events are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventrisk.operators.neural import gelu
from eventrisk.operators.supplied import FeatureModel, SequenceModel, nonfinite_report, read_arrays, score_events, score_rows

WIDTH, HEADS = 4, 2
KINDS = "name string, shape array<int>, values array<double>"
EVENTS = "customer string, events array<struct<id: long, amount: double, kind: string>>"


def made_up_arrays(extra: dict[str, tuple[int, ...]], layers: int = 2) -> dict[str, np.ndarray]:
    shapes = {"final.scale": (WIDTH,), "final.shift": (WIDTH,), **extra}
    for k in range(1, layers + 1):
        for name in ("query", "key", "value", "out"):
            shapes |= {f"layer{k}.{name}.weight": (WIDTH, WIDTH), f"layer{k}.{name}.bias": (WIDTH,)}
        shapes |= {f"layer{k}.up.weight": (WIDTH, 6), f"layer{k}.up.bias": (6,), f"layer{k}.down.weight": (6, WIDTH), f"layer{k}.down.bias": (WIDTH,)}
        shapes |= {f"layer{k}.{n}.{part}": (WIDTH,) for n in ("norm1", "norm2") for part in ("scale", "shift")}
    rng = np.random.default_rng(8)
    return {name: rng.normal(size=shape) for name, shape in shapes.items()}


SEQUENCE = made_up_arrays({
    "input.mean": (1,), "input.deviation": (1,), "input.weight": (3, WIDTH), "input.bias": (WIDTH,), "kind=a": (2,), "kind=b": (2,),
    "head.weight": (WIDTH, 1), "head.bias": (1,),
})
FEATURE = made_up_arrays({
    "input.mean": (3,), "input.deviation": (3,), "feature.weight": (3, WIDTH), "feature.bias": (3, WIDTH), "cls": (WIDTH,),
    "hidden.weight": (WIDTH, 5), "hidden.bias": (5,), "head.weight": (5, 1), "head.bias": (1,),
})


def normal_share(x: float) -> float:
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def plain(w: dict, x: list, name: str) -> list[float]:
    return [sum(x[i] * w[f"{name}.weight"][i][j] for i in range(len(x))) + b for j, b in enumerate(w[f"{name}.bias"])]


def normed(w: dict, x: list, name: str) -> list[float]:
    mean = sum(x) / len(x)
    spread = math.sqrt(sum((v - mean) ** 2 for v in x) / len(x) + 1e-5)
    return [(v - mean) / spread * s + t for v, s, t in zip(x, w[f"{name}.scale"], w[f"{name}.shift"])]


def added(x: list, y: list) -> list[float]:
    return [a + b for a, b in zip(x, y)]


def widened(w: dict, x: list, layer: str) -> list[float]:
    return plain(w, [v * normal_share(v) for v in plain(w, x, f"{layer}.up")], f"{layer}.down")


def attended(w: dict, own: list, seen: list[list], layer: str) -> tuple[list[float], list[list[float]]]:
    """What one token takes from those it sees, and its shares per head."""
    query, size, out, shares = plain(w, own, f"{layer}.query"), WIDTH // HEADS, [], []
    for h in range(HEADS):
        part = slice(h * size, (h + 1) * size)
        raw = [math.exp(sum(a * b for a, b in zip(query[part], plain(w, x, f"{layer}.key")[part])) / math.sqrt(size)) for x in seen]
        shares.append([r / sum(raw) for r in raw])
        values = [plain(w, x, f"{layer}.value")[part] for x in seen]
        out += [sum(s * v[d] for s, v in zip(shares[-1], values)) for d in range(size)]
    return plain(w, out, f"{layer}.out"), shares


def sequence_logits(events: list[tuple[float, str]], band: int = 3) -> list[float]:
    w, xs = SEQUENCE, []
    for p, (amount, kind) in enumerate(events):
        x = plain(w, [(amount - w["input.mean"][0]) / w["input.deviation"][0], *w.get(f"kind={kind}", [0, 0])], "input")
        angles = [p / 10000 ** (2 * i / WIDTH) for i in range(WIDTH // 2)]
        xs.append(added(x, [f(a) for a in angles for f in (math.sin, math.cos)]))
    for layer in ("layer1", "layer2"):
        after = [normed(w, added(x, attended(w, x, xs[max(0, p - band + 1) : p + 1], layer)[0]), f"{layer}.norm1") for p, x in enumerate(xs)]
        xs = [normed(w, added(x, widened(w, x, layer)), f"{layer}.norm2") for x in after]
    return [plain(w, normed(w, x, "final"), "head")[0] for x in xs]


def test_every_event_is_scored_from_the_events_before_it(spark):
    customers = {"x": [(1.0, "a"), (5.0, "b"), (2.0, "new"), (0.5, "a"), (7.0, None)], "y": [(3.0, "b")]}
    rows, expected = [], {}
    for k, (name, events) in enumerate(customers.items()):
        rows.append((name, [(10 * k + i, *e) for i, e in enumerate(events)]))
        expected |= {10 * k + i: logit for i, logit in enumerate(sequence_logits(events))}
    model = SequenceModel(SEQUENCE, 1, ["kind"], HEADS, band=3)
    got = score_events(spark.createDataFrame(rows, EVENTS), model, "id", ["amount"]).collect()
    assert {r.id: r.logit for r in got} == pytest.approx(expected, abs=1e-9)
    assert all(r.score == pytest.approx(1 / (1 + math.exp(-r.logit))) for r in got)
    shorter = [(name, events[:3]) for name, events in rows]
    early = score_events(spark.createDataFrame(shorter, EVENTS), model, "id", ["amount"]).collect()
    assert {r.id: r.logit for r in early} == pytest.approx({i: expected[i] for i in (0, 1, 2, 10)}, abs=1e-9)


def test_rows_are_scored_with_attention_per_feature(spark):
    rows = [(1, 0.5, -1.0, 2.0), (2, 3.0, 0.0, 1.0), (3, float("nan"), 0.0, 1.0)]
    got = score_rows(spark.createDataFrame(rows, "k int, a double, b double, c double"), FeatureModel(FEATURE, 3, HEADS), ["a", "b", "c"], ["k"])
    w = FEATURE
    for found, (_, *values) in zip(sorted(got.collect())[:2], rows):
        scaled = [(v - m) / d for v, m, d in zip(values, w["input.mean"], w["input.deviation"])]
        xs = [list(w["cls"])] + [[v * a + b for a, b in zip(w["feature.weight"][j], w["feature.bias"][j])] for j, v in enumerate(scaled)]
        for layer in ("layer1", "layer2"):
            before = [normed(w, x, f"{layer}.norm1") for x in xs]
            taken = [attended(w, x, before, layer) for x in before]
            xs = [added(x, t[0]) for x, t in zip(xs, taken)]
            xs = [added(x, widened(w, normed(w, x, f"{layer}.norm2"), layer)) for x in xs]
        hidden = [v * normal_share(v) for v in plain(w, normed(w, xs[0], "final"), "hidden")]
        assert found.logit == pytest.approx(plain(w, hidden, "head")[0], abs=1e-9)
        assert found.attention == pytest.approx([sum(h[j] for h in taken[0][1]) / HEADS for j in (1, 2, 3)], abs=1e-9)
    assert nonfinite_report(got).first().asDict() == {"scored": 3, "nonfinite": 1}


def test_weight_tables_are_checked(spark):
    table = lambda rows: spark.createDataFrame(rows, KINDS)
    assert read_arrays(table([("a", [2, 1], [1.0, 2.0])]))["a"].tolist() == [[1.0], [2.0]]
    for rows in ([("a", [2, 2], [1.0])], [("a", [1], None)], [("a", [1], [1.0])] * 2):
        with pytest.raises(ValueError, match="'a'"):
            read_arrays(table(rows))
    with pytest.raises(ValueError, match="'layer2.key.bias' is missing"):
        SequenceModel({k: v for k, v in SEQUENCE.items() if k != "layer2.key.bias"}, 1, ["kind"], HEADS)
    with pytest.raises(ValueError, match="'cls' has shape"):
        FeatureModel(FEATURE | {"cls": np.zeros(3)}, 3, HEADS)


def test_gelu_is_exact():
    x = np.r_[np.linspace(-12, 12, 9001), 0.0]
    assert np.abs(gelu(x) - [v * normal_share(v) for v in x]).max() < 1e-13
    assert np.isnan(gelu(np.array([np.nan]))).all()
    assert gelu(np.array([np.inf, 1e300, 40.0])).tolist() == [np.inf, 1e300, 40.0] and gelu(np.zeros((0, 3))).shape == (0, 3)


def test_only_the_read_out_token_passes_the_last_layer():
    passed = {}

    class Watched(FeatureModel):
        def widen(self, x: np.ndarray, layer: str) -> np.ndarray:
            passed[layer] = x.shape[1]
            return super().widen(x, layer)

    Watched(FEATURE, 3, HEADS).encode(np.ones((5, 3)))
    assert passed == {"layer1": 4, "layer2": 1}


def test_odd_features_spoil_only_their_own_row():
    rows = np.array([[0.5, -1.0, 2.0], [np.nan, 0.0, 1.0], [np.inf, 0.0, 1.0], [0.5, -1.0, 2.0]])
    with np.errstate(invalid="ignore"):
        logit, attention = FeatureModel(FEATURE, 3, HEADS).encode(rows)
    assert np.isfinite(logit).tolist() == [True, False, False, True]
    assert logit[0] == pytest.approx(logit[3]) and np.isfinite(attention[[0, 3]]).all() and np.isnan(attention[[1, 2]]).all()


def test_rows_are_scored_a_few_at_a_time_and_keep_their_order(spark):
    class Echo(FeatureModel):
        def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.full(len(rows), float(len(rows))), rows

    table = spark.range(0, 1000, 1, 3).selectExpr("id", "double(id) a", "double(id + 1) b", "if(id = 7, null, 0d) c")
    got = score_rows(table, Echo(FEATURE, 3, HEADS), ["a", "b", "c"], ["id"]).collect()
    assert max(r.logit for r in got) <= 8
    assert sorted(r.id for r in got) == list(range(1000)) and all(r.attention[:2] == [r.id, r.id + 1] for r in got)
    assert [r.id for r in got if math.isnan(r.attention[2])] == [7]
    assert score_rows(table.limit(0), Echo(FEATURE, 3, HEADS), ["a", "b", "c"], ["id"]).count() == 0
