"""Streams against a replay by hand: late rows, repeats and blank keys, over several micro-batches and a restart.

All rows here are made up for the tests.  Each table is written as two files,
so the stream sees two micro-batches; the second carries a row far behind the
first file's newest event time, which the stream may drop, and on-time rows
that it must emit.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.streaming import dedupe as stream_dedupe
from eventrisk.streaming import rules as stream_rules
from eventrisk.streaming import runner
from eventrisk.streaming.ordered import InTimeOrder
from eventrisk.sources.tables import SCHEMAS
from tests.tables import write_rows


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)


def _transfer(tx_id, step, dest, amount, kind="TRANSFER", fraud=0, dest_old=0.0, dest_new=0.0):
    return (tx_id, step, kind, amount, f"C9{tx_id:04d}", amount, 0.0, dest, dest_old, dest_new, fraud, 0)


def _must_emit(arrivals, time_of, tolerance):
    """Rows not more than ``tolerance`` behind the newest earlier-arriving row."""
    newest, keep = None, set()
    for key, t in ((k, time_of(k)) for k in arrivals):
        if newest is None or t >= newest - tolerance:
            keep.add(key)
        newest = t if newest is None else max(newest, t)
    return keep


def _velocity_by_hand(rows, n=6, limit=10000.0):
    by = defaultdict(list)
    for r in rows:
        by[r[7]].append(r)
    out = {}
    for rs in by.values():
        rs.sort(key=lambda r: (r[1], r[0]))
        for i, r in enumerate(rs):
            amounts = [p[3] for p in rs[:i]]
            recent = amounts[-n:]
            prior_max = max(amounts) if amounts else 0.0
            out[r[0]] = {
                "gap": r[1] - rs[i - 1][1] if i else 0, "prior_count": i, "prior_sum": float(sum(amounts)),
                "prior_max": prior_max, "recent_sum": float(sum(recent)), "recent_count": len(recent),
                "signal": int(sum(recent) >= limit and prior_max < limit and i > 0),
            }
    return out


def test_rows_wait_until_no_earlier_one_can_arrive(spark, tmp_path):
    def batch(*seconds):
        return spark.createDataFrame([(s,) for s in seconds], "second long").withColumn("event_time", F.timestamp_seconds("second"))

    settled = runner.Judged(spark, str(tmp_path / "settled"), lambda rows, past: rows, lambda rows: rows)
    waiting = runner.Waiting(spark, str(tmp_path / "arrivals"), settled, 10)
    for number, seconds, released, left in ((0, [1, 30], [], [1, 30]), (1, [25], [1], [25, 30]), (2, [60], [1], [25, 30, 60]), (3, [], [1, 25, 30], [60])):
        for _ in range(2):  # a restart may repeat a batch
            waiting.add(batch(*seconds) if seconds else batch(0).limit(0), number)
        results = [r["second"] for d in settled.folders() for r in spark.read.parquet(f"{d}/results").collect()]
        assert sorted(results) == released and sorted(r["second"] for r in waiting.rows().collect()) == left


def _card(event_id, client, ts, valor, fraud=0):
    return (event_id, client, ts, "compra", "loja", valor, 1000.0, 1000.0 - valor, fraud)


def _rules_by_hand(rows, k=3, within=timedelta(hours=1), below=10.0):
    by = defaultdict(list)
    for r in rows:
        by[r[1].strip()].append(r)
    out = {}
    for rs in by.values():
        rs.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(rs):
            recent = sum(1 for p in rs if r[2] - within <= p[2] <= r[2])
            challenge = i >= 2 and rs[i - 1][5] < below and rs[i - 2][5] < below and rs[i - 1][2] - rs[i - 2][2] < within
            out[r[0]] = {"recent": recent, "burst": recent >= k, "challenge": challenge}
    return out


def test_stream_rules_match_a_replay_by_hand(spark, tmp_path):
    t0 = datetime(2024, 3, 5, 12, 0, 0)
    first = [
        _card(1, "CL1", t0, 45.0),
        _card(2, "CL1", t0 + timedelta(minutes=10), 2.0),
        _card(3, "CL1", t0 + timedelta(minutes=30, microseconds=250), 3.5),
        _card(4, "CL1", t0 + timedelta(minutes=50), 900.0, 1),  # strike after two micro purchases
        _card(5, " CL2 ", t0, 20.0),  # padded key, same customer as CL2
        _card(6, "CL2", t0, 25.0),  # same instant as event 5
        _card(7, None, t0, 1.0),
        _card(8, "   ", t0, 1.0),
        _card(9, "cl2", t0 + timedelta(minutes=1), 5.0),  # keys are case-sensitive
    ]
    first.append(first[2])
    second = [
        _card(20, "CL1", t0 - timedelta(hours=5), 4.0),  # far behind: may be dropped
        _card(21, "CL2", t0 + timedelta(minutes=20), 7.0),
        _card(22, "CL1", t0 + timedelta(minutes=20), 6.0),  # 30 minutes behind the newest: must be kept
    ]
    root = str(tmp_path / "tables")
    write_rows(spark, root, "card_events", first, second)
    rows = stream_rules.stream_rules(spark, root, str(tmp_path / "run")).collect()
    got = {r["event_id"]: r.asDict() for r in rows}
    assert len(got) == len(rows)

    usable = {r[0]: r for r in first + second if r[1] is not None and r[1].strip()}
    arrivals = list(dict.fromkeys(r[0] for r in first + second if r[0] in usable))
    must = _must_emit(arrivals, lambda k: usable[k][2], timedelta(hours=1))
    assert must <= set(got) <= set(usable)
    assert 20 not in must and 22 in must
    expected = _rules_by_hand([usable[k] for k in got])
    for event_id, row in got.items():
        assert {c: row[c] for c in ("recent", "burst", "challenge")} == expected[event_id], event_id
        assert row["clienteID"] == usable[event_id][1].strip() and row["timestamp"] == usable[event_id][2]


def test_a_repeated_batch_of_alerts_is_left_as_it_is(spark, tmp_path):
    t0 = datetime(2024, 3, 5, 12, 0, 0)
    rows = [_card(i, "CL1", t0 + timedelta(minutes=25 * i), 4.0) for i in range(1, 9)]
    batches = [spark.createDataFrame(rows[k : k + 2], SCHEMAS["card_events"]) for k in range(0, 8, 2)]
    alerts = runner.Judged(spark, str(tmp_path / "alerts"), stream_rules.judged_events, stream_rules.last_events)
    for number in (0, 1, 1, 2, 3, 3):
        alerts.add(batches[number], number)
    assert len(alerts.folders()) == 4
    got = spark.read.parquet(*[f"{d}/results" for d in alerts.folders()]).collect()
    assert len(got) == len(rows)
    assert {r["event_id"]: {c: r[c] for c in ("recent", "burst", "challenge")} for r in got} == _rules_by_hand(rows)


def test_stream_dedupe_keeps_each_distinct_row_once(spark, tmp_path):
    def row(t, amount, cls=0):
        return (float(t), *[float(i % 3) for i in range(28)], amount, cls)

    first = [row(0, 10.0), row(1, 12.5, 1), row(0, 10.0), row(2, 0.0)]
    second = [row(1, 12.5, 1), row(3, 99.0), row(2, 0.0, 1)]  # the last differs only in Class
    root = str(tmp_path / "tables")
    write_rows(spark, root, "anon_card_tx", first, second)
    out_dir = str(tmp_path / "run")
    got = [tuple(r) for r in stream_dedupe.anon_card_stream_dedupe(spark, root, out_dir).collect()]
    assert sorted(got) == sorted(set(first + second))
    report = json.loads(open(next(p for p in (tmp_path / "run" / "report").glob("*/*.json"))).read())
    assert report["dropped_repeats"] == len(first + second) - len(set(first + second))
    assert os.path.isdir(os.path.join(out_dir, "checkpoint"))


def test_dedupe_remembers_rows_of_earlier_runs(spark, tmp_path):
    row = [(float(i), *[0.5] * 28, 1.0, 0) for i in range(3)]
    root, out_dir = str(tmp_path / "tables"), str(tmp_path / "run")
    path = write_rows(spark, root, "anon_card_tx", row[:2])
    stream_dedupe.anon_card_stream_dedupe(spark, root, out_dir)
    spark.createDataFrame(row[1:], SCHEMAS["anon_card_tx"]).coalesce(1).write.mode("append").parquet(path)
    got = stream_dedupe.anon_card_stream_dedupe(spark, root, out_dir)
    assert sorted(r["Time"] for r in got.collect()) == [0.0, 1.0, 2.0]
    newest = sorted((tmp_path / "run" / "report").iterdir())[-1]
    assert spark.read.json(str(newest)).first()["dropped_repeats"] == 1


class _State:
    """State of one key held in memory, which notes the entries that are read."""

    def __init__(self):
        self.entries, self.timers, self.read = {}, set(), []

    def getValueState(self, name, schema):
        return None

    def getMapState(self, name, key, value):
        return self

    def registerTimer(self, due):
        self.timers.add(due)

    def containsKey(self, key):
        return key in self.entries

    def updateValue(self, key, value):
        self.entries[key] = value

    def getValue(self, key):
        self.read.append(key)
        return self.entries.get(key)

    def removeKey(self, key):
        del self.entries[key]


class _Due:
    def __init__(self, due):
        self.getExpiryTimeInMs = lambda: due


class _Names(InTimeOrder):
    past_schema = "n int"

    def release(self, key, rows):
        return [(key, *(name for name, in rows))]


def test_waiting_rows_are_read_only_when_they_are_due():
    state, names = _State(), _Names(T.StructType([T.StructField("name", T.StringType())]))
    names.init(state)
    for batch in ([(5, "a"), (9, "b"), (5, "c")], [(5, "d"), (7, "e")]):
        assert list(names.handleInputRows(("k",), (Row(due=d, name=n) for d, n in batch), None)) == []
    assert state.timers == {5, 7, 9} and state.read == []
    assert list(names.handleExpiredTimer(("k",), None, _Due(5))) == [("k", "a", "c", "d")]
    assert {due for due, _ in state.read} == {5} and {due for due, _ in state.entries} == {7, 9}
