"""Handling a stream's rows key by key in the order of their event time, whatever order they arrive in."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class InTimeOrder(StatefulProcessor):
    """Hands a key's rows to ``release`` once the watermark has passed the time at which they are due.

    Rows carry that time in ``due``, in milliseconds.  They wait in one state entry per due time and arrival, and a
    timer releases them, so a batch touches only the rows that arrive or leave, however many others wait.
    ``past`` is the state that ``release`` keeps of the rows released before.
    """

    past_schema: str

    def __init__(self, rows: T.StructType):
        self._rows = rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self.past = handle.getValueState("past", self.past_schema)
        self._waiting = handle.getMapState("waiting", "due long, arrival int", T.StructType([T.StructField("rows", T.ArrayType(self._rows))]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        arrived = defaultdict(list)
        for row in rows:
            arrived[row["due"]].append(tuple(row[c] for c in self._rows.names))
        for due, fresh in arrived.items():
            arrival = 0
            while self._waiting.containsKey((due, arrival)):
                arrival += 1
            self._waiting.updateValue((due, arrival), (fresh,))
            if not arrival:
                self._timers.registerTimer(due)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        due, arrival, rows = expiredTimerInfo.getExpiryTimeInMs(), 0, []
        while (entry := self._waiting.getValue((due, arrival))) is not None:
            rows += entry[0]
            self._waiting.removeKey((due, arrival))
            arrival += 1
        yield from self.release(key[0], rows)

    def release(self, key, rows: list[Row]) -> Iterable[Row]:
        """Results for all rows of ``key`` that are due at one time; earlier ones have been released before."""
        raise NotImplementedError

    def close(self) -> None:
        pass


def in_time_order(df: DataFrame, key: str, processor: type[InTimeOrder], output: str, *settings) -> DataFrame:
    """Runs ``processor`` over the rows of each ``key``; all columns but the key, ``due`` and ``event_time`` reach ``release``."""
    rows = T.StructType([f for f in df.schema if f.name not in (key, "due", "event_time")])
    return df.groupBy(key).transformWithState(processor(rows, *settings), output, "append", "eventTime")
