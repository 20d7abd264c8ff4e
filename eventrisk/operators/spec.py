"""Column roles of an event log."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class EventSpec:
    """Which columns play which role in an event log.

    ``order`` lists the ordering columns, ending with a unique tie-breaker so
    that every window has one deterministic order.
    """

    entity: str
    order: tuple[str, ...]
    amount: str | None = None
    label: str | None = None
    kind: str | None = None
    extra: dict = field(default_factory=dict)

    def window(self) -> WindowSpec:
        return Window.partitionBy(self.entity).orderBy(*self.order)

    def frame(self, start: int, end: int) -> WindowSpec:
        return self.window().rowsBetween(start, end)


TRANSFER_SPEC = EventSpec(entity="nameDest", order=("step", "tx_id"), amount="amount", label="isFraud", kind="type")
CARD_SPEC = EventSpec(entity="clienteID", order=("timestamp", "event_id"), amount="valor", label="isFraud", kind="tipo")
