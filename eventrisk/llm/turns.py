"""Conversation turns in order, when one conversation may hold a large share of all rows.

A window over a conversation would sort all of it in one task.  Turns are therefore cut
into blocks by the turn number itself; windows run inside a block, and each block is
given the sums over the blocks before it, from a table of one row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 10  # turn numbers that agree in all but so many low bits share a block
_NO_TURN = -(1 << 62)


def block_of(number: Column) -> Column:
    """The block of a turn number or depth; rows without one share the first block."""
    return F.coalesce(F.shiftright(number.cast("long"), _BITS), F.lit(_NO_TURN))


def running_sums(rows: DataFrame, key: str, order: list[str], sums: list[str]) -> DataFrame:
    """Replaces each column of ``sums`` by its sum over the rows of the same ``key`` up to this one.

    ``rows`` has a column ``block`` that never falls along ``order``.
    """
    blocks = rows.groupBy(key, "block").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(key, "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    inside = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = rows.withColumns({c: F.sum(c).over(inside) for c in sums}).join(carry, [key, "block"])
    return out.withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in sums}).drop(*[f"_before_{c}" for c in sums])


def reference(role: Column, text: Column) -> dict[str, Column]:
    """120 bits of the SHA-256 of a turn as two numbers, ``ref_a`` and ``ref_b``: equal for equal turns only."""
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return {name: F.conv(F.substring(digest, start, 15), 16, 10).cast("long") for name, start in (("ref_a", 1), ("ref_b", 16))}


def joined_digests(rows: DataFrame, key: str, order: str, piece: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``: the lowercase hex digest of its non-null pieces in order, joined by ``separator``.

    A digest can only be taken from front to back, so one task reads all pieces of a key, but it holds no
    more than a batch of them at a time.
    """
    mark = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind, empty = None, None, None, True
        for batch in batches:
            keys, digests = [], []
            kind = batch["key"].type
            for k, text in zip(batch["key"].to_pylist(), batch["piece"].to_pylist()):
                if state is None or k != current:
                    if state is not None:
                        keys.append(current)
                        digests.append(state.hexdigest())
                    current, state, empty = k, hashlib.sha256(), True
                if text is not None:
                    state.update((b"" if empty else mark) + text.encode("utf-8", "surrogatepass"))
                    empty = False
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, kind), "sha256": pa.array(digests, pa.string())})
        if state is not None:
            yield pa.RecordBatch.from_pydict({"key": pa.array([current], kind), "sha256": [state.hexdigest()]})

    sent = rows.select(F.col(key).alias("key"), F.col(order).alias("order"), F.col(piece).cast("string").alias("piece"))
    sent = sent.repartition("key").sortWithinPartitions("key", "order")
    kind = sent.schema["key"].dataType.simpleString()
    return sent.drop("order").mapInArrow(digest, f"key {kind}, sha256 string").withColumnRenamed("key", key)
