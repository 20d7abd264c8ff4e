"""Questions about keys that occur all over a corpus, asked per block of documents instead of per word.

Operators on word windows must know facts such as "does this window occur in
another document" for every window of every text.  One shuffled row per window
would move several times the corpus.  Instead documents are dealt into blocks of
bounded size; a block sends each distinct key once, as sorted hashes packed into
one binary per key range, and gets back one small value per key.

    blocks = in_blocks(docs, count := block_count(docs))
    asked = ask(blocks, f)                    # f: documents of a block -> distinct keys and a value each
    answers = answer(gathered(asked, g, dtype, count), g, h, 1, dtype)
    out = finish(blocks, k, answers, schema)  # k: documents of a block with its answers -> result rows

``g`` merges the values that several blocks sent for a key, ``h`` turns the merged value
into each block's answer.  Key ranges are cut by hash, so a key that occurs everywhere
adds one entry per block to its range.

A block sends at most ``FAN`` rows.  In a corpus of more blocks than that, groups of
``FAN`` blocks first merge what they ask in each range and cut the merged keys into
finer ranges, again and again until one group is left; answers come back the same way.
Twice the blocks therefore send twice the rows.

Texts travel packed by block and compressed.  Everything stays one lazy plan in which
their shuffle is computed once and reused.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 8 << 20
FAN = 256
_LEVEL = 1  # of compression
_RANDOM = 5  # byte planes
_ASKED = "block int, bucket int, keys binary, vals binary"
_ANSWERS = "block int, kind int, bucket int, data binary"


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` of text ``docs`` fill, and at least one per shuffle partition."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / block_bytes))


def in_blocks(docs: DataFrame, count: int) -> DataFrame:
    """Documents packed by ``count`` blocks: ``doc_id``, ``text`` and the other columns as struct ``rest``.

    The block follows from the row itself, so a recomputed task deals alike.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        rest_of(docs).alias("rest"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("block"),
    )
    return rows.mapInArrow(_dealt, "block int, documents binary").withColumn("blocks", F.lit(count))


def rest_of(docs: DataFrame) -> Column:
    """The columns of ``docs`` besides ``doc_id`` and ``text`` as one struct."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block in a batch as one compressed Arrow table."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        blocks = batch["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        cuts = np.flatnonzero(np.diff(blocks[order], prepend=-1)).tolist()
        packed = []
        for i, j in zip(cuts, [*cuts[1:], len(order)]):
            rows = batch.take(pa.array(order[i:j])).drop_columns(["block"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_batch(rows)
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(blocks[order][cuts], pa.int32()), pa.array(packed, pa.binary())], ["block", "documents"])


def _unpacked(blocks: pa.Table) -> pa.Table | None:
    """The documents of one block; None for a block without any."""
    parts = [pa.ipc.open_stream(x.as_buffer()).read_all() for column in blocks["documents"].chunks for x in column]
    return pa.concat_tables(parts) if parts else None


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes as byte planes of their differences: the low ones are as good as random, the high ones compressed."""
    planes = np.ascontiguousarray(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)
    return len(keys).to_bytes(4, "little") + planes[:_RANDOM].tobytes() + zstandard.compress(planes[_RANDOM:].tobytes(), _LEVEL)


def unpack_keys(data: bytes) -> np.ndarray:
    high = 4 + int.from_bytes(data[:4], "little") * _RANDOM
    planes = np.frombuffer(data[4:high] + zstandard.decompress(data[high:]), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_values(values: np.ndarray) -> bytes:
    """Values as compressed byte planes after their width; small numbers leave planes of zeros."""
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T)
    return bytes([width]) + zstandard.compress(planes.tobytes(), _LEVEL)


def unpack_values(data: bytes) -> bytes:
    """The bytes of the packed values in their usual order; after a width of 0 they follow as they are."""
    if not data[0]:
        return data[1:]
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1).T).tobytes()


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the order that sorts ``keys``, and where each distinct key starts in that order."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(keys) else np.empty(0, np.int64)
    return ranked[starts], order, starts


def _packed(block: int, first: int, parts: int, ranges: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row with the block's keys for each of ``parts`` key ranges from ``first``, of ``ranges`` in all."""
    borders = np.array([(i << 64) // ranges for i in range(first + 1, first + parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
    spans = [(first + k, i, j) for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    return pa.table({
        "block": pa.array([block] * len(spans), pa.int32()),
        "bucket": pa.array([b for b, _, _ in spans], pa.int32()),
        "keys": pa.array([pack_keys(keys[i:j]) for _, i, j in spans], pa.binary()),
        "vals": pa.array([pack_values(values[i:j]) for _, i, j in spans], pa.binary()),
    })


def _by_kind(answers: pa.Table) -> dict[int, bytes]:
    """The answers to one block, each kind joined in key order."""
    rows = sorted(zip(*(answers[c].to_pylist() for c in ("kind", "bucket", "data"))))
    return {kind: b"".join(unpack_values(r[2]) for r in rows if r[0] == kind) for kind in {r[0] for r in rows}}


def ask(blocks: DataFrame, questions: Callable, answers: DataFrame | None = None) -> DataFrame:
    """Sends what ``questions(documents, answers by kind)`` returns for each block: sorted distinct keys, values."""

    def send(part: pa.Table, known: dict[int, bytes]) -> pa.Table:
        docs = _unpacked(part)
        if docs is None:
            return _packed(0, 0, 1, 1, np.empty(0, np.uint64), np.empty(0, np.uint8))
        ranges = min(part["blocks"][0].as_py(), FAN)
        return _packed(part["block"][0].as_py(), 0, ranges, ranges, *questions(docs, known))

    if answers is None:
        return blocks.groupBy("block").applyInArrow(lambda part: send(part, {}), _ASKED)
    both = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return both.applyInArrow(lambda part, known: send(part, _by_kind(known)), _ASKED)


def _entries(part: pa.Table, dtype: type) -> tuple[pa.Table, list[int], np.ndarray, np.ndarray, np.ndarray]:
    """The rows of one range by block, where each one's entries start, distinct keys, each entry's key and value."""
    part = part.sort_by("block")
    keys = [unpack_keys(x) for x in part["keys"].to_pylist()]
    values = np.concatenate([np.frombuffer(unpack_values(x), dtype) for x in part["vals"].to_pylist()])
    distinct, group = np.unique(np.concatenate(keys), return_inverse=True)
    return part, np.cumsum([0, *map(len, keys)]).tolist(), distinct, group, values


def gathered(asked: DataFrame, merge: Callable, dtype: type, count: int) -> list[DataFrame]:
    """What ``count`` blocks ask, then what ever larger groups of them ask, up to at most ``FAN`` groups.

    ``merge(group, values, n)`` gives one value for each of ``n`` distinct keys; ``group`` tells the key of
    each entry.
    """

    def into(ranges: int) -> Callable:
        def merged(part: pa.Table) -> pa.Table:
            part, _, distinct, group, values = _entries(part, dtype)
            block, bucket = part["block"][0].as_py() // FAN, part["bucket"][0].as_py()
            return _packed(block, bucket * FAN, FAN, ranges, distinct, merge(group, values, len(distinct)))

        return merged

    levels, ranges = [asked], FAN
    while count > FAN:
        count, ranges = math.ceil(count / FAN), ranges * FAN
        levels.append(levels[-1].groupBy(_upper("block"), "bucket").applyInArrow(into(ranges), _ASKED))
    return levels


def _upper(number: str) -> Column:
    """The group that a block, or the range that a finer one, belongs to."""
    return F.floor(F.col(number) / FAN).cast("int").alias(f"{number}_group")


def answer(levels: list[DataFrame], merge: Callable, reply: Callable, kind: int, dtype: type) -> DataFrame:
    """Answers every entry that blocks sent.

    ``reply(group, values, merged, above)`` gives one answer per entry, in the order of blocks; ``above`` holds
    the answers to the merged entries, or None where all blocks' values are merged.
    """

    def told(part: pa.Table, above: pa.Table | None) -> pa.Table:
        part, cuts, distinct, group, values = _entries(part, dtype)
        known = None
        if above is not None:
            known = b"".join(unpack_values(x) for x in above.sort_by("bucket")["data"].to_pylist())
        found = reply(group, values, merge(group, values, len(distinct)), known)
        return pa.table({
            "block": part["block"],
            "kind": pa.array(np.full(len(cuts) - 1, kind, np.int32)),
            "bucket": part["bucket"],
            "data": pa.array([pack_values(found[i:j]) for i, j in zip(cuts, cuts[1:])], pa.binary()),
        })

    answers = levels[-1].groupBy("bucket").applyInArrow(lambda part: told(part, None), _ANSWERS)
    for asked in reversed(levels[:-1]):
        answers = asked.groupBy(_upper("block"), "bucket").cogroup(answers.groupBy("block", _upper("bucket"))).applyInArrow(told, _ANSWERS)
    return answers


def finish(blocks: DataFrame, result: Callable, answers: DataFrame, schema: str) -> DataFrame:
    """Returns what ``result(documents, answers by kind)`` gives for each block, an Arrow table of ``schema``."""
    both = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def finished(part: pa.Table, known: pa.Table) -> pa.Table:
        docs = _unpacked(part)
        return nothing if docs is None else result(docs, _by_kind(known)).cast(nothing.schema)

    return both.applyInArrow(finished, schema)
