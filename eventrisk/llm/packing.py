"""Packing of tokenised documents into training sequences of one fixed length.

Documents longer than a sequence are cut into full pieces, the first one taking
the rest.  Pieces are dealt into equal groups, and each group is packed by the
sum-of-squares rule: a piece goes where the squared numbers of open sequences per
remaining gap add up to least afterwards.  That keeps few sequences open at any
gap, and so leaves partners for the pieces to come.  What the rule leaves open in
the end is packed once more, each piece into the tightest gap.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.bpe import PATTERN, read_ranks
from eventrisk.operators.graph import stored
from eventrisk.sources.tables import read_table

_END_OF_TEXT = "<|endoftext|>"
_PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"
_GROUP = 50_000  # pieces packed by one task


@cache
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; the end-of-text marker within a text becomes its special token."""
    ranks = read_ranks(rank_file)
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece may be longer than ``capacity``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used: list[int] = []  # tokens in each sequence

    def place(pieces: np.ndarray, choose) -> None:
        counts = np.zeros(capacity + 1, np.int64)  # open sequences per gap
        waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
        for k in pieces.tolist():
            size = int(lengths[k])
            gap = choose(counts, size) + size
            if gap == capacity:
                used.append(0)
                at = len(used) - 1
            else:
                at = waiting[gap].pop()
                counts[gap] -= 1
            sequence[k], offset[k] = at, used[at]
            used[at] += size
            if gap > size:
                waiting[gap - size].append(at)
                counts[gap - size] += 1

    def least_squares(counts: np.ndarray, size: int) -> int:
        """The gap left where the sum of squares grows least; a new sequence has gap ``capacity``."""
        change = counts[: capacity - size + 1] - counts[size:]
        change[0] -= 1  # a full sequence is not counted
        usable = counts[size:] > 0
        usable[-1] = True
        return int(np.argmin(np.where(usable, change, np.iinfo(np.int64).max)))

    def tightest(counts: np.ndarray, size: int) -> int:
        """The smallest gap left by any open sequence, or by a new one."""
        fits = counts[size:] > 0
        fits[-1] = True
        return int(np.argmax(fits))

    order = np.argsort(-lengths, kind="stable")
    place(order, least_squares)
    full = np.array(used, np.int64) == capacity
    left = order[~full[sequence[order]]]
    if len(left):
        before = sequence[left].copy(), offset[left].copy(), list(used)
        place(left, tightest)
        if len(used) - len(before[2]) > np.count_nonzero(~full):
            sequence[left], offset[left], used = before
    return sequence, offset


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Every document as one or more pieces: where it starts in its document, its length and a CRC-32 of its ids.

    A document is its text's ids and then ``end``; a null text counts as empty.  ``row`` tells rows apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, doc, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
                ids = np.array(encoding(rank_file).encode(text or "", allowed_special="all") + [end], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(row, doc, n, i, j - i, zlib.crc32(ids[i:j].tobytes())) for n, (i, j) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [f.split()[0] for f in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    keyed = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    return keyed.mapInArrow(cut, _PIECES)


def pack_texts(docs: DataFrame, rank_file: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in its document,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text still has its end token.  Repeated
    rows are packed each time.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = stored(token_pieces(docs, rank_file, capacity, end), "pieces")
    groups = max(1, math.ceil(pieces.count() / _GROUP))

    def place(part: pa.Table) -> pa.Table:
        part = part.sort_by([("row", "ascending"), ("piece", "ascending")])
        sequence, offset = pack(part["length"].to_numpy(), capacity)
        ids = sequence + (part["pack"][0].as_py() << 32)
        return part.select(["doc_id", "piece", "start", "length", "ids_crc32"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    return dealt.groupBy("pack").applyInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with the 50k byte-level ranks in the folder ``tokenizers``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_texts(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
