"""Removal of word passages that an earlier document already holds.

A passage is any window of ``window`` consecutive words.  Every word covered by a
window that also starts in a document with a smaller id is removed; windows are
judged on the texts as they came.

Hashing every window of every text and shuffling the hashes would move more bytes
than the corpus has.  Positions are therefore chosen by a difference cover: a set
of residues such that any two positions can be shifted together onto the cover
by less than one period.  Two equal windows, wherever they start, then share an
aligned anchor of fewer words, and three of seven positions are enough.  Anchors
found in one document only are dropped; round the shared ones the full windows
are hashed and compared.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.blocks import answer, ask, block_count, distinct_keys, finish, gathered, in_blocks, rest_of
from eventrisk.llm.words import hashes_of, window_hashes, words_of
from eventrisk.sources.tables import read_table

# Perfect difference sets: every residue of the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
_NO_ID = np.iinfo(np.int64).max


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least half a window, and its cover."""
    period = max(p for p in COVERS if p <= window // 2 + 1)
    return period, COVERS[period]


def _ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover and the hashes of the anchors that start there."""
    period, cover = cover_for(window)
    found = window_hashes(hashes, window - period + 1)
    at = np.flatnonzero(np.isin(np.arange(period), cover)[np.arange(len(found)) % period])
    return at, found[at]


def _of_all(per_doc: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All documents' hashes in one array, with the number of the document each came from."""
    owner = np.repeat(np.arange(len(per_doc)), [len(x) for x in per_doc])
    return (np.concatenate(per_doc) if per_doc else np.empty(0, np.uint64)), owner


def _suspects(hashes: list[np.ndarray], shared: bytes, window: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per document's word hashes, the starts of windows round shared anchors, and their hashes."""
    anchors = [_anchors(h, window) for h in hashes]
    keys, order, starts = distinct_keys(_of_all([a[1] for a in anchors])[0])
    flags = np.empty(len(order), bool)
    flags[order] = np.repeat(np.frombuffer(shared, bool), np.diff(np.r_[starts, len(order)]))
    at, reach, found, seen = [], cover_for(window)[0], [], 0
    for h, (places, _) in zip(hashes, anchors):
        places, seen = places[flags[seen : seen + len(places)]], seen + len(places)
        count = len(h) - window + 1
        if len(places) and count > 0:
            edge = np.zeros(count + 1, np.int32)
            np.add.at(edge, np.minimum(np.maximum(places - reach + 1, 0), count), 1)
            np.add.at(edge, np.minimum(places + 1, count), -1)
            at.append(np.flatnonzero(np.cumsum(edge[:-1]) > 0))
            found.append(window_hashes(h, window)[at[-1]])
        else:
            at.append(np.empty(0, np.int64))
            found.append(np.empty(0, np.uint64))
    return at, found


def drop_repeats(docs: DataFrame, window: int = 13, keep_layout: bool = True) -> DataFrame:
    """``docs`` without passages of ``window`` or more words that a document with a smaller id holds.

    Adds ``n_words`` and ``n_removed``.  The text becomes its remaining words joined by one space; with
    ``keep_layout`` a text that loses nothing stays as it was.  A null text has no words and stays null
    with ``keep_layout``, else it becomes empty.  A null id counts as larger than any other; rows that
    share an id never remove each other's words.  Other columns are kept; columns named ``n_words`` or
    ``n_removed`` are replaced.  Windows are compared by 64-bit hashes.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    docs = docs.select("doc_id", "text", *[F.col(f"`{c}`") for c in others])
    count = block_count(docs)
    blocks = in_blocks(docs, count)

    def send_anchors(part: pa.Table, _: dict) -> tuple[np.ndarray, np.ndarray]:
        hashes, owner = _of_all([_anchors(hashes_of(words_of(t)), window)[1] for t in part["text"].to_pylist()])
        keys, order, starts = distinct_keys(hashes)
        owner = owner[order]  # a stable order, so each key's owners rise
        last = owner[np.r_[starts[1:], len(owner)] - 1] if len(starts) else owner
        return keys, owner[starts] != last

    def in_several(group: np.ndarray, in_many: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(group, minlength=n) + np.bincount(group, in_many, n) > 1

    def shared(group: np.ndarray, _: np.ndarray, merged: np.ndarray, above: bytes | None) -> np.ndarray:
        return (merged if above is None else np.frombuffer(above, bool))[group]

    def first_ids(part: pa.Table, known: dict) -> tuple:
        texts = part["text"].to_pylist()
        hashes = [hashes_of(words_of(t)) for t in texts]
        sizes = [len(h) for h in hashes]
        at, found = _suspects(hashes, known.get(1, b""), window)
        hashes, owner = _of_all(found)
        keys, order, starts = distinct_keys(hashes)
        ids = _ids(part)[owner]
        first = np.minimum.reduceat(ids[order], starts) if len(starts) else np.empty(0, np.int64)
        return texts, sizes, at, ids, keys, order, starts, first

    def send_windows(part: pa.Table, known: dict) -> tuple[np.ndarray, np.ndarray]:
        *_, keys, _, _, first = first_ids(part, known)
        return keys, first

    def least(group: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
        merged = np.full(n, _NO_ID)
        np.minimum.at(merged, group, first)
        return merged

    def earlier_elsewhere(group: np.ndarray, first: np.ndarray, merged: np.ndarray, above: bytes | None) -> np.ndarray:
        later = first > merged[group]
        return later if above is None else later | np.frombuffer(above, bool)[group]

    def cut(part: pa.Table, known: dict) -> pa.Table:
        texts, n_words, at, ids, _, order, starts, first = first_ids(part, known)
        sizes = np.diff(np.r_[starts, len(order)])
        repeated = np.empty(len(order), bool)
        elsewhere = np.repeat(np.frombuffer(known.get(2, b""), bool), sizes)
        repeated[order] = elsewhere | (ids[order] > np.repeat(first, sizes))
        removed, seen = [], 0
        for k, places in enumerate(at):
            places, seen = places[repeated[seen : seen + len(places)]], seen + len(places)
            edge = np.zeros(n_words[k] + 1, np.int32)
            edge[places] += 1
            edge[places + window] -= 1
            kept = np.cumsum(edge[:-1]) == 0
            removed.append(n_words[k] - int(np.count_nonzero(kept)))
            if removed[k] or not keep_layout:
                texts[k] = b" ".join(compress(words_of(texts[k]), kept.tolist())).decode("utf-8", "surrogatepass")
        return pa.table({
            "doc_id": part["doc_id"],
            "text": pa.array(texts, pa.string()),
            "rest": part["rest"],
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        })

    anchors = answer(gathered(ask(blocks, send_anchors), in_several, np.bool_, count), in_several, shared, 1, np.bool_)
    windows = answer(gathered(ask(blocks, send_windows, anchors), least, np.int64, count), least, earlier_elsewhere, 2, np.int64)
    rest = docs.select(rest_of(docs).alias("rest")).schema["rest"].dataType.simpleString()
    out = finish(blocks, cut, anchors.unionAll(windows), f"doc_id long, text string, rest {rest}, n_words long, n_removed long")
    return out.select("doc_id", "text", *[F.col("rest")[c].alias(c) for c in others], "n_words", "n_removed")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of what is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeats(docs, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
