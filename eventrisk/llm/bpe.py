"""Byte-level BPE encoding and decoding by DuckDB inside Spark tasks.

Texts are cut by the tokenizer's split pattern and only words not met before are
encoded.  A recursive query holds one row per token position; each step joins
neighbouring tokens to the merge table and contracts the leftmost pair of least
rank in every word, until no word changes.  Decoding looks up each id's bytes and
aggregates them in order.  Memory is bounded: words go to the query in portions,
and the words remembered between batches are limited in number.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import tempfile
from collections.abc import Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it.  No match of the pattern goes on from other characters to white space,
# so texts can first be cut there, which leaves far fewer distinct parts to match.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORDS = regex.compile(PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))
_PORTION = 1_000_000  # bytes of words in one query
_REMEMBERED = 600_000  # words
_LONG = 48  # bytes; words above it merge all equal pairs of a step at once


# Each row knows the token after it, so that a step needs no sort.  A word's best pair is the least of
# merged id, position and next position packed into one number; ids rise with rank.
_ENCODE = """
    WITH RECURSIVE steps AS (
        SELECT 0 AS step, word, pos, id,
            coalesce(lead(id) OVER w, -1)::INT AS next_id, coalesce(lead(pos) OVER w, -1)::INT AS next_pos
        FROM start WINDOW w AS (PARTITION BY word ORDER BY pos)
        UNION ALL
        (WITH best AS (
            SELECT word, min((merged::BIGINT << 32) | (pos << 16) | next_pos) AS pair
            FROM steps JOIN merges ON both_ids = ((id::BIGINT << 32) | next_id) GROUP BY word
        ), cut AS (
            SELECT best.word, (pair >> 32)::INT AS merged, ((pair >> 16) & 65535)::INT AS spot, pos AS gone,
                next_id AS after_id, next_pos AS after_pos
            FROM best JOIN steps ON best.word = steps.word AND (pair & 65535) = pos
        )
        SELECT step + 1, word, pos,
            CASE WHEN pos = spot THEN merged ELSE id END,
            CASE WHEN pos = spot THEN after_id WHEN next_pos = spot THEN merged ELSE next_id END,
            CASE WHEN pos = spot THEN after_pos ELSE next_pos END
        FROM steps JOIN cut USING (word) WHERE pos <> gone)
    )
    SELECT word, pos, id, step FROM steps
    JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step) ORDER BY word, pos
"""
# The same for long words: all pairs of the least rank are contracted in one step, every second one where they
# overlap, unless the new token could take part in a pair of lower rank.
_ENCODE_LONG = """
    WITH RECURSIVE steps AS (
        SELECT 0 AS step, word, pos, id FROM start
        UNION ALL
        (WITH pairs AS (
            SELECT word, pos, id, lead(id) OVER w AS next_id, lead(pos) OVER w AS next_pos
            FROM steps WINDOW w AS (PARTITION BY word ORDER BY pos)
        ), found AS (
            SELECT word, pos, next_pos, merged, alone, min(merged) OVER (PARTITION BY word) AS least
            FROM pairs JOIN merges ON both_ids = ((id::BIGINT << 32) | next_id)
        ), numbered AS (
            SELECT *, row_number() OVER w AS n, lag(next_pos) OVER w IS DISTINCT FROM pos AS head
            FROM found WHERE merged = least WINDOW w AS (PARTITION BY word ORDER BY pos)
        ), best AS (
            SELECT word, pos, next_pos, merged FROM numbered
            QUALIFY CASE WHEN alone THEN n = 1
                ELSE (n - max(CASE WHEN head THEN n END) OVER (PARTITION BY word ORDER BY pos)) % 2 = 0 END
        )
        SELECT step + 1, steps.word, steps.pos, coalesce(here.merged, id)
        FROM steps LEFT JOIN best AS here ON steps.word = here.word AND steps.pos = here.pos
        LEFT JOIN best AS gone ON steps.word = gone.word AND steps.pos = gone.next_pos
        WHERE gone.word IS NULL AND step < 50 AND steps.word IN (SELECT word FROM best))
    )
    SELECT word, pos, id, step FROM steps
    JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step) ORDER BY word, pos
"""
# One thread reads the rows in the order of their positions, which the aggregation keeps.
_DECODE = "SELECT text, string_agg(piece, '') AS piece FROM tokens GROUP BY text"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        texts = [""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            texts[rank] = token.decode("latin-1")  # one character per byte
        self.pieces = pa.array(texts)
        self.known: dict[str, str] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": tempfile.gettempdir()})
        splits = ((t[:i], t[i:], m) for t, m in self.ranks.items() for i in range(1, len(t)))
        rows = np.array([(self.ranks[a], self.ranks[b], m) for a, b, m in splits if a in self.ranks and b in self.ranks], np.int32)
        lower = np.unique(np.r_[rows[rows[:, 0] >= rows[:, 2], 0], rows[rows[:, 1] >= rows[:, 2], 1]])
        merges = pa.table({"both_ids": rows[:, 0].astype(np.int64) << 32 | rows[:, 1], "merged": rows[:, 2], "alone": np.isin(rows[:, 2], lower)})
        self.db.register("given", merges)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")

    def _contracted(self, words: list[bytes], query: str) -> list[str]:
        """Ids of each word, joined by commas."""
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes) - sizes
        pos = np.arange(sizes.sum()) - np.repeat(first, sizes)
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        while True:
            self.db.register("start", pa.table({"word": word, "pos": pos.astype(np.int32), "id": ids}))
            word, pos, ids, step = self.db.execute(query).fetchnumpy().values()
            if query is _ENCODE or step.max() < 50:
                break
        texts = list(map(str, ids.tolist()))
        cuts = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        return [",".join(texts[i:j]) for i, j in zip(cuts, cuts[1:])]

    def _encode_words(self, words: list[str]) -> dict[str, str]:
        """Ids of distinct words: whole tokens at once, the others by the recursive query."""
        out, waiting = {}, {_ENCODE: [], _ENCODE_LONG: []}
        for word in words:
            data = word.encode("utf-8", "surrogatepass")
            if (rank := self.ranks.get(data)) is not None:
                out[word] = str(rank)
            else:
                waiting[_ENCODE if len(data) <= _LONG else _ENCODE_LONG].append((word, data))
        for query, rest in waiting.items():
            size = np.cumsum([len(d) for _, d in rest]) // _PORTION
            for portion in np.split(np.arange(len(rest)), np.flatnonzero(np.diff(size)) + 1):
                if len(portion):
                    part = [rest[i] for i in portion]
                    out.update(zip([w for w, _ in part], self._contracted([d for _, d in part], query)))
        return out

    def encode(self, texts: list[str]) -> list[str]:
        """Ids of each text, joined by commas."""
        parts = [_PARTS.findall(t) for t in texts]
        distinct = set().union(*parts)
        here = {p: self.known[p] for p in distinct if p in self.known}
        new = {p: _WORDS.findall(p) for p in distinct if p not in here}
        words = set().union(*new.values())
        ids = self._encode_words([w for w in words if w not in here]) | {w: here[w] for w in words if w in here}
        here.update({p: ",".join(map(ids.__getitem__, own)) for p, own in new.items()})
        if len(self.known) + len(new) > _REMEMBERED:
            self.known = {p: i for p, i in here.items() if p not in new}  # parts seen again are the frequent ones
        if len(self.known) + len(new) <= _REMEMBERED:
            self.known.update((p, here[p]) for p in new if len(p) <= 64)
        return [",".join(map(here.__getitem__, own)) for own in parts]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of ids."""
        sizes = [len(x) for x in ids]
        out = [b""] * len(ids)
        if sum(sizes):
            pieces = pa.DictionaryArray.from_arrays(pa.array(np.concatenate(ids)), self.pieces)
            self.db.register("tokens", pa.table({"text": np.repeat(np.arange(len(ids), dtype=np.int32), sizes), "piece": pieces}))
            found = self.db.execute(_DECODE).fetchnumpy()
            for k, text in zip(found["text"].tolist(), found["piece"]):
                out[k] = text.encode("latin-1")
        return out


@cache
def codec(path: str) -> Codec:
    """The codec of a rank file, made once per worker."""
    return Codec(path)


def _numbers(ids: str) -> np.ndarray:
    return np.fromstring(ids, np.int32, sep=",")


def _portions(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``size`` bytes, or one long row."""
    for batch in batches:
        step = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        yield from (batch.slice(i, step) for i in range(0, batch.num_rows, step))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; a null or empty text has no ids.  Other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            ids = codec(rank_file).encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ids": pa.array(map(_numbers, ids), pa.list_(pa.int32()))})

    return _narrow(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and the ``data`` (bytes) that ``ids`` stand for; null ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            data = codec(rank_file).decode([np.array(x or [], np.int32) for x in batch["ids"].to_pylist()])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "data": pa.array(data, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def _narrow(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Digests of every text's ids and of the bytes they decode to, without moving either out of the task."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            ids = codec(rank_file).encode([t or "" for t in batch["text"].to_pylist()])
            numbers = list(map(_numbers, ids))
            sha = lambda data: hashlib.sha256(data).hexdigest()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(n) for n in numbers], pa.int64()),
                "ids_sha256": [sha(i.encode()) for i in ids],
                "decoded_sha256": list(map(sha, codec(rank_file).decode(numbers))),
            })

    return _narrow(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes every document with the multilingual ranks in the folder ``tokenizers``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
