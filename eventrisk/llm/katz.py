"""Katz backoff language model: how probable each text is under word pairs learnt from the corpus.

A pair seen in training has its count discounted by Good-Turing; the mass so
freed goes to pairs not seen, in proportion to the words' own probabilities, with
one weight per preceding word that makes its distribution sum to one exactly.
Words not seen in training share one class, which gets the mass freed from
single words.

Training and scoring run in blocks of documents (see ``blocks``): counts and
weights live in key ranges spread over the cluster, and each block is handed only
the entries that its own texts use.  Nothing of the model's size passes through
the driver or is broadcast.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.blocks import answer, ask, block_count, distinct_keys, finish, gathered, in_blocks, unpack_keys, unpack_values
from eventrisk.llm.words import hashes_of, window_hashes, words_of
from eventrisk.sources.tables import read_table

END, START = hashes_of([b" end", b" start"])  # a word never holds a space
HIGHEST = 5  # counts above this are not discounted
_PAIR, _TOKEN, _START = 0, 1, 2
_STATS, _COUNTS, _WEIGHTS = 0, 1, 2
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def held_out(doc_id: int | None, folds: int, fold: int) -> bool:
    """Whether a document is kept from training; a null id counts as the empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds == fold


def discounts(seen_times: list[int]) -> np.ndarray:
    """Good-Turing discount ratio for counts 0 to ``HIGHEST``, the last entry standing for all above.

    ``seen_times[r - 1]`` is how many n-grams were seen ``r`` times.  Where a small corpus gives no ratio
    between 0 and 1, half a count is taken off.
    """
    n = np.array([0, *seen_times], float)
    ratios = np.ones(HIGHEST + 2)
    beyond = (HIGHEST + 1) * n[HIGHEST + 1] / n[1] if n[1] else 0
    for r in range(1, HIGHEST + 1):
        ratio = ((r + 1) * n[r + 1] / n[r] / r - beyond) / (1 - beyond) if n[r] and beyond != 1 else 0
        ratios[r] = ratio if 0 < ratio < 1 else (r - 0.5) / r
    return ratios


def _discounted(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    return counts * ratios[np.minimum(counts, HIGHEST + 1)]


class Ngrams:
    """Tokens and word pairs of one block, and the distinct keys it asks about."""

    def __init__(self, part: pa.Table, folds: int, fold: int):
        docs = [np.append(hashes_of(words_of(t, lower=True)), END) for t in part["text"].to_pylist()]
        self.sizes = np.array([len(d) for d in docs])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.held = np.array([held_out(i, folds, fold) for i in part["doc_id"].to_pylist()])
        self.trained = np.repeat(~self.held, self.sizes)
        tokens = np.concatenate(docs)
        before = np.r_[START, tokens[:-1]]
        before[self.first] = START
        self.words, self.word = np.unique(np.r_[START, tokens], return_inverse=True)
        self.start, self.word = self.word[0], self.word[1:]
        self.before = np.r_[self.start, self.word[:-1]]
        self.before[self.first] = self.start
        joined = np.stack([before, tokens], axis=1).ravel()
        self.pairs, self.at, self.pair = np.unique(window_hashes(joined, 2)[::2], return_index=True, return_inverse=True)
        self.order = np.argsort(np.r_[self.words, self.pairs], kind="stable")

    def questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Every key with its training count and its kind."""
        words = np.bincount(self.word[self.trained], minlength=len(self.words))
        words[self.start] = np.count_nonzero(~self.held)
        kinds = np.full(len(words), _TOKEN)
        kinds[self.start] = _START
        pairs = np.bincount(self.pair[self.trained], minlength=len(self.pairs))
        values = np.r_[words * 4 + kinds, pairs * 4 + _PAIR]
        return np.r_[self.words, self.pairs][self.order], values[self.order]

    def read(self, known: dict) -> None:
        """Takes the counts over all blocks, the pairs this block stands for, and the corpus figures."""
        entries = np.empty(len(self.order), np.int64)
        entries[self.order] = np.frombuffer(known[_COUNTS], np.int64)
        self.word_count, self.pair_count = entries[: len(self.words)] >> 1, entries[len(self.words) :] >> 1
        self.owned = (entries[len(self.words) :] & 1 == 1) & (self.pair_count > 0)
        self.total, self.distinct, *seen = json.loads(known[_STATS])
        single, self.ratios = discounts(seen[: HIGHEST + 1]), discounts(seen[HIGHEST + 1 :])
        freed = sum(seen[r - 1] * r * (1 - single[r]) for r in range(1, HIGHEST + 1))
        total = self.total + (freed == 0)  # one imagined unseen token, if nothing else frees mass
        unseen = (freed or 1) / total
        self.alone = np.where(self.word_count > 0, _discounted(self.word_count, single) / total, unseen)


def _merged_counts(group: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Count of each key over the blocks at hand, with its kind."""
    counts, kinds = np.zeros(n, np.int64), np.zeros(n, np.int64)
    np.add.at(counts, group, values >> 2)
    kinds[group] = values & 3
    return counts * 4 + kinds


def _total(group: np.ndarray, values: np.ndarray, merged: np.ndarray, above: bytes | None) -> np.ndarray:
    """Count of each key over all blocks, doubled, plus one for the first block that holds it."""
    known = (merged >> 2) * 2 + 1 if above is None else np.frombuffer(above, np.int64)
    first = np.zeros(len(group), np.int64)
    first[np.unique(group, return_index=True)[1]] = 1
    return (known & ~1)[group] + (known & 1)[group] * first


def _figures(part: pa.Table) -> pa.Table:
    """Tokens, distinct tokens and how many tokens and pairs were seen 1, 2, ... times in one key range."""
    values = np.concatenate([np.frombuffer(unpack_values(x), np.int64) for x in part["vals"].to_pylist()])
    keys, order, starts = distinct_keys(np.concatenate([unpack_keys(x) for x in part["keys"].to_pylist()]))
    counts, kinds = np.add.reduceat(values[order] >> 2, starts), values[order][starts] & 3
    words, pairs = counts[(kinds == _TOKEN) & (counts > 0)], counts[kinds == _PAIR]
    seen = [int((x == r).sum()) for x in (words, pairs) for r in range(1, HIGHEST + 2)]
    return pa.table({"figures": pa.array([[int(words.sum()), len(words), *seen]], pa.list_(pa.int64()))})


def _merged_sums(group: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    merged = np.zeros(n, _SUMS)
    merged["seen"], merged["alone"] = np.bincount(group, sums["seen"], n), np.bincount(group, sums["alone"], n)
    merged["count"][group] = sums["count"]  # the same in every block
    return merged


def _weights(group: np.ndarray, sums: np.ndarray, merged: np.ndarray, above: bytes | None) -> np.ndarray:
    """Backoff weight of each context; negative where an imagined unseen pair had to free the mass."""
    if above is not None:
        return np.frombuffer(above, np.float64)[group]
    seen, alone, count = (merged[name] for name in ("seen", "alone", "count"))
    full = count - seen < 1e-6 * np.maximum(count, 1)
    weight = (1 - np.where(full, count, seen) / (count + full)) / (1 - alone)
    return np.where(full, -weight, weight)[group]


_SUMS = np.dtype([("seen", "f8"), ("alone", "f8"), ("count", "f8")])


def score_texts(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Scores every text by a Katz model of word pairs learnt from the documents outside one fold.

    Documents whose CRC-32 of ``doc_id`` leaves remainder ``fold`` modulo ``folds`` are held out.  Letters A
    to Z are lowered; each text ends with one end token, so an empty or null text has one token.  Returns
    per document whether it was held out, its tokens, those known from training, all training tokens, the
    log10 probability under add-one single-word counts, and the model's.  Repeated rows are scored, and
    learnt from, each time.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    count = block_count(docs)
    blocks = in_blocks(docs.select("doc_id", "text"), count)

    def send_counts(part: pa.Table, _: dict) -> tuple[np.ndarray, np.ndarray]:
        return Ngrams(part, folds, fold).questions()

    def send_sums(part: pa.Table, known: dict) -> tuple[np.ndarray, np.ndarray]:
        own = Ngrams(part, folds, fold)
        own.read(known)
        sums = np.zeros(len(own.words), _SUMS)
        at = own.at[own.owned]
        sums["seen"] = np.bincount(own.before[at], _discounted(own.pair_count[own.owned], own.ratios), len(sums))
        sums["alone"] = np.bincount(own.before[at], own.alone[own.word[at]], len(sums))
        sums["count"] = own.word_count
        return own.words, sums

    def score(part: pa.Table, known: dict) -> pa.Table:
        own = Ngrams(part, folds, fold)
        own.read(known)
        weights = np.frombuffer(known[_WEIGHTS], np.float64)
        context = own.word_count + (weights < 0)
        pairs = own.pair_count[own.pair]
        seen = _discounted(pairs, own.ratios) / np.maximum(context[own.before], 1)
        backed_off = np.where(own.word_count > 0, np.abs(weights), 1)[own.before] * own.alone[own.word]
        counts = own.word_count[own.word]
        base = np.log10((counts + 1) / (own.total + own.distinct + 1))
        return pa.table({
            "doc_id": part["doc_id"],
            "held_out": own.held,
            "n_tokens": own.sizes,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), own.first),
            "train_tokens": np.full(len(own.sizes), own.total),
            "base_score": np.add.reduceat(base, own.first),
            "score": np.add.reduceat(np.log10(np.where(pairs > 0, seen, backed_off)), own.first),
        })

    asked = gathered(ask(blocks, send_counts), _merged_counts, np.int64, count)
    figures = asked[-1].groupBy("bucket").applyInArrow(_figures, "figures array<long>").agg(
        *[F.sum(F.col("figures")[i]).alias(f"f{i}") for i in range(2 + 2 * (HIGHEST + 1))]
    )
    stats = figures.select(
        F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"),
        F.lit(_STATS).alias("kind"),
        F.lit(0).alias("bucket"),
        F.concat(F.lit("\x00"), F.to_json(F.array(*figures.columns))).cast("binary").alias("data"),  # bytes as they are
    )
    counts = answer(asked, _merged_counts, _total, _COUNTS, np.int64).unionAll(stats)
    sums = gathered(ask(blocks, send_sums, counts), _merged_sums, _SUMS, count)
    weights = answer(sums, _merged_sums, _weights, _WEIGHTS, _SUMS)
    return finish(blocks, score, counts.unionAll(weights), _SCORES)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the Katz model and under single-word counts."""
    return score_texts(read_table(spark, data_dir, "documents"))
