"""Text quality by weak supervision.

No single rule decides.  Each rule votes good (1), bad (-1) or abstains (0), and
expectation-maximisation estimates how accurate each rule is from how the rules agree
over the whole corpus, without labels.  A document is kept when its posterior
probability of being good is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.graph import stored
from eventrisk.llm.words import hashes_of, slices, window_hashes, words_of
from eventrisk.sources.tables import read_table

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    b"the of and to in is that it for with as on by this are be at from or an "
    b"der die das und in zu den mit von ist ein eine nicht sich auf des im dem "
    b"le la les de des et en un une du que est pour dans qui par sur pas au "
    b"el los las y que del se por con una para es al lo como su".split()
)
_SYMBOLS = b"#*$%&|<>"
_OTHERS = bytes(b for b in range(256) if b not in _SYMBOLS and b not in b"\x20\x09\x0a\x0b\x0c\x0d")
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_stop_words", "n_upper", "n_lower", "n_marks", "n_symbol_words",
]


def measures(text: str | None) -> tuple[int, ...]:
    """The figures that the rules look at, in the order of ``_MEASURES``."""
    words = words_of(text)
    if not words:
        return (0,) * len(_MEASURES)
    data = text.encode("utf-8", "surrogatepass")
    without = lambda chars: len(data) - len(data.translate(None, chars))
    lines = [x for x in data.split(b"\n") if x.strip()]
    triples = window_hashes(hashes_of(words), 3)
    order = np.argsort(triples)
    same = triples[order][1:] == triples[order][:-1]
    repeated = np.zeros(len(words) + 1, np.int32)
    twice = np.zeros(len(triples), np.int32)
    twice[order[1:][same]] = twice[order[:-1][same]] = 1
    repeated[: len(twice)] += twice
    repeated[3 : 3 + len(twice)] -= twice[: len(repeated) - 3]
    return (
        len(words),
        len(text) - len(data) + sum(map(len, words)),
        without(_SYMBOLS),
        len(lines) - len(set(lines)),
        int(np.count_nonzero(np.cumsum(repeated[:-1]))),
        len(lines),
        sum(map(STOP_WORDS.__contains__, words)),
        without(_UPPER),
        without(_LOWER),
        without(b"!?"),
        len(data.translate(None, _OTHERS).split()),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.array([measures(t) for t in batch["text"].to_pylist()], np.int64).reshape(-1, len(_MEASURES))
        yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, found.T)], ["row", *_MEASURES])


def _vote(good: Column, bad: Column) -> Column:
    return F.when(F.col("n_words") == 0, -1).when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Each rule's vote on a measured document."""
    words, share = F.col("n_words"), lambda c: F.col(c) / F.col("n_words")
    letters = F.col("n_upper") + F.col("n_lower")
    return {
        "length": _vote(words >= 50, words < 10),
        "word_length": _vote(share("word_chars").between(3.5, 8), ~share("word_chars").between(2.5, 11)),
        "symbols": _vote(share("n_symbols") < 0.02, share("n_symbols") > 0.1),
        "symbol_words": _vote(share("n_symbol_words") < 0.05, share("n_symbol_words") > 0.3),
        "repeated_lines": _vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "repeated_words": _vote(share("n_repeat_words") < 0.1, share("n_repeat_words") > 0.3),
        # Few stop words may also mean a language without a list, so this rule never speaks against a text.
        "stop_words": _vote(share("n_stop_words") > 0.1, F.lit(False)),
        "capitals": _vote(F.col("n_upper") < 0.15 * letters, F.col("n_upper") > 0.3 * letters),
        "marks": _vote(share("n_marks") < 0.05, share("n_marks") > 0.2),
    }


def learn_weights(votes: np.ndarray, counts: np.ndarray, rounds: int = 300) -> tuple[float, np.ndarray]:
    """Log odds of good before any vote, and what each rule's bad, missing and good vote adds to them.

    ``votes`` holds one distinct vote pattern per row, ``counts`` how many documents cast it.
    Expectation-maximisation estimates how often each rule casts each vote on good and on bad documents,
    that is its accuracy on either.  It starts from documents without a bad vote being good, and every
    estimate includes a few imagined documents on which the rules are right, so that a small corpus or one
    without bad texts gives no extreme weights.  A bad vote never speaks for a document, nor a good one
    against it.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((votes == -1).any(axis=1), 0.3, 0.95)
    imagined = 1 + 0.002 * counts.sum()
    for _ in range(rounds):
        on_good = np.tensordot(counts * good, cast, 1) + imagined * np.array([0.02, 0.18, 0.8])
        on_bad = np.tensordot(counts * (1 - good), cast, 1) + imagined * np.array([0.5, 0.3, 0.2])
        weights = np.log(on_good / on_good.sum(axis=1, keepdims=True)) - np.log(on_bad / on_bad.sum(axis=1, keepdims=True))
        weights = np.clip(weights, [-8, -1, 0], [0, 1, 8])
        start = float(np.log((counts @ good + 4 * imagined) / (counts @ (1 - good) + imagined)))
        new = posterior(votes, start, weights)
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return start, weights


def posterior(votes: np.ndarray, start: float, weights: np.ndarray) -> np.ndarray:
    """Probability that documents with these votes are good."""
    return 1 / (1 + np.exp(-start - weights[np.arange(votes.shape[1]), votes + 1].sum(axis=1)))


def rate_texts(docs: DataFrame, threshold: float = 0.5, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` (all by default) of every row of ``docs`` as struct ``row``, with its measures, votes, ``quality`` (posterior) and verdicts.

    ``base_failed`` marks texts of fewer than 50 words and those with over half of their words in repeated
    three-word windows; they are never ``kept``.  A null text counts as empty.  Rule accuracies are learnt
    from the vote patterns of all rows, of which there are at most three to the power of the rules' number.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns])
    kinds = f"row {docs.select(row.alias('row')).schema['row'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in _MEASURES)
    measured = docs.select(row.alias("row"), F.col("text").cast("string").alias("text")).mapInArrow(_measured, kinds)
    voted = measured.withColumn("votes", F.array(*[v.cast("int") for v in rules().values()]))
    voted = stored(voted, "quality-votes")
    patterns = voted.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([p.votes for p in patterns], int).reshape(-1, len(rules()))
    start, weights = learn_weights(votes, np.array([p["count"] for p in patterns], float))
    odds = F.lit(start)
    for k, row_weights in enumerate(weights.tolist()):
        odds = odds + F.element_at(F.array(*map(F.lit, row_weights)), F.col("votes")[k] + 2)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rated = voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    rated = rate_texts(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return rated.select(F.col("row.doc_id").alias("doc_id"), *_MEASURES[:5], "base_failed", "kept", "quality", "votes")
