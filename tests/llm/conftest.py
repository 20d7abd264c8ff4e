"""Small made-up texts for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="session")
def odd_documents():
    """(doc_id, text): random prose, copies, near copies, shared passages, and rows with nothing usual about them."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    passage, base = prose(60), prose(150).split()
    texts += [f"{prose(20)} {passage}\n{prose(9)}" for _ in range(8)]
    for changed in (0, 0, 1, 2, 3, 5, 8, 12, 20):
        copy = list(base)
        for _ in range(changed):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [None, "", "  \n\t ", "one", "one", "two words", "TWO words", "é ß\x85x 日本語", "same " * 3000, "x" * 5000]
    rows = list(enumerate(texts))
    return [*rows, rows[3]]  # one row comes twice


@pytest.fixture(scope="session")
def documents(spark, odd_documents):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(i, t, i % 3, "en") for i, t in odd_documents]
    return spark.createDataFrame(rows, "doc_id long, text string, block int, lang string").repartition(3)
