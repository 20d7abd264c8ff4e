"""Each stage of the corpus preparation on made-up documents with repeated and missing ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, n_chars long, n_words string, row string, block int, quality string, key string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "and", f"word{rng.randrange(900)}", f"more{rng.randrange(900)}"]) for _ in range(words)) + "."


A, B, C, D = (prose(k, 80) for k in range(4))


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), f"w{i}", "r", 3, "q", "k") for i, t in rows], COLUMNS)


def left(docs):
    """Ids and texts, with every other column checked."""
    assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    rows = docs.collect()
    assert all((r.n_words, r.row, r.block, r.quality, r.key, r.n_chars) == (f"w{r.doc_id}", "r", 3, "q", "k", len(r.text or "")) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_quality_keeps_clean_documents_of_any_language(spark):
    clean = [(1, A), (1, B), (None, C), (7, " ".join(f"слово{k} и речь" for k in range(40)) + ".")]
    docs = table(spark, [*clean, (3, "short"), (4, None), (5, ""), (6, "## $$ " * 60), (8, "again " * 100)])
    assert left(pipeline.keep_good(spark, docs, "")) == sorted(clean, key=str)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, A), (1, B), (2, C), (2, A), (None, C), (None, C), (None, D), (3, f"{B} end"), (4, None), (4, None), (5, " ")]
    got = left(pipeline.keep_one_of_each(spark, table(spark, rows), ""))
    assert got == sorted([(1, A), (1, B), (2, C), (None, D), (4, None), (4, None), (5, " ")], key=str)


def test_repeated_passages_stay_once(spark):
    rows = [(1, A), (2, f"{B}\n{A}"), (2, A), (None, f"{A} {C}"), (3, D), (4, None), (5, "")]
    got = left(pipeline.keep_first_passages(spark, table(spark, rows), ""))
    assert got == sorted([(1, A), (2, B), (None, C), (3, D)], key=str)


@pytest.mark.parametrize("rows", [[], [(1, A), (1, B), (None, f"{B} {C}"), (2, A), (3, None)]])
def test_stages_follow_each_other(spark, tmp_path, rows):
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == ({1, None} if rows else set())
