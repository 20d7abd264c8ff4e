"""Corpus operators on documents against plain computations."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from eventrisk.llm import blocks, bpe, katz, packing
from eventrisk.llm.licenses import find_licenses
from eventrisk.llm.near_text import near_duplicates
from eventrisk.llm.quality import learn_weights, measures, posterior, rate_texts
from eventrisk.llm.repeats import COVERS, drop_repeats

EMPTY = "doc_id long, text string"


def words(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window,fan", [(13, 256), (30, 256), (13, 2)])
def test_repeated_passages_are_removed(documents, odd_documents, window, fan, monkeypatch):
    monkeypatch.setattr(blocks, "FAN", fan)
    first = {}
    for i, text in odd_documents:
        own = words(text)
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, text in odd_documents:
        own = words(text)
        gone = [False] * len(own)
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        expected.append((i, len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode()))
    got = drop_repeats(documents, window, keep_layout=False)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == sorted(expected)
    assert set(got.columns) == {*documents.columns, "n_words", "n_removed"}


def test_rows_sent_grow_with_the_blocks(documents, monkeypatch):
    """Twice the blocks send about twice the rows at every level, not four times as many."""
    monkeypatch.setattr(blocks, "FAN", 4)

    def rows_sent(count):
        keys = lambda docs, _: (np.arange(1, 1001, dtype=np.uint64) << np.uint64(54), np.ones(1000, np.int64))
        merge = lambda group, values, n: np.bincount(group, values, n).astype(np.int64)
        levels = blocks.gathered(blocks.ask(blocks.in_blocks(documents, count), keys), merge, np.int64, count)
        return [level.count() for level in levels]

    few, many = rows_sent(8), rows_sent(16)
    assert len(few) == len(many) == 2
    assert few[0] <= 8 * 4 and many[0] <= 16 * 4 and few[1] <= 2 * 4 * 4 and many[1] <= 4 * 4 * 4


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups(documents, odd_documents, size, percent):
    sets = {}
    for i, text in odd_documents:
        own = words(text, lower=True)
        sets[i] = {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[b] = min(root[a], root[b])
    expected = sorted((i, len(sets[i]), root[i], root[i] == i) for i, _ in odd_documents)
    assert sorted(map(tuple, near_duplicates(documents, size, percent).collect())) == expected


@pytest.mark.parametrize("fan", [256, 2])
def test_katz_scores_and_normalisation(documents, odd_documents, fan, monkeypatch):
    monkeypatch.setattr(blocks, "FAN", fan)
    tokens = [(i, [*words(t, lower=True), None]) for i, t in odd_documents]
    train = [t for i, t in tokens if zlib.crc32(str(i).encode()) % 7 != 2]
    single, pairs = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(["start", *t], t))
    seen = lambda counts: [sum(c == r for c in counts.values()) for r in range(1, katz.HIGHEST + 2)]
    d1, d2 = katz.discounts(seen(single)), katz.discounts(seen(pairs))
    cut = lambda c, d: c * d[min(c, katz.HIGHEST + 1)]
    total = sum(single.values())
    unseen = 1 - sum(cut(c, d1) for c in single.values()) / total
    alone = lambda w: cut(single[w], d1) / total if w in single else unseen
    following = defaultdict(dict)
    for (v, w), c in pairs.items():
        following[v][w] = c

    def probability(v, w):
        if v not in following:
            return alone(w)
        own = following[v]
        count, held = sum(own.values()), sum(cut(c, d2) for c in own.values())
        count += count - held < 1e-9
        if w in own:
            return cut(own[w], d2) / count
        return (1 - held / count) / (1 - sum(map(alone, own))) * alone(w)

    for v in list(following)[:20]:
        assert abs(sum(probability(v, w) for w in [*single, "never seen"]) - 1) < 1e-9
    got = sorted(katz.score_texts(documents).collect(), key=lambda r: (r.doc_id, r.score))
    assert len(got) == len(tokens)
    for row, (i, own) in zip(got, sorted(tokens, key=lambda t: t[0])):
        assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (i, len(own), sum(w in single for w in own), total)
        assert math.isclose(row.score, sum(math.log10(probability(v, w)) for v, w in zip(["start", *own], own)), rel_tol=1e-9)
        assert math.isclose(row.base_score, sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in own), rel_tol=1e-9)


def test_bpe_equals_the_tokenizer_and_round_trips(documents, odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    expected = sorted(
        (i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in odd_documents for ids in [known.encode_ordinary(t or "")]
    )
    assert sorted(map(tuple, bpe.round_trip(documents, path).collect())) == expected
    spaces = ["a  b \n\n  c ", " \t x\n y", "=" * 333 + "x", "don't  we'll", "a　　b", "ab" * 900, "\x1c!\x85 z"]
    assert [[*map(int, x.split(","))] for x in bpe.codec(path).encode(spaces)] == [known.encode_ordinary(t) for t in spaces]
    assert bpe.decode_ids(bpe.encode_texts(documents, path), path).count() == len(odd_documents)


def test_packed_pieces_cover_every_document(documents, odd_documents):
    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_texts(documents.dropDuplicates(), os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=256).collect()
    for i, text in dict(odd_documents).items():
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.05 * math.ceil(sum(r.length for r in rows) / 256) + 1


def test_quality_measures_and_weights(documents, odd_documents):
    assert measures("a b c a b c\nx\nx\n \n#") == (9, 9, 1, 1, 6, 4, 0, 0, 8, 0, 1)
    assert measures(None) == measures(" \n") == (0,) * 11
    # Made-up votes: two thirds good documents, rules right nine times in ten.
    rng = np.random.default_rng(3)
    good = rng.random(4000) < 2 / 3
    votes = np.where(rng.random((4000, 6)) < 0.9, good[:, None], ~good[:, None]) * 2 - 1
    start, weights = learn_weights(votes, np.ones(4000))
    assert ((posterior(votes, start, weights) > 0.5) == good).mean() > 0.97
    got = {r.row.doc_id: r for r in rate_texts(documents).collect()}
    assert len(got) == len(dict(odd_documents))
    assert all(r.base_failed and not r.kept for i, r in got.items() if len(words(dict(odd_documents)[i])) < 50)


def test_licenses_are_found_in_long_texts(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    filler = " ".join(f"f{i}" for i in range(3001))
    texts = [notice, f"{filler}\n{notice} {filler}", filler, None, "", notice.replace("work is", "work is not"), "Licensed under CC BY-NC 4.0."]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), EMPTY).coalesce(1)).collect()
    found = {(r.doc_id, r.license): r.start_word for r in got}
    assert found[0, "GPL-3.0"] == 0 and found[1, "GPL-3.0"] == 3001 and found[6, "CC-BY-NC-4.0"] == 0
    assert {i for i, _ in found} <= {0, 1, 5, 6}


MIT_NOTICE = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and associated documentation files (the \"Software\"), to deal",
    "in the Software without restriction",
]


@pytest.mark.parametrize("mark", ["#", "//", " *", "--"])
def test_licenses_are_found_in_comments(spark, mark):
    text = "\n".join(["x = 1", mark, *(f"{mark} {line}" for line in MIT_NOTICE)])
    (got,) = find_licenses(spark.createDataFrame([(1, text)], EMPTY)).collect()
    assert (got.license, got.start_word, got.containment) == ("MIT", 5, 1.0)


@pytest.mark.parametrize("seed", [298, 906, 2709])
def test_no_full_notice_is_missed(spark, seed):
    # Made-up notices whose hashes are all large, so that samples of the smallest hashes around them miss them.
    series = lambda name, count: " ".join(f"{name}x{k}" for k in range(count))
    notice = series(f"n{seed}", 21)
    text = " ".join([series("a", 56), notice, series("b", 55)])
    got = find_licenses(spark.createDataFrame([(1, text)], EMPTY), {"L": [notice]}).collect()
    assert list(map(tuple, got)) == [(1, "L", 56, 1.0)]


def test_similar_licenses_are_told_apart(spark):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "GPL-2.0": gnu.format("General Public License", "2"), "GPL-3.0": gnu.format("General Public License", "3"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"), "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "CC-BY-SA-4.0": "This work is licensed under CC BY-SA 4.0.", None: gnu.format("General Public License", "9"),
    }
    short = "This work is licensed under the GNU General Public License, version 2."
    rows = [*enumerate(texts.values()), (20, short), (21, f"{texts['GPL-2.0']}\n{texts['GPL-3.0']}")]
    got = sorted((r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, EMPTY)).collect())
    assert got == [*((i, name) for i, name in enumerate(texts) if name), (20, "GPL-2.0"), (21, "GPL-2.0"), (21, "GPL-3.0")]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], EMPTY)
    folder = os.environ["TOKENIZER_DIR"]
    for result in (
        drop_repeats(none), near_duplicates(none), katz.score_texts(none), rate_texts(none), find_licenses(none),
        bpe.round_trip(none, os.path.join(folder, "byte_bpe_multi_50k.tiktoken")),
        packing.pack_texts(none, os.path.join(folder, "byte_bpe_50k.tiktoken")),
    ):
        assert result.count() == 0
