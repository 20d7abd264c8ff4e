"""License statements inside texts.

Texts and license templates are seen as shingles of five lower-cased words without
outer punctuation; comment marks and other words without letters or digits are left out.  Every shingle of a text is
looked up among those of all templates, so no notice is missed by chance.  Matches count
only if a stretch of twice the template's length holds a high enough share of its shingles,
and with them the words that tell licenses apart, such as the version.  Where matches of
several licenses overlap, the one with most shingles counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.words import WordHashes, window_hashes, words_of
from eventrisk.sources.tables import read_table

_GNU = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_ONLY = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} "
    "as published by the Free Software Foundation"
)
_GNU_SHORT = "This work is licensed under the GNU {name}, version {version}."


def _gnu(name: str, version: str) -> list[str]:
    return [t.format(work=work, name=name, version=version) for t in (_GNU, _GNU_ONLY) for work in ("program", "library")] + [
        _GNU_SHORT.format(name=name, version=version)
    ]


def _creative_commons() -> dict[str, list[str]]:
    names = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    return {
        f"CC-{code}-{version}": [
            f"Licensed under CC {code} {version}.",
            f"This work is licensed under CC {code} {version}.",
            f"licensed under a Creative Commons {name} {version} {scope} License",
        ]
        for code, name in names.items()
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
    }


# Customary notices of common licenses: one-line statements and the first sentences of the standard texts.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
} | _creative_commons()
SHINGLE = 5
_FOUND = "doc_id long, license string, start_word long, containment double"


_LETTER = re.compile(r"[^\W_]")


def _bare_word(word: str) -> str:
    """``word`` without outer punctuation and a closing ``.0``; empty if it has no letter or digit."""
    first = _LETTER.search(word)
    return word[first.start() : len(word) - _LETTER.search(word[::-1]).start()].removesuffix(".0") if first else ""


class _BareWords(WordHashes):
    """Hash of each word's bare form; 0 if that is empty."""

    def __missing__(self, word: bytes) -> int:
        bare = _bare_word(word.decode("utf-8", "surrogatepass")).encode("utf-8", "surrogatepass")
        if len(self) >= self.limit:
            self.clear()
        value = xxhash.xxh3_64_intdigest(bare) if bare else 0
        if len(word) <= 64:
            self[word] = value
        return value


_bare = _BareWords()


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with letters or digits, in order, and their places among all words."""
    words = words_of(text, lower=True)
    hashes = np.fromiter(map(_bare.__getitem__, words), np.uint64, len(words))
    places = np.flatnonzero(hashes)
    return hashes[places], places


def _shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's shingles, in order."""
    return window_hashes(_words(text)[0], SHINGLE)


def _telling(text: str) -> np.ndarray:
    """Hashes of the word pairs that name a version, or one of the GNU licenses."""
    words = [w for w in (_bare_word(w.decode()) for w in words_of(text, lower=True)) if w]
    pairs = window_hashes(_words(text)[0], 2)
    return pairs[[first == "gnu" or any(map(str.isdigit, second)) for first, second in pairwise(words)]]


class Templates:
    """The templates' shingles, which templates hold each, and the word pairs that no match may lack."""

    def __init__(self, templates: dict[str, list[str]]):
        self.sets = [(name, np.unique(_shingles(t))) for name, texts in templates.items() for t in texts]
        if not all(len(s) for _, s in self.sets):
            raise ValueError(f"a license template needs at least {SHINGLE} words")
        self.telling = [_telling(t) for texts in templates.values() for t in texts]
        self.holders: dict[int, list[int]] = {}
        for k, (_, own) in enumerate(self.sets):
            for shingle in own.tolist():
                self.holders.setdefault(shingle, []).append(k)
        self.prefixes = np.zeros(1 << 20, bool)
        self.prefixes[[shingle >> 44 for shingle in self.holders]] = True

    def held(self, shingles: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Per template, place and value of each of its shingles in a text, in order."""
        found: dict[int, list[tuple[int, int]]] = {}
        near = np.flatnonzero(self.prefixes[(shingles >> np.uint64(44)).astype(np.int64)])
        for at, shingle in zip(near.tolist(), shingles[near].tolist()):
            for k in self.holders.get(shingle, ()):
                found.setdefault(k, []).append((at, shingle))
        return found


def _stretches(held: list[tuple[int, int]], size: int, share: float) -> Iterator[tuple[float, int, int]]:
    """Containment, first and last shingle of each separate stretch that holds ``share`` of a template of ``size`` shingles.

    Stretches that overlap count once, by the fullest and then the shortest.
    """
    best, counts, low = None, Counter(), 0
    for at, shingle in held:
        counts[shingle] += 1
        while at - held[low][0] >= 2 * size or counts[held[low][1]] > 1:
            counts[held[low][1]] -= 1
            if not counts[held[low][1]]:
                del counts[held[low][1]]
            low += 1
        if len(counts) < share * size:
            continue
        found = (len(counts) / size, held[low][0], at)
        if best and found[1] > best[2]:
            yield best
            best = None
        if not best or (found[0], found[1] - at) > (best[0], best[1] - best[2]):
            best = found
    if best:
        yield best


def _matches(known: Templates, words: np.ndarray, share: float) -> dict[str, tuple[float, int]]:
    """Per license, the containment of its best match and minus the place of its first shingle."""
    shingles = window_hashes(words, SHINGLE)
    found = []
    for k, held in known.held(shingles).items():
        name, wanted = known.sets[k]
        for part, first, last in _stretches(held, len(wanted), share):
            if np.isin(known.telling[k], window_hashes(words[first : last + SHINGLE], 2)).all():
                found.append((round(part * len(wanted)), part, -first, last, name))
    best: dict[str, tuple[float, int]] = {}
    taken = np.full(len(shingles), "", object)
    for _, part, at, last, name in sorted(found, reverse=True):
        if all(other in ("", name) for other in taken[-at : last + 1]):
            taken[-at : last + 1] = name
            best[name] = max(best.get(name, (0.0, 0)), (part, at))
    return best


def _scan(templates: dict[str, list[str]], share: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words, places = _words(text)
                found = _matches(known, words, share)
                rows += [(doc, name, int(places[-at]), held) for name, (held, at) in sorted(found.items())]
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.int64(), pa.string(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in _FOUND.split(", ")])

    return scan


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, share: float = 0.8) -> DataFrame:
    """Licenses stated in each text: ``doc_id``, ``license``, ``start_word`` and ``containment``.

    ``containment`` is the share of a template's shingles found within one stretch; the best match of each
    license counts, the first of equal ones, unless a longer match of another license overlaps it.  Null texts and texts of fewer than five words state none and
    give no row.  Repeated rows give repeated results.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan(TEMPLATES if templates is None else templates, share), _FOUND)


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses stated in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
