"""Archives, vectors and quoted messages against plain computations."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from eventrisk.llm.near_vectors import near_vectors
from eventrisk.llm.quotes import link_quotes
from eventrisk.llm.warc import read_archives, write_archives

# Made-up payloads, some of which hold whole records or parts of one.
_RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (1, "u", None), (2, "u\r\nx", ""), (3, None, "x"), (4, "u", f"pre {_RECORD * 2}tail"), (5, "u", "WARC/1.0\r\n"),
    (6, "u", "é WARC/1.0\r\nContent-Length: 99999\r\n\r\n"), (7, "u", _RECORD * 5), (8, "u", "x"), (9, "u", "a\r\n\r\n"),
    (10, "u", _RECORD * 5), (11, "u", "end" * 900),
]


@pytest.mark.parametrize("part", ["128m", "500"])
def test_archives_return_only_true_records(spark, tmp_path, part):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(2), str(tmp_path / "a"))
    data = [(i, (h or "").encode()) for i, _, h in PAGES]
    first = {h: min(i for i, x in data if x == h) for _, h in data}
    digest = lambda h: base64.b32encode(hashlib.sha1(h).digest()).decode()
    expected = [(i, len(h), digest(h), "response" if first[h] == i else "revisit", None if first[h] == i else first[h]) for i, h in data]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = read_archives(spark, str(tmp_path / "a")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(tuple(r)[:5] for r in got) == expected


def test_vector_groups(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(size=16) * 0.18 * (k % 3)).tolist() for k in range(120)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, vectors[0], 0), (202, vectors[0], None), (203, None, 0), (204, [], 0), (205, [0.0] * 16, 0)]
    rows += [(206, [float("nan")] * 16, 0), (207, [None] * 16, 0), (208, [float("inf")] * 16, 0), (209, [1.0], 0)]
    usable = lambda v, label: label is not None and v and None not in v and np.isfinite(v).all() and any(v)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if usable(v, label)}
    labels = {i: label for i, _, label in rows}
    alike = lambda a, b: labels[a] == labels[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93
    links = {i: [j for j in unit if i in unit and i != j and alike(i, j)] for i in labels}
    root = {i: i for i in labels}
    for _ in rows:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in root}
    expected = sorted((i, len(links[i]), root[i], root[i] == i) for i in labels)
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, got.collect())) == expected


def test_replies_are_linked_by_their_quotes(spark):
    # Made-up mails: two conversations start alike, and one reply quotes a message that is not there.
    rows = [
        (1, "Who has the key?"), (2, "Who has the lamp?"),
        (3, "I do.\nOn Monday A wrote:\n> Who has  the KEY?"), (4, "I do.\n> Who has the lamp?"),
        (5, "Thanks!\n> I do.\n> > Who has the lamp?"), (6, "Fine.\n> Thanks!\n>> I do."), (7, "Hm.\n> Lost words"), (8, None), (None, "> x"),
    ]
    got = {r.message_id: r for r in link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r.reply_to for i, r in got.items() if r.reply_to} == {3: 1, 4: 2, 5: 4, 6: 5}
    assert {i: r.conversation_id for i, r in got.items()} == {1: 1, 3: 1, 2: 2, 4: 2, 5: 2, 6: 2, 7: 7, 8: 8, None: None}
    assert got[3].text == "I do." and got[5].depth == 2


def test_replies_are_linked_by_parts_of_messages(spark):
    # Made-up mails that quote a sentence, a paragraph without its greeting, a rewrapped text and two messages.
    rows = [
        (1, "Hi all,\n\nthe printer is broken. Who can mend it?\n\nBest,\nA"), (2, "Hi all,\n\nlunch is at noon\nin the small hall.\n\nBest,\nB"),
        (3, "Me.\n> Who can mend it?"), (4, "Late for me.\n> lunch is at\n> noon in the small hall."), (5, "Who?\n> Hi all,\n>\n> words never seen"),
        (6, "Hello.\nI do.\n> the printer is broken."), (7, "Hello!\nI do.\n> lunch is at noon\n> in the small hall."),
        (8, "Good.\n> I do.\n> > lunch is at noon\n> > in the small hall."), (9, "The cellar is wet."), (10, "The roof leaks."),
        (11, "Both?\n> The cellar is wet.\nAnd\n> The roof leaks."),
    ]
    got = {r.message_id: r for r in link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r.reply_to for i, r in got.items() if r.reply_to} == {3: 1, 4: 2, 6: 1, 7: 2, 8: 7, 11: 9}
    assert {i: r.conversation_id for i, r in got.items()} == {1: 1, 3: 1, 6: 1, 2: 2, 4: 2, 7: 2, 8: 2, 5: 5, 9: 9, 10: 9, 11: 9}
