"""The prefix trie of forked conversations and the repair of damaged ones, against plain computations.

All turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from eventrisk.llm import prefixes, repair, turns
from eventrisk.llm.prefixes import prefix_nodes
from eventrisk.llm.repair import before, block_table, repair_report, repair_turns

TURNS = "conv_id long, turn long, role string, text string, block string, at int, length int"
FORKS = "conv_id long, base_id long, head long"
NOTHING = hashlib.sha256(b"").hexdigest()
STEPS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows) -> dict[int, list[tuple[int | None, str, str]]]:
    found = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            found[conv_id].append((turn, role or "", text or ""))
    return found


def made_up_turns(seed: int) -> list[tuple]:
    """Short conversations from few texts, a long one, odd values, and rows without a conversation."""
    rng = random.Random(seed)
    texts = ["Hello there.", "Yes!", "No", "", "  \n", None, "two words?", "ends \x85", "é 日本."]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randint(0, 7)):
            role = roles[rng.randrange(8)] if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
            rows.append((conv_id, turn if rng.random() < 0.9 else None, role, rng.choice(texts)))
    rows += [(77, turn * 3, "user" if turn % 2 else "assistant", f"turn {turn % 50}.") for turn in range(1500)]
    rows += [(None, 1, "user", "lost"), *rows[3:6]]
    return rows


def as_table(spark, rows):
    return spark.createDataFrame([(*r, "x", 5, 6) for r in rows], TURNS).repartition(5)


def expected_nodes(rows, forks):
    own = in_order(rows)
    plain = lambda c: [t[1:] for t in own.get(c, [])]
    whole = {c: plain(base)[:head] + plain(c)[head:] for c, base, head in forks}
    members, children = defaultdict(set), defaultdict(set)
    for c, content in whole.items():
        for d in range(len(content) + 1):
            node = tuple(content[:d])
            members[node].add(c)
            if d:
                children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         sha(",".join(str(c) for c in sorted(m) if len(whole[c]) == len(n))))
        for n, m in members.items()
    )


@pytest.mark.parametrize("bits", [10, 2])
def test_prefix_nodes(spark, monkeypatch, bits):
    monkeypatch.setattr(turns, "_BITS", bits)  # small blocks spread even short conversations
    rows = made_up_turns(1)
    forks = [(c, c - c % 10, c % 4) for c in range(62)] + [(77, 3, 2), (78, 77, 40), (79, 500, 3)]
    got = prefix_nodes(as_table(spark, rows), spark.createDataFrame(forks, FORKS)).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == expected_nodes(rows, forks)


def test_trie_without_forks_or_turns(spark):
    none, forks = as_table(spark, []), spark.createDataFrame([(4, 1, 2), (5, 5, 0)], FORKS)
    assert prefix_nodes(none, forks.where("false")).count() == 0
    assert [tuple(r) for r in prefix_nodes(none, forks).collect()] == [(4, 0, None, 2, 0, 1, 0, sha("4,5"))]


def test_colliding_fingerprints_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "PRIME", 3)
    rows = [(c, t, "user", f"text {c} {t}") for c in range(40) for t in range(2)]
    forks = spark.createDataFrame([(c, c, 0) for c in range(40)], FORKS)
    with pytest.raises(Exception, match="share a fingerprint"):
        prefix_nodes(as_table(spark, rows), forks).collect()


def cheapest(content, faults):
    """The least cost and of its edits the first in the alphabet, by trying all in that order."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, k, state, out = heapq.heappop(waiting)
        if (k, state) in seen:
            continue
        seen.add((k, state))
        if k == len(content) and state in ("", "a"):
            return cost, audit, out
        ways = [(2, "I", k, role, "") for role in ("user", "assistant")]
        if k < len(content):
            heapq.heappush(waiting, (cost + 3, audit + "D", k + 1, state, out))
            if faults[k] in (None, "truncated"):
                late, (_, role, text) = faults[k] is not None, content[k]
                ways += [(late, "K", k + 1, role, text), *[(2 + late, "R", k + 1, r, text) for r in ("user", "assistant")]]
        for more, edit, then, role, text in ways:
            if role[:1] in STEPS[state]:
                heapq.heappush(waiting, (cost + more, audit + edit, then, STEPS[state][role[:1]], (*out, (role, text))))


def expected_repair(conv_id, content):
    numbers = {t[0] for t in content if t[0] is not None}
    faults, seen = [], set()
    for _, role, text in content:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else None if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(content, content[1:]))
    cost, audit, out = cheapest(content, faults)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (conv_id, gaps, *counts, illegal, cost, audit, sha("\n".join(f"{r}:{t}" for r, t in out)))


@pytest.mark.parametrize("piece", [4096, 4])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE", piece)  # small pieces cut even short conversations
    rows = made_up_turns(2)
    got = repair_report(as_table(spark, rows), spark.createDataFrame([(c,) for c in [*range(62), 77, 5, None]], "conv_id long"))
    content = in_order(rows)
    expected = [expected_repair(c, content.get(c, [])) for c in [*range(62), 77]]
    assert sorted(map(tuple, got.collect())) == expected
    assert expected[61] == (61, 0, 0, 0, 0, 0, 0, "", NOTHING)


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Still here?"), (1, 2, "assistant", "Yes."), (1, 3, "assistant", " ")]
    figures, found = repair_turns(as_table(spark, rows))
    assert figures.first()["audit"] == "KIKKD"
    turns_left = [tuple(t) for r in found.orderBy("at").collect() for t in r.repaired]
    assert turns_left == [("user", "Hi."), ("assistant", ""), ("user", "Still here?"), ("assistant", "Yes.")]


def test_repair_of_an_empty_table(spark):
    none = as_table(spark, [])
    assert repair_report(none, none).count() == 0
    assert repair_turns(none)[1].count() == 0


def test_block_table_equals_single_steps():
    table, rng = block_table(), np.random.default_rng(1)
    for size in (1, 3, 4, 9, 40):
        symbols = rng.integers(0, 12, size).astype(np.uint8)
        costs = table.vectors[0]
        for symbol in symbols[::-1].tolist():
            costs = before(costs, symbol)
        ends, added = table.back(0, symbols)
        assert tuple(c + added for c in table.vectors[ends[-1]]) == costs
