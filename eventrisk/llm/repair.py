"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn.  Each turn may be kept, given another role or deleted, and empty
turns may be inserted; the cheapest edits follow from one pass over the turns, from the
last to the first, with a vector of four numbers: the cost of the rest of the
conversation from each state of that pattern.

Those vectors differ from their least entry by a few small numbers only, so only some
dozen of them exist.  As in the method of the Four Russians, what every block of four
turns does to every such vector is computed once, and conversations are then processed
by looking up whole blocks.  Only to read off the edits is a block taken apart again,
from its end backward; the first choice that still reaches the least cost is the least in
the alphabet, so ties are settled alike everywhere.

Texts are looked at once, to turn each turn into one symbol.  Symbols travel in pieces of
bounded length, so a task holds one piece at a time of a conversation of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.operators.graph import stored
from eventrisk.llm.turns import block_of, joined_digests, reference, running_sums

BLOCK = 4  # turns looked up at once
PIECE = 4096  # turns of a conversation that travel in one row; a multiple of BLOCK
DELETE, REROLE, INSERT, UNFINISHED = 3, 2, 2, 1

# States: nothing yet, after a system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # where an inserted turn, or one with a new role, leads
_KEPT = {(_START, 0): _SYSTEM, (_START, 1): _USER, (_SYSTEM, 1): _USER, (_ASSISTANT, 1): _USER, (_USER, 2): _ASSISTANT}
_ENDS = (0, 2 * INSERT, INSERT, 0)
# A symbol is 3 * role + fault, with roles s, u, a, other and faults none, unfinished, to be deleted.
_SYMBOLS = 12
_FOLLOWS = np.zeros((4, 4), bool)
_FOLLOWS[[0, 1, 2], [1, 2, 1]] = True


def before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    role, fault = divmod(symbol, 3)
    own = []
    for state in range(4):
        ways = [DELETE + costs[state]]
        if fault != 2:
            ways.append(REROLE + fault * UNFINISHED + costs[_NEXT[state]])
            if (state, role) in _KEPT:
                ways.append(fault * UNFINISHED + costs[_KEPT[state, role]])
        own.append(min(ways))
    for _ in range(3):  # turns may be inserted first
        own = [min(own[state], INSERT + own[_NEXT[state]]) for state in range(4)]
    return tuple(own)


class BlockTable:
    """What each block of symbols makes of each vector of costs.

    ``vectors`` are the reachable vectors less their least entry.  For vector ``v`` after a block with number
    ``code`` (its symbols as digits to the base 12), ``moved[v][code]`` is the vector before it and
    ``added[v][code]`` what the least entry grew by.
    """

    def __init__(self):
        places = {_ENDS: 0}
        steps = []
        for vector in (waiting := [_ENDS]):
            row = []
            for symbol in range(_SYMBOLS):
                costs = before(vector, symbol)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in places:
                    places[costs] = len(places)
                    waiting.append(costs)
                row.append((places[costs], least))
            steps.append(row)
        self.vectors = waiting
        self.steps = steps
        one, grown = (np.array([[cell[k] for cell in row] for row in steps]) for k in (0, 1))
        moved, added = one, grown
        for _ in range(BLOCK - 1):  # a symbol put in front of every shorter block
            moved, added = one[moved], added[:, :, None] + grown[moved]
            moved, added = (x.transpose(0, 2, 1).reshape(len(steps), -1) for x in (moved, added))
        self.moved, self.added = moved.astype(np.int16), added.astype(np.int16)

    def back(self, end: int, symbols: np.ndarray) -> tuple[list[int], int]:
        """The vector after each block of a piece, from the last to the first, then the one before all; and the growth."""
        whole = len(symbols) // BLOCK * BLOCK
        ends, total = [end], 0
        for symbol in symbols[whole:][::-1].tolist():
            end, more = self.steps[end][symbol]
            total += more
        if whole < len(symbols):
            ends.append(end)
        codes = symbols[:whole].reshape(-1, BLOCK).astype(np.int64) @ (_SYMBOLS ** np.arange(BLOCK - 1, -1, -1))
        for code in codes[::-1].tolist():
            total += int(self.added[end, code])
            end = int(self.moved[end, code])
            ends.append(end)
        return ends, total


@lru_cache(1)
def block_table() -> BlockTable:
    return BlockTable()


@lru_cache(200_000)
def edits(end: int, symbols: bytes, state: int) -> tuple[tuple[str, ...], int]:
    """The cheapest edits of a block from ``state``, and the state after it.

    One string per turn: ``u`` or ``a`` for each turn inserted before it, then ``-`` (deleted), ``=`` (kept),
    ``U`` or ``A`` (new role).
    """
    costs = [block_table().vectors[end]]
    for symbol in reversed(symbols):
        costs.append(before(costs[-1], symbol))
    costs.reverse()
    found = []
    for k, symbol in enumerate(symbols):
        role, fault = divmod(symbol, 3)
        plan = ""
        while True:
            left, after = costs[k][state], costs[k + 1]
            if DELETE + after[state] == left:
                plan += "-"
                break
            if INSERT + costs[k][_NEXT[state]] == left:
                state = _NEXT[state]
                plan += "?sua"[state]
                continue
            if fault != 2 and (state, role) in _KEPT and fault * UNFINISHED + after[_KEPT[state, role]] == left:
                state = _KEPT[state, role]
                plan += "="
                break
            state = _NEXT[state]
            plan += "?SUA"[state]
            break
        found.append(plan)
    return tuple(found), state


def _costed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces from the last to the first of each conversation: the vector after each, and the whole cost with the first."""
    table = block_table()
    conversation, end, total = None, 0, 0
    for batch in batches:
        last, ends, costs = [], [], []
        for conv_id, piece, symbols in zip(*(batch[c].to_pylist() for c in ("conv_id", "piece", "symbols"))):
            last.append(conv_id != conversation)
            if last[-1]:
                conversation, end, total = conv_id, 0, 0
            ends.append(end)
            passed, more = table.back(end, np.frombuffer(symbols.encode(), np.uint8) - 65)
            end, total = passed[-1], total + more
            costs.append(total + table.vectors[end][_START] if piece == 0 else 0)
        kept = [batch[c] for c in ("conv_id", "piece", "symbols")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(last, pa.bool_()), pa.array(ends, pa.int32()), pa.array(costs, pa.int64())], ["conv_id", "piece", "symbols", "last", "end", "cost"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces from the first to the last of each conversation: the edits of each turn, and illegal neighbours."""
    table = block_table()
    conversation, state, role = None, _START, None
    for batch in batches:
        plans, illegal = [], []
        columns = (batch[c].to_pylist() for c in ("conv_id", "symbols", "last", "end"))
        for conv_id, symbols, last, end in zip(*columns):
            if conv_id != conversation:
                conversation, state, role = conv_id, _START, None
            codes = np.frombuffer(symbols.encode(), np.uint8) - 65
            roles = codes // 3 if role is None else np.r_[role, codes // 3]
            illegal.append(int(np.count_nonzero(~_FOLLOWS[roles[:-1], roles[1:]])))
            role = roles[-1]
            after = table.back(end, codes)[0][-2::-1]
            found: list[str] = []
            for k, stop in enumerate(after):
                plan, state = edits(stop, codes[k * BLOCK : (k + 1) * BLOCK].tobytes(), state)
                found += plan
            while last and state in (_SYSTEM, _USER):
                state = _NEXT[state]
                found[-1] += "?sua"[state]
            plans.append(found)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["piece"], batch["cost"], pa.array(illegal, pa.int64()), pa.array(plans, pa.list_(pa.string()))],
            ["conv_id", "piece", "cost", "illegal", "plans"],
        )


def _judged(turns: DataFrame) -> DataFrame:
    """Turns with a conversation, their place ``at`` from 1 and each one's first fault."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    rows = rows.withColumns({"block": block_of(F.col("turn")), "at": F.lit(1).cast("long"), **reference(F.col("role"), F.col("text"))})
    rows = stored(running_sums(rows, "conv_id", ["turn", "role", "text"], ["at"]), "turns-in-order")
    first = rows.groupBy("conv_id", "ref_a", "ref_b").agg(F.min("at").alias("at")).select("conv_id", "at", F.lit(True).alias("new"))
    last_mark = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last_mark == "", "blank").when(F.col("new").isNull(), "duplicate").when(~last_mark.isin(".", "!", "?"), "truncated")
    return rows.join(first, ["conv_id", "at"], "left").select("conv_id", "at", "turn", "role", "text", fault.alias("fault"))


def repair_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation: its figures, and its turns with what becomes of them.

    Turns count in the order of ``turn`` (null first, ties by role and text); a null role or text is empty.
    A turn's first fault counts: ``blank`` (no character but white space), ``duplicate`` (role and text seen
    earlier in the conversation) or ``truncated`` (its last character other than white space is none of
    ``.!?``).  Blank and repeated turns are deleted.  Deleting costs 3, a new role or an inserted empty
    turn 2, and leaving a truncated turn 1.  Rows without a ``conv_id`` are ignored, as are other columns.

    The first table has one row per conversation with turns: ``gaps`` (turn numbers missing between the
    least and the greatest), the number of each fault, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit`` (D, I, K or R for each edit in order, of equally cheap ones the first in the
    alphabet).  The second has ``conv_id``, ``at``, the turn as it was, its ``fault`` and ``repaired``: the array of
    turns (role, text) that replace it.
    """
    rows = stored(_judged(turns), "judged-turns")
    place = F.position(F.substring("role", 1, 1), F.lit("sua"))
    role = F.when((F.col("role") == "") | (place == 0), 3).otherwise(place - 1)
    weight = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    symbol = F.char((65 + 3 * role + weight).cast("long"))
    piece = F.floor((F.col("at") - 1) / PIECE).cast("long")
    pieces = rows.groupBy("conv_id", piece.alias("piece")).agg(F.sort_array(F.collect_list(F.struct("at", symbol.alias("symbol")))).alias("all"))
    pieces = pieces.select("conv_id", "piece", F.array_join("all.symbol", "").alias("symbols"))
    pieces = pieces.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece"))
    costed = pieces.mapInArrow(_costed, "conv_id long, piece long, symbols string, last boolean, end int, cost long")
    costed = costed.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    plans = stored(costed.mapInArrow(_edited, "conv_id long, piece long, cost long, illegal long, plans array<string>"), "turn-edits")

    audit = F.translate(F.array_join("plans", ""), "ua-=UA", "IIDKRR")
    edited = plans.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("piece", audit.alias("audit"))))["audit"], "").alias("audit"),
    )
    numbers = rows.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    counted = numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    each = plans.select("conv_id", "piece", F.posexplode("plans").alias("place", "plan"))
    each = each.select("conv_id", (F.col("piece") * PIECE + F.col("place") + 1).alias("at"), "plan")
    return counted.join(edited, "conv_id"), rows.join(each, ["conv_id", "at"]).withColumn("repaired", _turns_of(F.col("plan"))).drop("plan")


def _turns_of(plan: Column) -> Column:
    """The turns that the edits of one turn leave, in order."""

    def turn(edit: Column) -> Column:
        role = F.when(edit == "=", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant")
        return F.struct(role.alias("role"), F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text"))

    return F.transform(F.filter(F.split(plan, ""), lambda edit: ~edit.isin("-", "")), turn)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: the figures of ``repair_turns`` and a digest of the repaired turns.

    ``repaired_sha256`` is taken over ``role:text`` of all turns, joined by newlines.  Conversations of which no
    turn is left have zeros, no edits and the digest of nothing.
    """
    figures, repaired = repair_turns(turns)
    line = F.nullif(F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), F.lit(""))
    digests = joined_digests(repaired.select("conv_id", "at", line.alias("line")), "conv_id", "at", "line", "\n")
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    out = ids.join(figures, "conv_id", "left").join(digests, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
