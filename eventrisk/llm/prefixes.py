"""Prefix trie of conversations that branch off one another.

A fork is a conversation that opens with the first turns of another one and goes on
with its own.  Stored as text, forks repeat their common openings many times; the trie
shows how often each opening is shared and how many words a prefix cache would save.

No fork's text is ever put together.  A run of turns x1 ... xn has the fingerprint
sum(xi * B**i) modulo a prime, where xi comes from the turn's own digest.  Such
fingerprints compose: that of a fork is the one of the opening plus the difference of
two of its own, shifted by a power of B.  Equal fingerprints at one depth make a node;
every node is checked to have one last turn and one parent, which by induction makes
its members' turns equal all the way.

Each node belongs to its smallest member, so the nodes of a conversation form one
chain down to its end.  Sums over subtrees are then sums over members of what they own,
without walking the trie level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.operators.graph import stored
from eventrisk.llm.turns import block_of, joined_digests, reference, running_sums

PRIME = (1 << 31) - 1
_BASE = 1_103_515_245
_INVERSE = pow(_BASE, -1, PRIME)
_LANES = ["s0", "s1", "s2", "s3"]  # four sums of 30-bit parts of a turn's reference
_HALF = 1 << 30
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ["depth", "node_a", "node_b"]


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, by repeated squaring."""
    squares = F.array(*[F.lit(pow(base, 1 << k, PRIME)) for k in range(31)])
    start = F.struct(F.lit(1).cast("long").alias("value"), exponent.cast("long").alias("left"))

    def times(state: Column, square: Column) -> Column:
        value = F.when(state["left"] % 2 == 1, state["value"] * square % PRIME).otherwise(state["value"])
        return F.struct(value.alias("value"), F.shiftright(state["left"], 1).alias("left"))

    return F.aggregate(squares.cast("array<long>"), start, times, lambda state: state["value"])


def _node(sums: list[Column], names: tuple[str, str] = ("node_a", "node_b")) -> list[Column]:
    """Four sums packed into two numbers."""
    parts = [F.pmod(s, F.lit(PRIME)) for s in sums]
    return [(parts[0] * (PRIME + 1) + parts[1]).alias(names[0]), (parts[2] * (PRIME + 1) + parts[3]).alias(names[1])]


def _fingerprinted(turns: DataFrame) -> DataFrame:
    """Turns in order: place ``at`` from 1, words, reference, own term of each sum (``t``) and the sums up to it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        *[c.alias(name) for name, c in reference(role, text).items()],
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
        block_of(F.col("turn")).alias("block"), F.lit(1).cast("long").alias("at"),
    )
    rows = running_sums(rows, "conv_id", ["turn", "role", "ref_a", "ref_b"], ["at"]).withColumn("power", _power(_BASE, F.col("at")))
    parts = [F.col("ref_a") % _HALF, F.floor(F.col("ref_a") / _HALF), F.col("ref_b") % _HALF, F.floor(F.col("ref_b") / _HALF)]
    terms = [(p.cast("long") * F.col("power") % PRIME) for p in parts]
    rows = rows.withColumn("t", F.array(*terms)).drop("turn", "role", "power").withColumns({s: F.col("t")[k] for k, s in enumerate(_LANES)})
    return stored(running_sums(rows, "conv_id", ["at"], _LANES), "turn-fingerprints")


def _members(turns: DataFrame, forks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per fork and depth with its node and parent, and one row per fork with its length."""
    longest = forks.agg(F.max("head")).first()[0] or 0
    early = turns.where(F.col("at") <= longest)
    sums = F.array(*_LANES)
    opening = forks.join(early.withColumnRenamed("conv_id", "base_id"), "base_id").where(F.col("at") <= F.col("head"))
    opening = opening.select("conv_id", F.col("at").alias("depth"), sums.alias("s"), "t", "ref_a", "ref_b", "words")
    taken = opening.groupBy("conv_id").agg(F.max("depth").alias("taken"), F.max_by("s", "depth").alias("joint"))
    cut = early.join(forks.select("conv_id", F.col("head").alias("at")), ["conv_id", "at"]).select("conv_id", sums.alias("cut"))
    own = turns.groupBy("conv_id").agg(F.max("at").alias("own"))
    none = F.array(*[F.lit(0).cast("long")] * len(_LANES))
    whole = forks.join(taken, "conv_id", "left").join(cut, "conv_id", "left").join(own, "conv_id", "left").select(
        "conv_id", "head", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("joint", none).alias("joint"), F.coalesce("cut", none).alias("cut"),
        (F.coalesce("taken", F.lit(0)) + F.greatest(F.coalesce("own", F.lit(0)) - F.col("head"), F.lit(0))).alias("length"),
    )
    whole = stored(whole, "forks")
    # A long conversation's facts are copied once per block, so that its turns stay spread.
    spread = turns.select("conv_id", "block").distinct().join(whole.where("length > taken"), "conv_id")
    later = turns.join(spread, ["conv_id", "block"]).where(F.col("at") > F.col("head"))
    later = later.withColumn("shift", _power(_INVERSE, F.col("head") - F.col("taken")))
    moved = lambda x: F.pmod(x, F.lit(PRIME)) * F.col("shift") % PRIME
    later = later.select(
        "conv_id", (F.col("at") - F.col("head") + F.col("taken")).alias("depth"),
        F.array(*[F.col("joint")[k] + moved(F.col(s) - F.col("cut")[k]) for k, s in enumerate(_LANES)]).alias("s"),
        F.transform("t", moved).alias("t"), "ref_a", "ref_b", "words",
    )
    zero = F.lit(0).cast("long")
    roots = whole.select("conv_id", zero.alias("depth"), none.alias("s"), none.alias("t"), zero.alias("ref_a"), zero.alias("ref_b"), zero.alias("words"))
    rows = opening.unionByName(later).unionByName(roots)
    lanes = range(len(_LANES))
    rows = rows.select(
        "conv_id", "depth", *_node([F.col("s")[k] for k in lanes]),
        *_node([F.col("s")[k] - F.col("t")[k] for k in lanes], ("parent_a", "parent_b")), "ref_a", "ref_b", "words",
    )
    return stored(rows, "fork-prefixes"), whole


def prefix_nodes(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """The prefix trie of forked conversations, one row per node.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; turns count in the order of ``turn`` (null
    first, ties by role, then in an order fixed by the text), and a null role or text is empty.  ``forks`` holds
    one row per ``conv_id``: its first turns are the first ``head`` turns of ``base_id`` (fewer if that has
    fewer), followed by its own turns after its first ``head``.  Rows without a ``conv_id`` belong to no
    conversation and are ignored, as are other columns; without forks there are no nodes.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the smallest member of the node
    above), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (over the subtree: words of each
    node's last turn, times its members but one) and ``ends_sha256`` (digest of the ids of conversations
    that end here, ascending and joined by commas).
    """
    forks = forks.where("conv_id is not null").select(*[F.col(c).cast("long").alias(c) for c in ("conv_id", "base_id", "head")])
    members, whole = _members(_fingerprinted(turns), forks)
    checked = ["parent_a", "parent_b", "ref_a", "ref_b"]
    nodes = members.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        *[f(c).alias(f"{name}_{c}") for c in checked for name, f in (("min", F.min), ("max", F.max))],
    )
    clash = F.lit(False)
    for c in checked:
        clash = clash | (F.col(f"min_{c}") != F.col(f"max_{c}"))
    one = F.when(clash, F.raise_error(F.lit("two different openings share a fingerprint; use another base")).cast("long")).otherwise(F.col("conv_id"))
    nodes = stored(nodes.select(*_NODE, one.alias("conv_id"), "n_convs", "words", F.col("min_parent_a").alias("parent_a"), F.col("min_parent_b").alias("parent_b")), "prefix-nodes")

    above = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b"))
    nodes = nodes.join(above.agg(F.count("*").alias("n_children")), _NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns({"saved": (F.col("n_convs") - 1) * F.col("words"), "leaf": (F.col("n_children") == 0).cast("long"), "block": block_of(F.col("depth"))})
    nodes = stored(nodes, "prefix-nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("all_saved"), F.sum("leaf").alias("all_leaf"))
    owned = owned.join(whole.select("conv_id", "length"), "conv_id")
    owned = owned.select("conv_id", "all_saved", "all_leaf", F.explode(F.sequence(block_of(F.lit(0)), block_of(F.col("length")))).alias("block"))
    held = members.select("conv_id", *_NODE, block_of(F.col("depth")).alias("block")).join(owned, ["conv_id", "block"])
    held = held.groupBy(*_NODE).agg(F.sum("all_saved").alias("all_saved"), F.sum("all_leaf").alias("all_leaf"))
    # What a node's owner owns above it is no part of the subtree.
    upper = running_sums(nodes.withColumns({"upto_saved": F.col("saved"), "upto_leaf": F.col("leaf")}), "conv_id", ["depth"], ["upto_saved", "upto_leaf"])
    ends = members.join(whole.select("conv_id", F.col("length").alias("depth")), ["conv_id", "depth"])
    ends = ends.select(F.struct(*_NODE).alias("node"), "conv_id", F.col("conv_id").cast("string").alias("name"))
    ends = joined_digests(ends, "node", "conv_id", "name", ",").select("node.*", "sha256")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    out = upper.join(held, _NODE).join(ends, _NODE, "left").join(parents, ["depth", "parent_a", "parent_b"], "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("all_leaf") - F.col("upto_leaf") + F.col("leaf")).alias("n_leaves"),
        (F.col("all_saved") - F.col("upto_saved") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
