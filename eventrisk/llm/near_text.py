"""Near-duplicate texts by one-permutation MinHash.

A text is the set of its distinct word shingles.  One hash per shingle fills the
signature: the hash range is cut into bins and each bin keeps its least hash; an
empty bin borrows from a filled one in an order fixed per bin, so that equal sets
borrow alike.  Bands of bins form buckets, in which candidates meet.

Buckets are linked as stars, every member to the member with the smallest id, so
that a group of n copies gives n candidates and not n squared.  Stars alone could
miss a link between two members that are both unlike the centre.  Buckets whose
members fall into several components are therefore tried again with ever more
centres, until each is one component or every member has been a centre.
Candidates that their signatures can't rule out are confirmed on the full sets.

Texts and signatures are large, and few of them have candidates.  So rows are told
apart by a small bitmap of the wanted keys before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.graph import components, stored
from eventrisk.operators.sieve import only, sifted
from eventrisk.llm.words import hashes_of, slices, window_hashes, words_of
from eventrisk.sources.tables import read_table

# With 28 bands of 6 bins a pair at similarity 0.85 (0.8) shares no bucket once in 500,000 (4,000) times.
BANDS, ROWS = 28, 6
BINS = BANDS * ROWS
_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
_BORROW = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
# Signatures are compared by one byte per bin; this margin is over six standard deviations.
_MARGIN = 0.2
_FIRST_CENTRES = 8
_NO_ID = np.iinfo(np.int64).max


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, one without words none."""
    hashes = hashes_of(words_of(text, lower=True))
    return np.unique(window_hashes(hashes, min(size, len(hashes)) or 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of each bin, empty bins filled from others."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(np.r_[first, len(shingles)]) > 0
    out = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        out[empty] = out[order[np.arange(len(empty)), np.argmax(filled[order], axis=1)]]
    return out


def _signed(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, size) for t in batch["text"].to_pylist()]
            signs = [signature(s) if len(s) else None for s in sets]
            bands = [s if s is None else window_hashes(s, ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64) for s in signs]
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "same": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bytes": pa.array([s if s is None else (s ^ (s >> np.uint64(8))).astype(np.uint8).tobytes() for s in signs], pa.binary()),
                "bands": pa.array([b if b is None else b.view(np.int64) for b in bands], pa.list_(pa.int64())),
            })

    return sign


def _listed(size: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, size).view(np.int64) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "bands": pa.array(sets, pa.list_(pa.int64()))})

    return shingles


def _rarest(listed: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set of which one at least is also among those of any set alike enough.

    If ``percent`` % of the union is common, at most the rest of a set is missing from the other one.  So
    one more than that, in an order that is the same for all sets, must hold a common shingle.  Returns
    ``key``, ``bucket`` (the shingle), its place ``at`` from 0 in that order, and the set's size ``n``.
    Shingles of one set only come first in the order.  They link nothing, so they are counted and left out.
    """
    flat = listed.select("key", F.size("bands").alias("n"), F.explode("bands").alias("shingle"))
    counts = stored(flat.groupBy("shingle").count().where("count > 1"), "shared-shingles")
    common = sifted(flat, "shingle", counts.select("shingle")).where("maybe").join(counts, "shingle")
    ranked = common.groupBy("key", "n").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("all"))
    alone = F.col("n") - F.size("all")
    needed = F.greatest(F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone, F.lit(0))
    few = ranked.select("key", "n", alone.alias("alone"), F.posexplode(F.slice("all", 1, needed.cast("int"))))
    return stored(few.select("key", F.col("col.shingle").alias("bucket"), (F.col("alone") + F.col("pos")).alias("at"), "n"), "rare-shingles")


def _alike(share: float):
    """Keeps the pairs whose signatures leave a similarity of ``share`` possible."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS) for c in ("bytes_a", "bytes_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= share - _MARGIN))

    return keep


def _confirmed(size: int, percent: int):
    """Keeps the pairs whose full sets are alike enough; neighbouring rows often share a text."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            last: dict[str, np.ndarray] = {}
            found = []
            for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
                last = {t: last[t] if t in last else shingle_set(t, size) for t in (a, b)}
                common = len(np.intersect1d(last[a], last[b], assume_unique=True))
                found.append(100 * common >= percent * (len(last[a]) + len(last[b]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return keep


def _row_key(docs: DataFrame, *carried: Column) -> DataFrame:
    """Text rows under a key that orders like the id and tells apart texts that share one."""
    text = F.col("text").cast("string")
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text).alias("text"))
    return docs.select(key.alias("key"), text.alias("text"), *carried)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups texts whose shingle sets share at least ``percent`` % of their union, directly or through others.

    Letters A to Z are lowered.  Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id of its group) and ``kept`` (whether that is its own).  Texts without words have no
    shingles and stay alone.  A null id counts as larger than any other and is returned as null; a group of
    such rows only keeps all of them.  Rows that share an id share its fate if their texts are linked.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    own = F.col("key.id")
    out = _grouped(_row_key(docs), shingle_words, percent).withColumn("component", F.coalesce("root.id", own))
    return out.select(
        F.nullif(own, F.lit(_NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif("component", F.lit(_NO_ID)).alias("component_id"),
        (own == F.col("component")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of ``near_duplicates``, that with the smallest id.

    Rows are told apart by id and text, so different texts under one id, or without any, are judged each by
    itself.  Repeated rows count as copies.  Texts without words have no copies and all stay.
    """
    rows = _row_key(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    groups = _grouped(_row_key(docs), shingle_words, percent).where("root is not null")
    # Only copies are marked, so that the other texts need no shuffle.
    marks = groups.groupBy("key").agg(F.max(F.col("key") != F.col("root")).alias("gone"), F.count("*").alias("times")).where("gone or times > 1")
    marks = stored(marks.select("key", "gone"), "copies")
    told = sifted(rows.select("key", "row"), "key", marks.select("key"))
    marked = told.where("maybe").select("key", "row").join(marks, "key", "left")
    once = marked.where("not gone").dropDuplicates(["key"])
    return told.where("not maybe").select("row.*").unionAll(marked.where("gone is null").select("row.*")).unionAll(once.select("row.*"))


def _grouped(keyed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """For each row its ``key``, ``n_shingles`` and ``root``, the smallest key of its group (null without words)."""
    kinds = "key struct<id: long, text: long>, n_shingles long, same binary, bytes binary, bands array<long>"
    signed = stored(keyed.mapInArrow(_signed(shingle_words), kinds), "signatures")
    classes = _classes(signed)
    members = _buckets(classes.select("key", F.explode("bands").alias("bucket")))
    confirm = lambda pairs: _links(keyed, classes, pairs, shingle_words, percent)
    star = members.where("key > centre")
    # Most members of a group are alike to its first document; only what that leaves apart is looked at further.
    links = confirm(star.groupBy(F.col("key").alias("b")).agg(F.min("centre").alias("a")).select("a", "b"))
    roots = components(links)
    apart = _rooted(_rooted(star.select(F.col("centre").alias("a"), F.col("key").alias("b")), roots, "a"), roots, "b")
    links = links.unionAll(confirm(apart.where("root_a <> root_b").select("a", "b")))
    split = stored(_split(members, components(links)).select(F.col("b").alias("key")).distinct(), "open-keys")
    again = only(keyed, "key", split).groupBy("key").agg(F.min("text").alias("text"))
    listed = stored(again.mapInArrow(_listed(shingle_words), "key struct<id: long, text: long>, bands array<long>"), "open-sets")
    members = _buckets(_rarest(listed, percent))
    centres = _FIRST_CENTRES
    while True:
        roots = components(links)
        open_buckets = stored(_split(members, roots), "split-buckets")
        if open_buckets.isEmpty():
            break
        chance: Column = F.pmod(F.xxhash64("b"), F.lit(1 << 20)) * F.col("size") < F.lit(centres << 20)
        chosen = open_buckets.where(chance).select("bucket", F.col("b").alias("a"), F.col("root_b").alias("root_a"), F.col("at").alias("at_a"), F.col("n").alias("n_a"))
        # If this is the first shingle that both hold, no more than the rest of either set can be common.
        rest = F.least(F.col("n") - F.col("at"), F.col("n_a") - F.col("at_a"))
        possible = rest * (100 + percent) >= percent * (F.col("n") + F.col("n_a"))
        pairs = open_buckets.join(chosen, "bucket").where((F.col("root_a") != F.col("root_b")) & possible).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = links.unionAll(confirm(pairs))
        members = open_buckets.where(F.col("size") > centres).drop("root_b").withColumnRenamed("b", "key")
        centres *= 8
        if members.isEmpty():
            roots = components(links)
            break
    of_class = classes.join(roots.withColumnRenamed("id", "key"), "key", "left").select("same", F.coalesce("root", "key").alias("root"))
    return signed.select("key", "n_shingles", "same").join(of_class, "same", "left").select("key", "n_shingles", "root")


def _classes(signed: DataFrame) -> DataFrame:
    """One row, that with the smallest key, for all texts of the same shingles; signatures that occur once stay where they are."""
    signs = signed.where("same is not null").select("same", "key", "bytes", "bands")
    told = sifted(signs, "same", stored(signs.groupBy("same").count().where("count > 1").select("same"), "copied"))
    first = told.where("maybe").groupBy("same").agg(*[F.min(c).alias(c) for c in ("key", "bytes", "bands")])
    return stored(told.where("not maybe").drop("maybe").unionAll(first), "classes")


def _buckets(buckets: DataFrame) -> DataFrame:
    """Adds ``centre`` and ``size`` to the rows ``bucket``, ``key`` of every bucket that several keys share."""
    shared = stored(buckets.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    buckets = sifted(buckets, "bucket", shared).where("maybe").drop("maybe")
    groups = buckets.groupBy("bucket").agg(F.min("key").alias("centre"), F.count("*").alias("size")).where("size > 1")
    return stored(buckets.join(groups, "bucket"), "buckets")


def _split(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members ``b`` of the buckets whose members are in several components."""
    placed = _rooted(members.drop("centre").withColumnRenamed("key", "b"), roots, "b")
    split = placed.groupBy("bucket").agg(F.min("root_b").alias("least"), F.max("root_b").alias("most")).where("least < most")
    return placed.join(split.select("bucket"), "bucket")


def _rooted(rows: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Adds ``root_<column>``, the component of the key in ``column``, which may be its own."""
    named = roots.toDF(column, f"root_{column}")
    return rows.join(named, column, "left").withColumn(f"root_{column}", F.coalesce(f"root_{column}", column))


def _ends(pairs: DataFrame) -> DataFrame:
    """Every key in the pairs ``a``, ``b``."""
    return stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "ends")


def _links(keyed: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are alike, written to the shared folder."""
    ends = "a struct<id: long, text: long>, b struct<id: long, text: long>"
    pairs = stored(pairs.distinct(), "pairs")
    signs = only(classes.select("key", "bytes"), "key", _ends(pairs))
    both = pairs.join(signs.toDF("a", "bytes_a"), "a").join(signs.toDF("b", "bytes_b"), "b")
    likely = stored(both.mapInArrow(_alike(percent / 100), ends), "candidates")
    texts = only(keyed, "key", _ends(likely)).groupBy("key").agg(F.min("text").alias("text"))
    told = likely.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return stored(told.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(size, percent), ends), "links")


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles at 85 % similarity."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
