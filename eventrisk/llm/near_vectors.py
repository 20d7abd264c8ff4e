"""Near-duplicate vectors by cosine, found on int8 copies and confirmed in double precision.

Vectors of one label are dealt into tiles; each pair of tiles is compared by one
matrix product of the quantised vectors.  For every vector the length of what
quantisation took away is known, which bounds the error of every product.  Only
pairs whose bound reaches the threshold are computed again in full precision, so no
link is missed and none is wrong.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.graph import components, stored
from eventrisk.sources.tables import read_table

_TILE = 2048  # vectors
_STRIP = 256  # rows of a tile compared at a time
_EXACT = 1000  # dimensions whose int8 products sum exactly in single precision


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 copies of unit vectors, the step of each, and the length of each rounding error."""
    step = np.abs(vectors).max(axis=1) / 127
    rounded = np.rint(vectors / step[:, None]).astype(np.int8)
    return rounded, step, np.linalg.norm(vectors - rounded * step[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors whose product is at least ``threshold``."""
    (a, step_a, lost_a), (b, step_b, lost_b) = quantised(left), quantised(right)
    found = [(np.empty(0, np.int64),) * 2]
    for i in range(0, len(a), _STRIP):
        strip = slice(i, i + _STRIP)
        product = np.zeros((len(a[strip]), len(b)))
        for k in range(0, a.shape[1], _EXACT):
            product += a[strip, k : k + _EXACT].astype(np.float32) @ b[:, k : k + _EXACT].astype(np.float32).T
        # |uv - u'v'| <= |u - u'||v| + |u'||v - v'|, with |u'| <= 1 + |u - u'|
        bound = lost_a[strip, None] + (1 + lost_a[strip, None]) * lost_b + 1e-9
        x, y = np.nonzero(product * step_a[strip, None] * step_b + bound >= threshold)
        exact = np.einsum("ij,ij->i", left[i + x], right[y]) >= threshold
        found.append((i + x[exact], y[exact]))
    return tuple(map(np.concatenate, zip(*found)))


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep together what links ``a``, ``b`` connect: each id with the smallest it reaches."""
    ids, places = np.unique(np.r_[a, b], return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    root = np.arange(len(ids))
    while True:
        least = root.copy()
        np.minimum.at(least, x, root[y])
        np.minimum.at(least, y, root[x])
        least = least[least]
        if np.array_equal(least, root):
            return ids, ids[root]
        root = least


def _compare(threshold: float):
    def compare(part: pa.Table) -> pa.Table:
        """Number of links of each vector between two tiles, and a smallest partner that keeps them connected."""
        vectors = np.stack(part["vector"].combine_chunks().to_numpy(zero_copy_only=False)).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        ids, copies, tile = (part[c].to_numpy() for c in ("key", "copies", "tile"))
        low, high = part["low"][0].as_py(), part["high"][0].as_py()
        one, other = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        x, y = similar_pairs(vectors[one], vectors[other], threshold)
        a, b = one[x], other[y]
        if low == high:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        ends, roots = spanning(ids[a], ids[b])
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, ends, sorter=order)]
        return pa.table({"key": ends, "root": roots, "links": links[at].astype(np.int64)})

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id") -> DataFrame:
    """Groups vectors of one label whose cosine is at least ``threshold``, directly or through others.

    Takes columns ``id_column``, ``embedding`` and ``label``; others are ignored.  Returns per vector its id,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is its own).  Vectors that are null, empty, zero or hold a null or non-finite value, and
    those with a null label, link with nothing; nor do vectors of different lengths.  Equal vectors are
    compared once and count as links of each other; so do repeated rows.  A null id counts as larger than
    any other.
    """
    top = F.lit(np.iinfo(np.int64).max)
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.coalesce(F.col(id_column).cast("long"), top).alias("id"), F.col("label").alias("label"), values.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    same = ["label", "vector"]
    classes = rows.where("vector is not null").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("key", F.xxhash64("label", "vector")), "vector-classes")
    sizes = classes.groupBy("label", F.size("vector").alias("width")).count()
    sizes = sizes.select("label", "width", F.ceil(F.col("count") / _TILE).cast("int").alias("tiles"))
    placed = classes.withColumn("width", F.size("vector")).join(sizes, ["label", "width"])
    placed = placed.withColumn("tile", F.pmod("key", F.col("tiles")).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("label", "width", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "key", "copies", "vector")
    found = stored(
        dealt.groupBy("label", "width", "low", "high").applyInArrow(_compare(threshold), "key long, root long, links long"), "vector-links"
    )
    groups = components(found.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "key")
    linked = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = classes.join(groups, "key", "left").join(linked, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(least, "root").select(*same, "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.join(known, same, "left").withColumn("component", F.coalesce("component", "id"))
    return out.select(
        F.nullif("id", top).alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.nullif("component", top).alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
