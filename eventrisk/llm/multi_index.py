"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised by itself, so two short lists of centroids cut the
space into as many cells as they have pairs.  A query walks the pairs from the nearest
outward, with a heap over summed distances, until the cells it passed hold a large
enough share of all vectors, and compares itself in full with what lies in them.  How
large that share must be is measured on a sample: it depends on how much structure the
vectors have.

Centroids and the number of vectors per cell are all that is handed to every task; both
are bounded by the number of centroids.  Vectors lie in tiles of neighbouring cells, a
cell with very many of them in several tiles, and queries stream past one tile at a time.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.operators.graph import stored
from eventrisk.sources.tables import read_table

SAMPLE = 16_384  # distinct vectors that centroids and the share to search are fitted on
MOST_CENTROIDS = 256  # of each half
_PER_CELL = 64
_TILE = 8192  # vectors
_STRIP = 256  # queries compared at a time
_FOUND = "query_id long, rank int, vec_id long, score double"


def centroids_of(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """``count`` centroids by k-means, from a fixed choice of first points."""
    centres = points[np.random.default_rng(3).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        near = nearest_centroid(points, centres)
        sizes = np.bincount(near, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, and how many vectors each pair of them holds (``sizes``, centroid pairs in rows)."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    enough: int = 0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        return nearest_centroid(vectors[:, :half], self.left) * len(self.right) + nearest_centroid(vectors[:, half:], self.right)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each half to each centroid.  Near means a large product, so it is the negated product."""
        half = self.left.shape[1]
        return -vectors[:, :half] @ self.left.T, -vectors[:, half:] @ self.right.T

    def walk(self, one: np.ndarray, other: np.ndarray) -> Iterator[tuple[float, int]]:
        """All cells by rising sum of the two distances: the sum and the cell."""
        order, across = np.argsort(one, kind="stable").tolist(), np.argsort(other, kind="stable").tolist()
        first, second = np.sort(one).tolist(), np.sort(other).tolist()
        heap = [(first[0] + second[0], 0, 0)]
        while heap:
            far, i, j = heapq.heappop(heap)
            yield far, order[i] * len(second) + across[j]
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))

    def visited(self, one: np.ndarray, other: np.ndarray) -> tuple[float, list[int]]:
        """The filled cells that hold ``enough`` vectors together, and the distance of the last one."""
        passed, cells, far, sizes = 0, [], 0.0, self.sizes
        for far, cell in self.walk(one, other):
            if sizes[cell]:
                cells.append(cell)
                passed += sizes[cell]
                if passed >= self.enough:
                    break
        return far, cells


def share_to_search(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, top: int, recall: float) -> float:
    """The share of ``vectors`` that queries must pass to meet ``recall`` of their ``top`` nearest.

    Measured on up to 500 of the vectors as queries.  Among more vectors the ``top`` nearest are nearer still
    and sooner found.
    """
    index = MultiIndex(left, right, np.zeros(len(left) * len(right), int))
    cells = index.cells(vectors)
    sizes = np.bincount(cells, minlength=len(index.sizes))
    queries = vectors[:500]
    products = queries @ vectors.T
    products[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    top = min(top, len(vectors) - 1)
    if top < 1:
        return 1.0
    nearest = np.argpartition(-products, top - 1, axis=1)[:, :top]
    passed = []
    for one, other, own in zip(*index.distances(queries), cells[nearest]):
        far = (one[:, None] + other).ravel()
        order = np.argsort(far, kind="stable")
        total = np.empty(len(far), int)
        total[order] = np.cumsum(sizes[order])
        passed.append(total[own])
    return float(np.quantile(np.concatenate(passed), recall, method="higher")) / len(vectors)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class _Tile:
    """The vectors of one tile, against which queries are compared."""

    def __init__(self, index: MultiIndex, top: int, parts: list[tuple]):
        cells, vectors, ids = zip(*parts)
        self.index, self.top = index, top
        self.vectors = np.concatenate(vectors)
        self.cells, self.cell = np.unique(np.concatenate(cells), return_inverse=True)
        self.ids = [x for part in ids for x in part]

    def nearest(self, queries: np.ndarray, reach: np.ndarray) -> list[list[dict]]:
        """For each query its ``top`` nearest rows in cells no further than ``reach``, ties by id."""
        one, other = self.index.distances(queries)
        wide = len(self.index.right)
        far = one[:, self.cells // wide] + other[:, self.cells % wide]
        products = np.where((far <= reach[:, None] + 1e-9)[:, self.cell], queries @ self.vectors.T, -np.inf)
        least = -np.partition(-products, self.top - 1, axis=1)[:, self.top - 1] if products.shape[1] > self.top else np.full(len(queries), -np.inf)
        found = []
        for query, row, low in zip(queries, products, least):
            at = np.flatnonzero((row >= low) & (row > -np.inf))
            exact = np.einsum("ij,j->i", self.vectors[at], query)
            pairs = sorted((-score, i) for score, k in zip(exact.tolist(), at.tolist()) for i in self.ids[k])
            found.append([{"far": far, "id": i} for far, i in pairs[: self.top]])
        return found


def _compared(index: MultiIndex, width: int, top: int):
    """Streams tiles, each followed by the queries that visit it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, tile = None, [], None
        for batch in batches:
            shard, is_query = batch["tile"].to_numpy(), batch["query"].is_valid().to_numpy(zero_copy_only=False)
            vectors = _matrix(batch["vector"], width)
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for i, j in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(shard)].tolist()):
                if shard[i] != current:
                    current, parts, tile = shard[i], [], None
                if not is_query[i]:
                    parts.append((batch["cell"][i:j].to_numpy(), vectors[i:j], batch["ids"][i:j].to_pylist()))
                    continue
                tile = tile or _Tile(index, top, parts)
                parts = []
                for k in range(i, j, _STRIP):
                    part = slice(k, min(k + _STRIP, j))
                    found = tile.nearest(vectors[part], batch["reach"][part].to_numpy())
                    yield pa.RecordBatch.from_arrays(
                        [batch["query"][part], pa.array(found, pa.list_(pa.struct([("far", pa.float64()), ("id", pa.int64())])))], ["query", "found"]
                    )

    return compare


def _usable(vectors: DataFrame, id_column: str) -> DataFrame:
    """Rows with an id whose vector is finite, not zero and of the most frequent length."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 20, recall: float = 0.97, id_column: str = "vec_id") -> DataFrame:
    """The ``top`` rows with the largest inner product for every row that ``is_query`` holds for.

    ``is_query`` is a condition on ``id``.  Takes columns ``id_column`` and ``embedding``; others are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the product in double precision), nearest
    first, ties by id; a row is never its own neighbour, and fewer candidates than ``top`` are all returned.
    ``recall`` is the share of true neighbours aimed at.

    Rows without an id take no part, nor do vectors that are null, zero, hold a null or non-finite value or
    differ in length from most.  Equal vectors are compared once, under their smallest ids, which is as many as
    can be among the nearest.  Repeated rows count once; different vectors under one id count each.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, id_column)
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], _FOUND)
    width = common.width
    rows = rows.where(F.size("vector") == width)
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.withColumn("place", place).where(F.col("place") <= top + 1).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    distinct = stored(distinct, "distinct-vectors")
    # Queries with equal vectors travel together, in groups of bounded size.
    queries = rows.where(is_query)
    groups = math.ceil(queries.count() / 4096) or 1
    queries = queries.groupBy("vector", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")).agg(F.collect_set("id").alias("ids"))
    queries = stored(queries.select(F.monotonically_increasing_id().alias("query"), "vector", "ids"), "queries")

    sample = np.array([r.vector for r in distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect()])
    total = distinct.count()
    count = min(MOST_CENTROIDS, max(1, round(math.sqrt(total / _PER_CELL))), len(sample))
    half = width // 2
    left, right = centroids_of(sample[:, :half], count), centroids_of(sample[:, half:], count)
    index = MultiIndex(left, right, np.zeros(count * count, int))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch["vector"], width))
            yield pa.RecordBatch.from_arrays([batch["vector"], batch["ids"], pa.array(cells, pa.int32())], ["vector", "ids", "cell"])

    celled = stored(distinct.mapInArrow(placed, "vector array<double>, ids array<long>, cell int"), "vector-cells")
    sizes = np.zeros(count * count, int)
    for r in celled.groupBy("cell").count().collect():  # at most one row per pair of centroids
        sizes[r["cell"]] = r["count"]
    enough = max(top + 1, math.ceil(share_to_search(sample, left, right, top, recall) * total))
    search = MultiIndex(left, right, sizes, enough)
    first = (np.cumsum(sizes) - sizes) // _TILE
    last = first + np.maximum(-(-sizes // _TILE) - 1, 0)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach, tiles = [], []
            for one, other in zip(*search.distances(_matrix(batch["vector"], width))):
                far, cells = search.visited(one, other)
                reach.append(far)
                tiles.append(sorted({t for c in cells for t in range(first[c], last[c] + 1)}))
            yield pa.RecordBatch.from_arrays([batch["query"], batch["vector"], pa.array(reach, pa.float64()), pa.array(tiles, pa.list_(pa.int32()))], ["query", "vector", "reach", "tiles"])

    sent = queries.mapInArrow(routed, "query long, vector array<double>, reach double, tiles array<int>")
    sent = sent.select(F.explode("tiles").alias("tile"), "query", "vector", "reach", F.lit(None).cast("int").alias("cell"), F.lit(None).cast("array<long>").alias("ids"))
    spread = spark.createDataFrame([(c, int(first[c]), int(last[c] - first[c] + 1)) for c in np.flatnonzero(sizes).tolist()], "cell int, first int, tiles int")
    tile = F.col("first") + F.pmod(F.xxhash64("vector"), F.col("tiles")).cast("int")
    held = celled.join(F.broadcast(spread), "cell").select(tile.alias("tile"), F.lit(None).cast("long").alias("query"), "vector", F.lit(0.0).alias("reach"), "cell", "ids")
    both = held.unionByName(sent).repartition("tile").sortWithinPartitions("tile", F.col("query").asc_nulls_first())
    found = both.mapInArrow(_compared(search, width, top + 1), "query long, found array<struct<far: double, id: long>>")

    each = found.select("query", F.inline("found"))
    best = each.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("far", "id"))).where(F.col("place") <= top + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("far", "id"))).alias("found"))
    out = queries.select("query", F.explode("ids").alias("query_id")).join(best, "query")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, top)
    out = out.select("query_id", F.posexplode(others).alias("rank", "near"))
    return out.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias("vec_id"), (0.0 - F.col("near.far")).alias("score"))


def nearest_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all stored embeddings for every twentieth of them."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
