"""Exact nearest vectors by inner product, with M-trees.

Vectors are cut into trees of bounded size. A tree holds pages of vectors around a pivot, and
nodes of pages around another; each knows its covering radius and every member's distance to
its pivot. Many queries search a tree together. The triangle inequality on stored distances
rules out nodes, pages and single vectors for them without computing scores.

One more component gives all vectors of a tree the same length; the largest inner products are
then the smallest Euclidean distances, which is a metric.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import written

TREE, NODE, PAGE = 4096, 1024, 128
QUERIES = 8192
LANES = 48


@dataclass
class Page:
    """Vectors around a pivot, ascending by id, with their distances to it."""
    pivot: np.ndarray
    radius: float
    to_parent: float
    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


@dataclass
class Node:
    """Pages around a pivot."""
    pivot: np.ndarray
    radius: float
    pages: list[Page]


def _clusters(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers grouped around pivots spread far apart, at most ``size`` to a group."""
    pivots = [0]
    nearest = np.linalg.norm(points - points[0], axis=1)
    owner = np.zeros(len(points), int)
    for k in range(1, -(-len(points) // size)):
        pivots.append(int(nearest.argmax()))
        distance = np.linalg.norm(points - points[pivots[-1]], axis=1)
        owner[distance < nearest] = k
        nearest = np.minimum(nearest, distance)
    groups = [np.flatnonzero(owner == k) for k in range(len(pivots))]
    return [g[at:at + size] for g in groups for at in range(0, len(g), size)]


class Tree:
    """An M-tree over up to ``TREE`` integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        squares = (vectors**2).sum(1)
        self.square = float(squares.max())
        points = np.c_[vectors, np.sqrt(self.square - squares)]
        self.nodes = []
        for group in _clusters(points, NODE):
            centre = points[group].mean(0)
            pages = []
            for part in _clusters(points[group], PAGE):
                own = group[part]
                pivot = points[own].mean(0)
                distances = np.linalg.norm(points[own] - pivot, axis=1)
                pages.append(Page(pivot, float(distances.max()),
                                  float(np.linalg.norm(pivot - centre)), ids[own],
                                  _small(vectors[own]), distances))
            radius = float(np.linalg.norm(points[group] - centre, axis=1).max())
            self.nodes.append(Node(centre, radius, pages))

    def search(self, best: BestScores) -> None:
        """Merge this tree's vectors into the queries' best scores."""
        points = np.c_[best.queries, np.zeros(len(best.queries))]
        base = (best.queries**2).sum(1) + self.square  # distance² = base - 2 * score

        def reach(rows: np.ndarray) -> np.ndarray:
            """The distances within which a vector can still enter each query's result."""
            return np.sqrt(np.maximum(0.0, base[rows] - 2 * best.least(rows))) * (1 + 1e-9) + 1e-6

        every = np.arange(len(points))
        for node in self.nodes:
            away = np.linalg.norm(points - node.pivot, axis=1)
            near_node = away - node.radius <= reach(every)
            for page in node.pages:
                rows = np.flatnonzero(near_node)
                rows = rows[np.abs(away[rows] - page.to_parent) - page.radius <= reach(rows)]
                distance = np.linalg.norm(points[rows] - page.pivot, axis=1)
                within = reach(rows)
                open_ = distance - page.radius <= within
                rows, distance, within = rows[open_], distance[open_], within[open_]
                if len(rows):
                    near = ((page.distances >= (distance - within).min())
                            & (page.distances <= (distance + within).max()))
                    best.add(rows, page.ids[near], page.vectors[near])


class BestScores:
    """The ``k`` best scores of every query so far, with their ids; equal scores by id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries.astype(float), k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def least(self, rows: np.ndarray) -> np.ndarray:
        """The score that a vector must reach to enter the result."""
        return self.scores[rows, -1]

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some of the queries with some vectors."""
        scores = self.queries[rows] @ vectors.astype(float).T
        scores[self.query_ids[rows, None] == ids] = -np.inf
        least = self.least(rows)
        if len(ids) > self.k and np.isinf(least).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        if not len(row):
            return
        old = np.unique(rows[row])
        owner = np.concatenate([np.repeat(old, self.k), rows[row]])
        found = np.concatenate([self.scores[old].ravel(), scores[row, column]])
        names = np.concatenate([self.ids[old].ravel(), ids[column]])
        order = np.lexsort((names, -found, owner))
        owner = owner[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        first = place < self.k
        self.scores[owner[first], place[first]] = found[order][first]
        self.ids[owner[first], place[first]] = names[order][first]

    def rows(self) -> pa.RecordBatch:
        """``query_id``, ``vec_id`` and ``score`` of all that was found."""
        row, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_pydict({
            "query_id": self.query_ids[row], "vec_id": self.ids[row, place],
            "score": self.scores[row, place].astype(np.int64)})


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch; shorter vectors are filled up with zeros."""
    rows = batch.column("vector").to_pylist()
    width = max(map(len, rows))
    return (np.array(batch.column("vec_id").to_pylist(), np.int64),
            np.array([r + [0.0] * (width - len(r)) for r in rows]))


def _small(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers in two bytes each where they fit, else in four."""
    return vectors.astype(np.int16 if np.abs(vectors).max(initial=0) < 2**15 else np.int32)


def _packed(vectors: DataFrame, build, size: int) -> DataFrame:
    """Pickled results of ``build`` for every ``size`` vectors of a partition."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            waiting.clear()
            return pa.RecordBatch.from_pydict({"packed": [pickle.dumps(build(*_matrix(rows)))]})

        for batch in batches:
            while batch.num_rows:
                room = size - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in waiting) == size:
                    yield flush()
        if waiting:
            yield flush()

    return vectors.mapInArrow(pack, "packed binary")


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    Both tables hold ``vec_id`` and ``vector`` (an array of whole numbers as doubles, below 2**20
    in size, so that products are exact). A vector is not compared with those of its own id.
    Returns ``query_id``, ``rank`` (from 1; equal scores by id), ``vec_id`` and ``score``; fewer
    than ``k`` rows where there are fewer vectors, none for empty tables.

    Queries are cut into blocks and vectors into trees, each of bounded size. Every block meets all
    trees, in lanes that may run apart. A task holds one block and one tree at a time and keeps
    ``k`` rows per query. Neither table is ever collected or broadcast.
    """
    trees = written(_packed(vectors, Tree, TREE), "trees")
    # Blocks come out nearly equal, so none reaches twice the size.
    blocks = written(_packed(queries.repartition(-(-queries.count() // QUERIES) or 1),
                             lambda ids, rows: (ids, _small(rows)), 2 * QUERIES)
                     .withColumn("block", F.monotonically_increasing_id()), "queries")
    names = F.lit([r["block"] for r in blocks.select("block").collect()] or [0])  # one per block
    lane = F.pmod(F.xxhash64("packed"), F.lit(LANES)).cast("int")
    group = ["block", "lane", "is_tree"]
    rows = (blocks.withColumns({"lane": F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))),
                                "is_tree": F.lit(1) == 0}).select(*group, "packed")
            .unionByName(trees.withColumns({"lane": lane, "is_tree": F.lit(1) == 1})
                         .withColumn("block", F.explode(names)).select(*group, "packed")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for is_tree, packed in zip(batch.column("is_tree"), batch.column("packed")):
                if is_tree.as_py():
                    pickle.loads(packed.as_buffer()).search(best)
                    continue
                if best:
                    yield best.rows()
                best = BestScores(*pickle.loads(packed.as_buffer()), k)
        if best:
            yield best.rows()

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.repartition("block", "lane").sortWithinPartitions(*group)
            .mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: float = 64.0) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down.

    Rows whose vector is null, empty or holds a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return embeddings.filter((F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        .alias("vector"))
