"""Hard negatives for contrastive training: alike vectors that carry another label.

Scores are inner products of whole numbers. Anchors meet all vectors in tiles, multiplied by
Strassen's scheme, which takes seven products of half-size blocks instead of eight; on whole
numbers its additions are exact. Two kinds of short lists are kept and merged across tiles and
tasks: each anchor's best vectors of its own label, and for each of these the best vectors of
other labels within a window below its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import written

ANCHORS = 8192
TILE = 1024
TASK = 100_000
LEAF = 48
NOTHING = -2**62  # below every score
GROUP = ["part", "block", "lane"]
# For a tile of scores, its anchors and its vectors: which vectors may enter each of their lists.
Allowed = Callable[[np.ndarray, pa.Table, pa.Table], Iterator[np.ndarray]]


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices; odd sizes are filled up with zeros.

    Exact where the product fits into 64 bits, since sums that overflow on the way wrap around.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n] = p1 + p4 - p5 + p7
    out[:m, n:] = p3 + p5
    out[m:, :n] = p2 + p4
    out[m:, n:] = p1 - p2 + p3 + p6
    return out[:rows, :columns]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of ``width`` for each vector; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


class BestLists:
    """Each anchor's lists of best vectors, as arrays: by score, then id.

    Vectors must come in ascending order of their ids. Then a stable sort, and the leftmost of
    equal scores within a tile, put the smaller id first.
    """

    def __init__(self, anchors: pa.Table, lists: int, length: int, allowed: Allowed):
        self.anchors, self.allowed, self.length = anchors, allowed, length
        self.scores = np.full((anchors.num_rows, lists, length), NOTHING, np.int64)
        self.ids = np.zeros_like(self.scores)

    def add(self, vectors: pa.Table) -> None:
        """Compare a tile of vectors with all anchors."""
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py()
                    for t in (self.anchors, vectors))
        columns = np.ascontiguousarray(_matrix(vectors["vector"], width).T)
        ids = vectors["vec_id"].to_numpy()
        for at in range(0, self.anchors.num_rows, TILE):
            anchors = self.anchors.slice(at, TILE)
            scores = strassen(_matrix(anchors["vector"], width), columns)
            for k, mask in enumerate(self.allowed(scores, anchors, vectors)):
                self._merge(slice(at, at + TILE), k, np.where(mask, scores, NOTHING), ids)

    def _merge(self, rows: slice, k: int, left: np.ndarray, ids: np.ndarray) -> None:
        scores, found = [self.scores[rows, k]], [self.ids[rows, k]]
        every = np.arange(len(left))
        for _ in range(self.length):
            best = left.argmax(axis=1)
            scores.append(left[every, best][:, None])
            found.append(ids[best][:, None])
            left[every, best] = NOTHING
        merged, ids = np.hstack(scores), np.hstack(found)
        order = np.argsort(-merged, axis=1, kind="stable")[:, :self.length]
        self.scores[rows, k] = np.take_along_axis(merged, order, 1)
        self.ids[rows, k] = np.take_along_axis(ids, order, 1)

    def rows(self) -> pa.RecordBatch:
        """What the lists hold: ``anchor_id``, ``list`` (from 1), ``vec_id`` and ``score``."""
        anchor, k, place = np.nonzero(self.scores != NOTHING)
        return pa.RecordBatch.from_arrays(
            [self.anchors["vec_id"].combine_chunks().take(pa.array(anchor)),
             pa.array((k + 1).astype(np.int32)), pa.array(self.ids[anchor, k, place]),
             pa.array(self.scores[anchor, k, place])], ["anchor_id", "list", "vec_id", "score"])


def _best(anchors: DataFrame, vectors: DataFrame, lists: int, length: int,
          allowed: Allowed) -> DataFrame:
    """The first ``length`` vectors of every anchor's lists.

    Anchors meet the vectors of their ``part``, cut into ``blocks`` of anchors and ``lanes`` of
    vectors. Both tables hold these three columns. A task sees one block and one lane at a time,
    reads the lane in tiles and returns short lists only.
    """
    def numbers(n: str):
        return F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(n)))

    def own(n: str):
        return F.pmod(F.xxhash64("vec_id", F.lit(n)), F.col(n)) + 1

    def row(is_vector: int, bounds):
        return ["part", "block", "lane", F.lit(is_vector).alias("is_vector"), "vec_id", "label",
                "vector", bounds.alias("bounds")]

    rows = (anchors.withColumn("block", own("blocks")).withColumn("lane", numbers("lanes"))
            .select(*row(0, F.col("bounds")))
            .unionByName(vectors.withColumn("lane", own("lanes")).withColumn("block", numbers("blocks"))
                         .select(*row(1, F.lit(None).cast("array<bigint>")))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, best = None, [], None
        for batch in batches:
            keys = np.c_[*(batch.column(c).to_numpy() for c in (*GROUP, "is_vector"))]
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(keys)]):
                *here, is_vector = keys[begin].tolist()
                if here != group:
                    if best:
                        yield best.rows()
                    group, waiting, best = here, [], None
                part = pa.Table.from_batches([batch.slice(begin, end - begin)])
                if not is_vector:
                    waiting.append(part)
                    continue
                if waiting:
                    best = BestLists(pa.concat_tables(waiting), lists, length, allowed)
                    waiting = []
                if best:
                    for at in range(0, part.num_rows, TILE):
                        best.add(part.slice(at, TILE))
        if best:
            yield best.rows()

    found = (rows.repartition(*GROUP).sortWithinPartitions(*GROUP, "is_vector", "vec_id")
             .mapInArrow(search, "anchor_id long, list int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= length)


def _cuts(rows: DataFrame, size: int, name: str, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / size).alias(name))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5,
                        negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every anchor and each of its best positives.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector`` (an array of whole numbers; products
    must stay below 2**55); ``is_anchor`` picks the anchors among them. An anchor's positives are
    the ``positives`` other vectors of its label with the largest inner products. For each of
    them, the negatives are the ``negatives`` best vectors of other labels whose score lies within
    ``window``, in percent of the positive's score. Equal scores go by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; no row where there is no such negative. Rows with a
    null in any of the three columns, or in the vector, take no part. Of rows that repeat an id, the
    one with the smallest label and vector counts. Shorter vectors are filled up with zeros. An
    empty table gives no rows; other columns are left out.
    """
    rows = (vectors.withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
            .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.struct(F.col("label").cast("bigint").alias("label"),
                             F.col("vector").cast("array<bigint>").alias("vector"),
                             "anchor").alias("row"))
            .filter(F.col("vec_id").isNotNull() & F.col("row.label").isNotNull()
                    & F.col("row.vector").isNotNull()).filter(
                        F.forall("row.vector", lambda x: x.isNotNull())))
    table = written(rows.groupBy("vec_id").agg(F.min("row").alias("row"))
                    .select("vec_id", "row.*"), "vectors")
    anchors, others = table.filter("anchor").drop("anchor"), table.drop("anchor")

    by_label = _cuts(anchors, ANCHORS, "blocks", "label").join(
        _cuts(others, TASK, "lanes", "label"), "label").withColumn("part", F.col("label"))

    def same_label(scores, anchors, vectors):
        yield anchors["vec_id"].to_numpy()[:, None] != vectors["vec_id"].to_numpy()

    best = written(_best(anchors.join(by_label, "label").withColumn(
        "bounds", F.lit(None).cast("array<bigint>")), others.join(by_label, "label"), 1, positives,
        same_label).select("anchor_id", F.col("rank").alias("list"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score")), "positives")

    low, high = window

    def in_window(scores, anchors, vectors):
        other = anchors["label"].to_numpy()[:, None] != vectors["label"].to_numpy()
        bounds = _matrix(anchors["bounds"], positives)
        known = pc.list_value_length(anchors["bounds"]).to_numpy()
        for k in range(positives):
            positive = bounds[:, k, None]
            yield (other & (known > k)[:, None] & (100 * scores >= low * positive)
                   & (100 * scores <= high * positive))

    bounds = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("list", "positive_score"))),  # positives at most
        lambda p: p["positive_score"]).alias("bounds"))
    ahead = anchors.join(bounds, "vec_id")
    counted = _cuts(ahead, ANCHORS, "blocks").first()[0], _cuts(others, TASK, "lanes").first()[0]

    def cut(rows: DataFrame) -> DataFrame:
        return rows.withColumns({name: F.lit(n).cast("bigint") for name, n in
                                 zip(("part", "blocks", "lanes"), (0, *counted))})

    return (_best(cut(ahead), cut(others), positives, negatives, in_window)
            .join(best, ["anchor_id", "list"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
