"""Links between alike rows that share a bucket, and groups of linked rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import slices, written

BLOCK = 256
FOREST = 200_000
# For the contents of a block: which nodes from position ``start`` on are like node ``i``.
Alike = Callable[[int, int], np.ndarray]


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket``, ``size`` and ``node`` where a bucket holds several nodes.

    ``nodes`` holds ``node`` and its buckets as an array, ``bands``. Of buckets that hold the same
    nodes one stays.
    """
    rows = nodes.select("node", F.explode("bands").alias("bucket"))
    kept = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("least"),
                                       F.bit_xor(F.xxhash64("node")).alias("members"))
            .filter("size > 1")
            .groupBy("size", "least", "members").agg(F.min("bucket").alias("bucket")))
    return written(rows.join(kept.select("bucket", "size"), "bucket"), "buckets")


def links_in_buckets(members: DataFrame, contents: DataFrame,
                     compare: Callable[[list], Alike]) -> DataFrame:
    """Links ``a``, ``b`` that join all nodes which share a bucket and are alike.

    ``contents`` holds ``node`` and ``content``, text or binary. A bucket is cut into blocks of
    about ``BLOCK`` nodes. Nodes are first joined within their blocks. Then every two blocks of a
    bucket meet in one task, which links only what is still apart. So all nodes of a bucket are
    compared, no task holds more than two blocks, and a family of alike nodes gives about one link
    for each node and one for every two blocks.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in same_keys(batches, ["bucket", "block"]):
            nodes = [row["node"] for row in rows]
            group = np.arange(len(rows))
            if len(rows) > 1:
                spanning_links(group, 0, compare([row["content"] for row in rows]))
            yield pa.RecordBatch.from_pydict(
                {name: [row[name] for row in rows] for name in ("bucket", "size", "block")}
                | {"node": nodes, "root": [nodes[g] for g in group]})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in same_keys(batches, ["bucket", "low", "high"]):
            first = sum(row["block"] == row["low"] for row in rows)
            if not 0 < first < len(rows):
                continue
            group = np.unique([row["root"] for row in rows], return_inverse=True)[1]
            found = spanning_links(group, first, compare([row["content"] for row in rows]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[pair[k]]["node"] for pair in found], pa.binary()) for k in (0, 1)],
                ["a", "b"])

    blocks = F.ceil(F.col("size") / BLOCK)
    placed = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).join(contents, "node")
    joined = written(placed.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
                     .mapInArrow(join, "bucket long, size long, block long, node binary, root binary"),
                     "joined-blocks")
    tile = ["bucket", "low", "high"]
    tiles = (joined.filter(F.col("size") > BLOCK)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
             .filter(F.col("other") != F.col("block"))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .join(contents, "node"))
    across = (tiles.repartition(*tile).sortWithinPartitions(*tile, "block")
              .mapInArrow(link, "a binary, b binary"))
    return joined.filter(F.col("node") != F.col("root")).select(
        F.col("root").alias("a"), F.col("node").alias("b")).unionByName(across)


def same_keys(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Successive rows that agree in ``keys``."""
    here, rows = None, []
    for batch in slices(batches, text="content"):
        for row in batch.to_pylist():
            key = [row[name] for name in keys]
            if key != here:
                if rows:
                    yield rows
                here, rows = key, []
            rows.append(row)
    if rows:
        yield rows


def spanning_links(group: np.ndarray, first: int, alike: Alike) -> list[tuple[int, int]]:
    """Links that join nodes as all alike pairs would; with ``first``, pairs across it only.

    ``group`` numbers the groups the nodes are in already. It is changed to the groups after.
    """
    n, links = len(group), []
    for i in range(first or n - 1):
        start = first or i + 1
        if start == n or (group[start:] == group[i]).all():
            continue
        near = start + np.flatnonzero(alike(i, start))
        for j in near:
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the same nodes as the given ones, each to the smallest node it reaches.

    Covers what one task holds, and starts afresh after ``FOREST`` nodes to bound its memory.
    """
    above: dict[bytes, bytes] = {}

    def top(node: bytes) -> bytes:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def stars() -> pa.RecordBatch:
        found = [(node, top(node)) for node in list(above)]
        found = [(node, root) for node, root in found if node != root]
        return pa.RecordBatch.from_arrays(
            [pa.array([pair[i] for pair in found], pa.binary()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
            if len(above) >= FOREST:
                yield stars()
                above.clear()
    yield stars()


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` of every linked node: the smallest node it reaches over links.

    Links are first shortened within each task; those of several tasks that agree count once.
    Then, in each round, a node takes the smallest group next to it and that group's own group.
    Rounds end when nothing changes.
    """
    short = written(links.select("a", "b").mapInArrow(forests, "a binary, b binary").distinct(),
                    "links")
    both = short.unionByName(short.select(F.col("b").alias("a"), F.col("a").alias("b")))
    groups = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
                     .select("node", F.least("node", "next").alias("group")), "groups")
    while True:
        near = (both.join(groups.select(F.col("node").alias("b"), "group"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near")))
        closer = groups.join(near, "node").select(
            "node", F.col("group").alias("old"), F.least("group", "near").alias("new"))
        jump = groups.select(F.col("node").alias("new"), F.col("group").alias("top"))
        moved = written(closer.join(jump, "new", "left").select(
            "node", F.coalesce("top", "new").alias("group"), "old"), "groups")
        groups = moved.select("node", "group")
        if moved.filter(F.col("group") != F.col("old")).isEmpty():
            return groups
