"""Hard negatives against a plain search over all pairs, and exact products."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (49, 64, 130), (200, 97, 51), (128, 128, 128)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(sum(shape))
    rows, inner, columns = shape
    a = rng.integers(-2**27, 2**27, (rows, inner))
    b = rng.integers(-2**27, 2**27, (inner, columns))
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain_negatives(rows, positives, negatives):
    """``rows``: id to (label, vector)."""
    out = []
    for anchor in (i for i in rows if i % 5 == 0):
        label, vector = rows[anchor]
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, (other, v) in rows.items()
                        if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, rank + 1, i, -score, -s)
                    for rank, (s, i, _) in enumerate(near[:negatives])]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    # Made-up vectors with many ties, one hot label and small blocks, so that many tasks meet.
    for name, size in (("ANCHORS", 16), ("TASK", 50)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(3)
    rows = {i: (int(rng.choice([0, 0, 0, 1, 2, 3])), rng.integers(-3, 6, 6).tolist())
            for i in range(240)}
    odd = [(1000, None, [9] * 6), (1005, 1, None), (1010, 1, [None] * 6), (None, 1, [9] * 6),
           (7, *rows[7])]
    table = spark.createDataFrame(
        [(i, label, v, 0) for i, (label, v) in rows.items()] + [(*o, 0) for o in odd],
        "vec_id long, label int, vector array<long>, part int").repartition(4)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, 4, 3).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, 4, 3)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_unequal_length_and_anchors_without_positives(spark):
    rows = {0: (1, [2, 2]), 1: (1, [2, 2, 5]), 2: (2, [1, 2]), 5: (3, [4, 4]), 6: (2, [])}
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()],
                                  "vec_id long, label int, vector array<long>")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 8, 6)]


def test_lists_merge_over_tiles():
    # Made-up vectors of one component, so scores are the values; ties stay in order of ids.
    values = np.array([3, 9, 9, 1, 9, 2, 8, 9])
    anchors = pa.table({"vec_id": [100], "vector": [[1]]})
    best = hard_negatives.BestLists(anchors, 1, 3, lambda scores, *_: [scores < 9])
    all_best = hard_negatives.BestLists(anchors, 1, 3, lambda scores, *_: [scores > 0])
    for at in range(0, 8, 2):
        tile = pa.table({"vec_id": np.arange(at, at + 2), "vector": [[int(v)] for v in values[at:at + 2]]})
        best.add(tile)
        all_best.add(tile)
    assert best.rows()["vec_id"].to_pylist() == [6, 0, 5]
    assert all_best.rows()["vec_id"].to_pylist() == [1, 2, 4]
