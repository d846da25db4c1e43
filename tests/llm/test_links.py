"""Links within buckets against all pairs."""

import numpy as np

from staylens.llm import links


def test_blocks_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 4)
    numbers = [n for n in range(60) if n % 7 and n % 11]
    buckets = [(n.to_bytes(2), bucket, len(numbers)) for n in numbers for bucket in (1, 2)]
    members = spark.createDataFrame(buckets, "node binary, bucket long, size long")
    contents = spark.createDataFrame([(n.to_bytes(2), str(n)) for n in numbers],
                                     "node binary, content string")

    def neighbours(found):
        found = np.array(found, int)
        return lambda i, start: abs(found[start:] - found[i]) == 1

    found = links.linked_groups(links.links_in_buckets(members, contents, neighbours)).collect()
    groups = {int.from_bytes(r["node"]): int.from_bytes(r["group"]) for r in found}
    for n in numbers:
        first = n
        while first - 1 in numbers:
            first -= 1
        assert groups.get(n, n) == first


def test_links_span_alike_nodes_once():
    def all_alike(i, start):
        return np.ones(5 - start, bool)

    group = np.arange(5)
    assert links.spanning_links(group, 0, all_alike) == [(0, 1), (0, 2), (0, 3), (0, 4)]
    assert (group == 0).all() and links.spanning_links(group, 2, all_alike) == []
    assert links.spanning_links(np.array([0, 0, 1, 1, 1]), 2, all_alike) == [(0, 2)]
    assert links.spanning_links(np.arange(4), 2, lambda i, start: np.arange(start, 4) == i + 2) == [
        (0, 2), (1, 3)]


def test_a_family_over_many_blocks_gives_few_links(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 20)
    nodes = [n.to_bytes(2) for n in range(400)]
    members = spark.createDataFrame([(n, b, 400) for n in nodes for b in (1, 2)],
                                    "node binary, bucket long, size long")
    contents = spark.createDataFrame([(n, "x") for n in nodes], "node binary, content string")
    found = links.links_in_buckets(members, contents,
                                   lambda texts: lambda i, start: np.ones(len(texts) - start, bool))
    assert found.count() < 2 * 2 * 400
    assert links.linked_groups(found).select("group").distinct().count() == 1
