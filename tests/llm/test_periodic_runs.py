"""Periodic runs against a plain search, and texts without their repeats."""

import numpy as np
import pytest

from staylens.llm import periodic_runs


def plain_runs(words, least):
    """Every maximal run by trying each start and period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(least, 2 * period):
                found.setdefault((i, length), period)
            i = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_a_plain_search(letters):
    rng = np.random.default_rng(letters)
    for n in list(range(1, 14)) + [40, 90] * 20:
        words = rng.integers(0, letters, n)
        if n == 90:  # a passage that goes on repeating
            words[20:70] = np.resize(words[20:20 + rng.integers(1, 20)], 50)
        for least in (2, 12):
            got = [tuple(r) for r in periodic_runs.find_runs(words.astype(np.int64), least).tolist()]
            assert got == plain_runs(words.tolist(), least)


def test_texts_keep_each_passage_once(spark):
    # Made-up texts: runs in one text must not reach into the next.
    texts = ["a b c d " * 5 + "e", "a b c d " * 5, None, "", " \t\n", "x " * 11, "x y " * 12,
             "one two three", "é " * 12 + "f g " * 40, ("w " * 30 + "v ") * 2]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)] + [(0, texts[0], "r")],
                                 "doc_id long, text string, runs string").repartition(2)
    rows = periodic_runs.periodic_runs(docs).collect()
    assert len(rows) == 11
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        want = plain_runs(words, 12)
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == want
        repeated = {w for start, length, period in want
                    for w in range(start + period, start + length)}
        kept = [w.decode() for i, w in enumerate(words) if i not in repeated]
        assert row["collapsed"] == " ".join(kept)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_long_texts_are_read_whole():
    # Made-up: one text above the size at which hashing works in blocks.
    text = " ".join(f"w{i}" for i in range(200_000)) + " again and" * 9
    (n, runs, kept), = periodic_runs.collapse_texts([text])
    assert n == 200_018 and runs.tolist() == [[200_000, 18, 2]]
    assert kept.endswith("w199999 again and")
