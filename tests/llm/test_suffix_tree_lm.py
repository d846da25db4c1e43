"""Language model scores: word counts against plain ones, and held-out gains."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import suffix_tree_lm


def plain_base(texts, learned):
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in texts}
    counts = Counter(w for i, words in tokens.items() if i in learned for w in words)
    n, v = sum(counts.values()), len(counts)
    return {i: (len(words), sum(counts[w] > 0 for w in words), n, pytest.approx(
        sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)))
        for i, words in tokens.items()}


@pytest.mark.parametrize("chunk", [6_000_000, 300])
def test_base_scores_equal_plain_counts(spark, monkeypatch, chunk):
    monkeypatch.setattr(suffix_tree_lm, "CHUNK", chunk)
    # Made-up texts, some null, empty, blank or with letters that have no lower case in ASCII.
    rng = np.random.default_rng(4)
    texts = [None, "", " \n", "ÉTÉ été Été", "A a\ta", "x" * 5000] + [
        " ".join(rng.choice(["the", "The", "cat", "sat", "on", "é"], 60)) for _ in range(60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows],
                                 "doc_id long, text string, chunk int").repartition(3)
    scored = suffix_tree_lm.score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    want = plain_base(rows, {i for i, _ in rows if i % 5 != 1})
    assert len(scored) == len(rows)
    for r in scored:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == want[r["doc_id"]]
        assert r["score"] < 0
    assert suffix_tree_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def _gains(spark, texts):
    """Held-out texts' gains over single words, for each word."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_tree_lm.score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    return [(r["score"] - r["base_score"]) / r["n_tokens"] for r in rows if r["doc_id"] % 5 == 1]


def test_contexts_help_only_where_words_have_an_order(spark):
    # Made-up texts: c follows "a b" and d follows "x b"; in the others words come at random.
    rng = np.random.default_rng(5)
    ordered = [" ".join(rng.choice(["a b c", "x b d", "e", "f", "g"], 40)) for _ in range(200)]
    at_random = [" ".join(rng.choice([f"w{i}" for i in range(50)], 40)) for _ in range(200)]
    assert min(_gains(spark, ordered)) > 0.2
    assert max(map(abs, _gains(spark, at_random))) < 0.05
