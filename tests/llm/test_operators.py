"""Text operators against plain implementations, round trips and held-out labels."""

import hashlib
import random
import re
import tempfile
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm import (byte_pairs, fingerprints, metric_search, near_duplicates, packing,
                          personal_data, quality, sharding, token_counts, token_files)
from staylens.llm.token_ids import tokenizer_file


def _texts(df):
    return sorted((r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect())


def _ids(binary):
    return np.frombuffer(binary, "<u4").tolist()


def test_token_files_keep_every_id_in_order(spark, documents, no_documents, tokenizers):
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    token_files.write_token_files(documents, f"{folder}/tokens", path)
    rows = token_files.read_token_files(spark, f"{folder}/tokens").orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, _texts(documents), strict=True):
        assert (row["doc_id"], row["start"]) == (doc_id, start)
        assert row["ids"] == plain.encode(text, add_special_tokens=False).ids + [2]
        start += len(row["ids"])
    token_files.write_token_files(no_documents, f"{folder}/none", path)
    assert token_files.read_token_files(spark, f"{folder}/none").count() == 0


def test_packed_pieces_hold_every_id_once(documents, no_documents, tokenizers):
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents, path, size=256, open_windows=2).collect()
    want = sorted(i for _, t in _texts(documents)
                  for i in plain.encode(t, add_special_tokens=False).ids + [2])
    assert sorted(i for p in pieces for i in _ids(p["ids"])) == want
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 256 and sum(n < 256 for n in sequences.values()) <= 2
    assert packing.pack_documents(no_documents, path).count() == 0


def test_token_counts_equal_the_library(documents, no_documents, tokenizers):
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents, path).collect()
    want = sorted((i, len(t.encode()), len(plain.encode(t, add_special_tokens=False).ids))
                  for i, t in _texts(documents))
    assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in rows) == want
    assert token_counts.count_tokens(no_documents, path).count() == 0


def test_byte_level_ids_equal_the_library_and_decode(documents, tokenizers):
    import tiktoken
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN.pattern, special_tokens={},
                              mergeable_ranks=byte_pairs.read_ranks(path))
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, path), path)
    got = sorted((r["doc_id"], r["text"].decode(), _ids(r["ids"])) for r in rows.collect())
    assert got == [(i, t, plain.encode_ordinary(t)) for i, t in _texts(documents)]


def test_very_long_words_equal_the_library(tokenizers):
    import tiktoken
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN.pattern, special_tokens={},
                              mergeable_ranks=byte_pairs.read_ranks(path))
    encoder, rng = byte_pairs.ByteLevelEncoder(path), random.Random(9)
    words = ["".join(rng.choices(letters, k=5000)) for letters in (
        "ab", "aA", "etaoinshrdlu", "-=_*", "0123456789", "éüабв",
        ["the", "ing", "tion", "er", "and", "anti", "est", "a"])] + ["a" * 4999, "-" * 5001]
    assert [_ids(i) for i in encoder.encode(words)] == [plain.encode_ordinary(w) for w in words]
    start = time.monotonic()
    encoder.encode(["".join(rng.choices("etaoinshrdlu", k=300_000))])
    assert time.monotonic() - start < 60


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, documents, no_documents):
    for docs in (documents, spark.range(5003).selectExpr("id as doc_id", "'t' as text")):
        rows = sharding.shard_documents(docs, 8).collect()
        slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)}
        sizes = [len(s) for s in slots.values()]
        assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
        assert all(s == list(range(len(s))) for s in slots.values())
    assert sum(r["shard"] == r["ring_shard"] for r in rows) > 0.7 * len(rows)
    order = sharding.ring_order(8)
    places = spark.range(5003).selectExpr("id", f"pmod(xxhash64(id), {sharding.PLACES}) as place")
    first = {r["id"]: order[r["place"]][0] for r in places.collect()}
    assert all(r["ring_shard"] == first[r["doc_id"]] for r in rows)
    assert sharding.shard_documents(no_documents, 8).count() == 0


def test_near_duplicates_share_a_class(documents, no_documents):
    rows = near_duplicates.near_duplicate_groups(documents).collect()
    classes = {r["doc_id"]: r["class_id"] for r in rows}
    assert len(rows) == 14 and classes[3] == classes[4] == classes[5] == 3
    assert classes[0] == classes[1] == 0 and classes[10] == 10 and classes[6] == 6
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.filter("doc_id in (3, 4, 5)").count() == 1
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def _changed(words, at, n=12):
    """The words with ``n`` successive ones replaced, from ``at`` on."""
    return " ".join(words[:at] + [f"new{at}x{i}" for i in range(n)] + words[at + n:])


def test_many_copies_keep_their_near_copies(spark):
    # Made-up texts: a third are one text or its near copies, the others share no words.
    words = [f"word{i}" for i in range(400)]
    others = [" ".join(f"t{k}w{i}" for i in range(100)) for k in range(200)]
    copies = [" ".join(words)] * 100 + [_changed(words, 50, 30)]
    family = [_changed(words, 3 * k + 5) for k in range(100)]
    for alike in (copies, family):
        docs = spark.createDataFrame(list(enumerate(alike + others)), "doc_id long, text string")
        rows = near_duplicates.near_duplicate_groups(docs).collect()
        classes = {r["doc_id"]: r["class_id"] for r in rows}
        assert {classes[i] for i in range(len(alike))} == {0}
        assert all(classes[i] == i for i in range(len(alike), len(rows)))


def test_different_texts_stay_without_ids_or_with_one_id(spark):
    # Made-up texts without common words, and a copy of the first.
    texts = [" ".join(f"t{k}w{i}" for i in range(30)) for k in range(6)]
    rows = list(zip([None, None, None, None, 7, 7, 7], [texts[0], *texts]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(r["text"] for r in kept) == texts


def test_patterns_find_what_plain_expressions_find():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    # Made-up texts of the characters that matter.
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(list("a@.-_ 1"), 24))
        spans = [(a, b) for kind, a, b in personal_data.pattern_spans(text) if kind == 0]
        assert spans == [m.span() for m in email.finditer(text)]


def test_tagger_adds_phone_numbers_and_masks_them(documents, no_documents):
    text = "please call (415) 555-0133 after nine"  # a made-up number
    tagger = personal_data.trained_tagger()
    assert personal_data.find_spans(tagger, [text]) == [([], [(3, 12, 26)])]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(documents).collect()}
    assert masked[11] == "mail <EMAIL> or <PHONE>" and masked[0] is None
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.r_[rng.integers(-30, 30, (400, 8)), np.tile([5] * 8, (200, 1))]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)],
                                  "vec_id long, vector array<double>")
    rows = metric_search.nearest_by_product(table, table.filter("vec_id % 20 = 0"), 7).collect()
    scores = vectors @ vectors.T
    for q in range(0, 600, 20):
        want = sorted((-scores[q, i], i) for i in range(600) if i != q)[:7]
        got = sorted((r["rank"], -r["score"], r["vec_id"]) for r in rows if r["query_id"] == q)
        assert [(s, i) for _, s, i in got] == want
    assert metric_search.nearest_by_product(table.limit(0), table.limit(0)).count() == 0


def test_frequent_words_are_those_of_all_documents(spark):
    docs = spark.range(30_000).selectExpr("concat('a w', id % 15000, ' b') AS text")
    words = token_counts.frequent_words(docs)
    assert words[0] == "b" and set(words[1:]) == {f"w{i}" for i in range(15_000)}


def test_nearest_vectors_broadcast_no_table(spark):
    table = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(100)],
                                  "vec_id long, vector array<double>")
    found = metric_search.nearest_by_product(table, table.filter("vec_id % 20 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet")
                    for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels.filter(~held)))
    rows = scores.join(labels.filter(held), "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in rows]) > 0.9
    assert quality.fit_quality(docs, labels.limit(0)) is None


def test_fingerprints_of_edits_and_following_texts(documents, no_documents):
    rows = fingerprints.fingerprint_edits(documents).collect()
    texts = _texts(documents)
    following = [t for _, t in texts[1:] + texts[:1]]
    want = sorted((i, fingerprints.edited(t, after)) for (i, t), after in zip(texts, following))
    assert sorted((r["doc_id"], r["edited_text"]) for r in rows) == want
    prints = {r["doc_id"]: bytes(r["fingerprint"]) for r in rows}
    assert prints[3] == prints[4] != prints[5]
    assert fingerprints.fingerprint_edits(no_documents).count() == 0


def test_matching_texts_are_those_of_all_pairs(spark, documents, no_documents):
    rng = random.Random(10)  # made-up texts, each a copy of an earlier one with some words changed
    texts = [[f"w{rng.randrange(500)}" for _ in range(200)] for _ in range(5)]
    for _ in range(75):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(500)}"
        texts.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(90, None), (91, ""), (None, "odd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {bytes(r["text_key"]): r["match_id"] for r in fingerprints.matching_groups(docs).collect()}

    sets = [{tuple(words[i:i + 5]) for i in range(196)} for words in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(group) - 20
    got = [found.get(hashlib.md5(text.encode()).digest(), i) for i, text in rows[:len(sets)]]
    assert got == group
    assert found[hashlib.md5(b"").digest()] == 90 and hashlib.md5(b"odd").digest() not in found
    assert {r["match_id"] for r in fingerprints.matching_groups(documents).collect()} == {0, 3}
    assert fingerprints.matching_groups(no_documents).count() == 0


def test_matches_reach_their_documents(spark, documents):
    # Two texts under one id have matches of their own; a null id has one too.
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(3, "It's a DOG'S life"), (None, "")], "doc_id long, text string"))
    matches = fingerprints.matching_groups(docs)
    by_text = {bytes(r["text_key"]): r["match_id"] for r in matches.collect()}
    want = [(r["doc_id"], by_text.get(hashlib.md5((r["text"] or "").encode()).digest()), len(r["text"] or ""))
            for r in docs.collect()]
    found = fingerprints.fingerprint_edits(docs, matches).select("doc_id", "match_id", "n_chars").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert len({m for _, m, _ in want}) > 2


def test_near_duplicates_find_what_all_pairs_find(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = dict(_texts(docs))
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"\w+", text.lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    holders = {}
    for i, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    shared = {}
    for ids in holders.values():
        for k, a in enumerate(ids):
            for b in ids[k + 1:]:
                shared[a, b] = shared.get((a, b), 0) + 1
    alike = [(a, b) for (a, b), n in shared.items() if n >= 0.8 * len(sets[a] | sets[b])]
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in rows}
    assert alike and np.mean([classes[a] == classes[b] for a, b in alike]) >= 0.9


def test_patterns_are_quick_on_long_texts():
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = np.random.default_rng(6)  # made-up texts of the characters that matter
    for _ in range(2000):
        text = "".join(rng.choice(list("12..  a"), 30))
        assert [m.span() for m in personal_data.IP.finditer(text)] == [
            m.span() for m in plain.finditer(text)]
    started = time.monotonic()
    for text in ("1" * 1_000_000, "@" * 1_000_000, "a@" * 500_000, "1." * 500_000):
        personal_data.pattern_spans(text)
    assert time.monotonic() - started < 60
