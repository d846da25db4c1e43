"""Near-duplicate documents by weighted MinHash.

Texts are sets of five-word shingles weighted by how often they occur in the text and how rare
they are in the corpus. Improved consistent weighted sampling (Ioffe, 2010) draws samples that
agree for two texts with the probability of their weighted Jaccard similarity. Texts that agree
on a whole band of samples are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import slices, written
from staylens.llm.links import Alike, linked_groups, links_in_buckets, shared_buckets
from staylens.llm.shingles import mixed, shingle_hashes

COUNTERS = 1 << 18
WEIGHT_RATIO = 1.25
BANDS, ROWS = 16, 4
# Random variates for the samples, drawn once and picked by a shingle's hash.
_random = np.random.default_rng(5)
VARIATES = 1 << 16
R = _random.gamma(2, 1, VARIATES).astype(np.float32)
LOG_C = np.log(_random.gamma(2, 1, VARIATES)).astype(np.float32)
BETA = _random.random(VARIATES, np.float32)
SEEDS = _random.integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies by shingle hash, from all texts, in a table of fixed size.

    ``texts`` holds ``text_key`` and ``text``. Equal texts count as one, and a shingle once per
    text. Shingles that share a counter add up, which lowers the weight of rare ones alike. The
    largest weight is that of a mean counter, and at most ``WEIGHT_RATIO`` times the smallest, so
    that a large family of near copies isn't split by the few words in which they differ.
    """
    copies = written(texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"))
                     .filter("copies > 1"), "copies")
    # Each copy counts as its share of the text, so texts need not be brought together.
    shared = texts.join(copies, "text_key", "left").select(
        "text", (1 / F.coalesce("copies", F.lit(1))).alias("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(COUNTERS), 0.0
        for batch in slices(batches, text="text", max_bytes=2_000_000):
            hashes, sizes = shingle_hashes(batch.column("text").to_pylist())
            share = batch.column("share").to_numpy()
            owner = np.repeat(np.arange(len(sizes)) * COUNTERS, sizes)
            found = np.unique(owner + (hashes >> np.uint64(46)).astype(np.int64))
            counts += np.bincount(found % COUNTERS, share[found // COUNTERS], COUNTERS)
            total += share.sum()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[used, -1], pa.int64()), pa.array(np.r_[counts[used], total])],
            ["counter", "n"])

    found = (shared.mapInArrow(count, "counter long, n double")
             .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())  # COUNTERS rows at most
    totals = np.zeros(COUNTERS + 1)
    totals[found["counter"].to_numpy()] = np.rint(found["n"].to_numpy())
    counts, total = totals[:-1], totals[-1]
    most = np.log1p((total + 1) / (counts.mean() + 1))
    return np.clip(np.log1p((total + 1) / (counts + 1)), most / WEIGHT_RATIO, most).astype(np.float32)


def weighted_shingles(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingles in ascending order, and their weights."""
    hashes, times = np.unique(shingle_hashes([text])[0], return_counts=True)
    return hashes, times * idf[(hashes >> np.uint64(46)).astype(np.int64)]


def compare_texts(texts: list[str], idf: np.ndarray, threshold: float) -> Alike:
    """Tells which texts have a weighted Jaccard similarity of ``threshold`` or more.

    The similarity is the sum of the smaller weights over the sum of the larger ones.
    """
    sets = [weighted_shingles(text, idf) for text in texts]
    starts = np.cumsum([0] + [len(hashes) for hashes, _ in sets])
    shingle = np.unique(np.concatenate([hashes for hashes, _ in sets]), return_inverse=True)[1]
    weight = np.concatenate([weights for _, weights in sets]).astype(np.float64)
    total = np.add.reduceat(weight, starts[:-1])
    own_weight = np.zeros(len(weight))

    def alike(i: int, start: int) -> np.ndarray:
        own, at = slice(starts[i], starts[i + 1]), starts[start]
        own_weight[shingle[own]] = weight[own]
        common = np.add.reduceat(np.minimum(own_weight[shingle[at:]], weight[at:]),
                                 starts[start:-1] - at)
        own_weight[shingle[own]] = 0
        return common >= threshold * (total[i] + total[start:] - common)

    return alike


def sample_bands(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    """One hash per text and band of consistent weighted samples."""
    hashes, counts = shingle_hashes(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, owner))
    hashes = hashes[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]
    at = np.flatnonzero(new)
    times = np.diff(np.r_[at, len(hashes)])
    hashes, first = hashes[at], np.searchsorted(owner[at], np.arange(len(counts)))
    log_weight = np.log(times * idf[(hashes >> np.uint64(46)).astype(np.int64)]).astype(np.float32)
    samples = np.empty((len(counts), BANDS * ROWS), np.uint64)
    for k, seed in enumerate(SEEDS):
        own = hashes * seed
        pick = (own >> np.uint64(48)).astype(np.int64)
        r, beta = R[pick], BETA[pick]
        level = np.floor(log_weight / r + beta)
        value = LOG_C[pick] - r * (level + 1 - beta)
        # The smallest value wins; its shingle and level are the sample, kept in the low bits.
        bits = value.view(np.int32)
        ordered = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) + 2**31
        sample = (own ^ (level.astype(np.int64).view(np.uint64) * SEEDS[0])) & np.uint64(0xFFFFFFFF)
        least = np.minimum.reduceat(ordered.view(np.uint64) << np.uint64(32) | sample, first)
        samples[:, k] = mixed((least & np.uint64(0xFFFFFFFF)) * SEEDS[1])
    bands = (samples.reshape(-1, BANDS, ROWS) * SEEDS[2:2 + ROWS]).sum(2, dtype=np.uint64)
    bands = mixed(bands ^ (np.arange(BANDS, dtype=np.uint64) * SEEDS[1]))
    return bands.view(np.int64)


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``class_key`` (the group's own key),
    ``class_id`` (the smallest id of the group; groups can share it where ids are null or repeated)
    and ``class_texts`` (its number of different texts). Two texts are linked if their
    weighted Jaccard similarity is ``threshold`` or more; groups follow links. Equal texts are one
    text throughout. Null and empty texts are copies of each other. Repeated ids keep their rows;
    an empty table gives no rows; columns other than ``doc_id`` and ``text`` are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.withColumn("text_key", F.unhex(F.md5("text")))
    idf = docs.sparkSession.sparkContext.broadcast(shingle_weights(keyed))  # 1 MB

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="text", max_bytes=400_000):
            bands = sample_bands(batch.column("text").to_pylist(), idf.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))],
                ["doc_id", "text_key", "bands"])

    signed = written(keyed.select("doc_id", "text_key", "text").mapInArrow(
        sign, "doc_id long, text_key binary, bands array<long>"), "signatures")
    nodes = written(signed.groupBy(F.col("text_key").alias("node")).agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands")),
        "distinct-texts")
    members = shared_buckets(nodes)
    # One row for each text that shares a bucket: only these texts are read again.
    wanted = members.select("node").distinct().join(nodes.select("node", "first"), "node")
    texts = (keyed.join(wanted, (F.col("text_key") == F.col("node"))
                        & F.col("doc_id").eqNullSafe(F.col("first")))
             .select("node", F.col("text").alias("content")).dropDuplicates(["node"]))
    groups = linked_groups(links_in_buckets(
        members, texts, lambda found: compare_texts(found, idf.value, threshold)))
    firsts = nodes.select("node", "first")
    least = firsts.join(groups, "node").groupBy("group").agg(
        F.min("first").alias("class_id"), F.count(F.lit(1)).alias("class_texts"))
    named = firsts.join(groups.join(least, "group"), "node", "left").select(
        F.col("node").alias("text_key"), F.coalesce("group", "node").alias("class_key"),
        F.coalesce("class_id", "first").alias("class_id"),
        F.coalesce("class_texts", F.lit(1)).cast("bigint").alias("class_texts"))
    return signed.select("doc_id", "text_key").join(written(named, "classes"), "text_key")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of every group of near-duplicates, with all its columns.

    The document with the smallest id stays, one without an id only where the group has no ids; of
    different texts or rows that repeat the id, one.
    """
    kept = (near_duplicate_groups(docs, threshold).filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
            .groupBy("class_key").agg(F.min("text_key").alias("kept_key"),
                                      F.min("class_id").alias("kept_id")).drop("class_key"))
    key = F.unhex(F.md5(F.coalesce(docs["text"], F.lit(""))))
    return (docs.join(kept, (key == kept["kept_key"]) & docs["doc_id"].eqNullSafe(kept["kept_id"]))
            .dropDuplicates(["kept_key"]).drop("kept_id", "kept_key"))
