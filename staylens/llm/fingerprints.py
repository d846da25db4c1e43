"""MinHash fingerprints of documents.

A fingerprint holds, for many universal hash functions, the smallest hash of the text's
five-word shingles. The share of equal entries estimates how alike two texts are. Texts whose
fingerprints share a band of entries are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import slices, written
from staylens.llm.links import Alike, linked_groups, links_in_buckets, shared_buckets
from staylens.llm.shingles import mixed, shingle_hashes

HASHES = 128
BAND_ROWS = 6
_random = np.random.default_rng(10)
FACTORS = _random.integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 2**63, HASHES, np.uint64)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """One row of ``HASHES`` unsigned 32-bit entries per text; null counts as empty."""
    hashes, counts = shingle_hashes(texts)
    first = np.cumsum(counts) - counts
    out = np.empty((len(counts), HASHES), "<u4")
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(hashes * FACTORS[k] + TERMS[k], first) >> np.uint64(32)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal entries, row by row."""
    return (a == b).mean(1)


def with_next_text(docs: DataFrame, matches: DataFrame | None = None,
                   parts: int | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``next_text`` (that of the next larger id) and ``match_id``.

    The document with the largest id is followed by the first. Ids are cut into ranges; the first
    document of a range is also sent to the range before it, so no range needs another one.
    ``match_id`` comes from ``matches`` (see :func:`matching_groups`) and is null without a match. It
    travels to the texts' ranges as rows of its own, so that texts move once.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63))  # null ids come first
    rows = docs.select("doc_id", "text", key.alias("key"), text_key().alias("text_key"))
    cuts = sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.001)))
    limits = F.lit([int(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    # Ranges are numbered by the limits below their ids.
    rows = rows.withColumn("range", F.size(F.filter(limits, lambda c: c <= F.col("key"))))
    heads = sorted(map(tuple, rows.groupBy("range").agg(F.min("key")).collect()))  # one per range
    before = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
    first = spark.createDataFrame(before, "key long, range_before int")
    placed = rows.join(F.broadcast(first), "key", "left").select(
        "doc_id", "text", "key", "text_key", F.lit(None).cast("bigint").alias("match_id"),
        F.inline(F.array_compact(F.array(
            F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")),
            F.when(F.col("range_before").isNotNull(), F.struct(
                F.col("range_before").alias("range"), F.lit(True).alias("guest")))))))
    if matches is not None:
        notes = rows.select("key", "text_key", "range").join(matches, "text_key").filter(
            F.col("match_id").isNotNull())
        # Both windows below use this partitioning.
        placed = placed.withColumn("note", F.lit(False)).unionByName(
            notes.withColumn("note", F.lit(True)), allowMissingColumns=True).repartition("range")
        same_text = Window.partitionBy("range", "key", "text_key")
        placed = placed.withColumn("match_id", F.max("match_id").over(same_text)).filter(~F.col("note"))
    order = Window.partitionBy("range").orderBy("guest", "key", "text")
    return (placed.withColumn("next_text", F.lead("text").over(order)).filter(~F.col("guest"))
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "next_text", "match_id"))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the following text's start."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_edits(docs: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Fingerprints of every whole text and of its edited form, and how alike they are.

    Returns ``doc_id``, ``match_id`` (from ``matches``, as :func:`matching_groups` gives them; null
    without a match), ``n_chars``, ``edited_text``, ``fingerprint``, ``edited_fingerprint``
    (binary), ``near_edited`` and ``near_next``. Null texts count as empty; equal texts have equal
    fingerprints; of rows with one id, the smaller text comes first; a single document follows
    itself; an empty table gives no rows; other columns are left out.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="text", max_bytes=300_000):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            following = [t or "" for t in batch.column("next_text").to_pylist()]
            edits = [edited(a, b) for a, b in zip(texts, following)]
            # Most following texts are the next row's text, signed once.
            other = [i for i, t in enumerate(following) if t != (texts + [None])[i + 1]]
            prints = fingerprints(texts + edits + [following[i] for i in other])
            n = len(texts)
            own, changed = prints[:n], prints[n:2 * n]
            after = np.roll(own, -1, 0)
            after[other] = prints[2 * n:]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("match_id"),
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(edits), pa.array([p.tobytes() for p in own], pa.binary()),
                 pa.array([p.tobytes() for p in changed], pa.binary()),
                 pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
                ["doc_id", "match_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"])

    return with_next_text(docs, matches).mapInArrow(
        sign, "doc_id long, match_id long, n_chars long, edited_text string, "
              "fingerprint binary, edited_fingerprint binary, near_edited double, near_next double")


def text_key() -> Column:
    """The MD5 hash of ``text``; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def compare_shingles(texts: list[str], threshold: float) -> Alike:
    """Tells which texts share ``threshold`` or more of their shingles (Jaccard similarity)."""
    sets = [np.unique(shingle_hashes([text])[0]) for text in texts]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.zeros(len(shingle), np.int64)

    def alike(i: int, start: int) -> np.ndarray:
        mine = shingle[starts[i]:starts[i + 1]]
        own[mine] = 1
        common = np.add.reduceat(own[shingle[starts[start]:]], starts[start:-1] - starts[start])
        own[mine] = 0
        return common >= threshold * (sizes[i] + sizes[start:] - common)

    return alike


def matching_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``text_key`` and ``match_id`` of every text of which there are copies or others like it.

    Texts whose fingerprints agree on a whole band of ``BAND_ROWS`` entries are compared by their
    shingles: those with a Jaccard similarity of ``threshold`` or more match, and so do texts that
    links between matching ones join. ``match_id`` is the smallest id among their documents, and
    ``text_key`` the MD5 hash of the text. Null texts count as empty, equal texts as one; repeated
    rows are copies; an empty table gives no rows; columns other than ``doc_id`` and ``text`` are
    left out.
    """
    bands = HASHES // BAND_ROWS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="text", max_bytes=400_000):
            prints = fingerprints(batch.column("text").to_pylist())[:, :bands * BAND_ROWS]
            rows = prints.reshape(len(prints), bands, BAND_ROWS).astype(np.uint64)
            keys = mixed((rows * FACTORS[:BAND_ROWS]).sum(2, dtype=np.uint64) ^ TERMS[:bands])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(keys) + 1) * bands, pa.int32()),
                    pa.array(keys.view(np.int64).ravel()))], ["doc_id", "text_key", "bands"])

    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    signed = keyed.mapInArrow(sign, "doc_id long, text_key binary, bands array<long>")
    nodes = written(signed.groupBy(F.col("text_key").alias("node")).agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"),
        F.first("bands").alias("bands")), "fingerprint-bands")
    members = shared_buckets(nodes)
    # Only texts that share a band are read again, each from the row with its smallest id.
    wanted = members.select("node").distinct().join(nodes.select("node", "first"), "node")
    texts = (keyed.join(wanted, (F.col("text_key") == F.col("node"))
                        & F.col("doc_id").eqNullSafe(F.col("first")))
             .select("node", F.col("text").alias("content")).dropDuplicates(["node"]))
    groups = linked_groups(links_in_buckets(members, texts,
                                            lambda found: compare_shingles(found, threshold)))
    named = (nodes.select("node", "first", "copies").join(groups, "node", "left")
             .filter("group is not null or copies > 1")
             .withColumn("group", F.coalesce("group", "node")))
    least = named.groupBy("group").agg(F.min("first").alias("match_id"))
    return named.join(least, "group").select(F.col("node").alias("text_key"), "match_id")
