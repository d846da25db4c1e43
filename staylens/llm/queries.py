"""Queries ``(spark, data_dir)`` that apply the operators to whole tables.

They read ``documents``, ``labels`` and ``embeddings`` from ``data_dir`` and reduce what the
operators return to columns that are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (byte_pairs, fingerprints, metric_search, near_duplicates, packing,
                          periodic_runs, personal_data, quality, sharding, suffix_tree_lm,
                          token_counts, token_files)
from staylens.llm.frames import read_table, written
from staylens.llm.token_ids import tokenizer_file
from staylens.session import new_work_folder


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for measuring, by the crc32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every vector whose id is divisible by 20."""
    vectors = metric_search.whole_vectors(read_table(spark, data_dir, "embeddings"))
    return metric_search.nearest_by_product(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def token_files_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, written to ORC files and read back."""
    path = new_work_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"))
    return token_files.digest_ids(token_files.read_token_files(spark, path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight whose row counts differ by one at most."""
    sharded = sharding.shard_documents(read_table(spark, data_dir, "documents"), 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"), "ring_shard")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, named by its smallest id."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "class_texts")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of bytes and tokens, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the patterns' spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str):
        own = F.filter("pattern_spans", lambda s: s["kind"] == kind)
        return F.size(own).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, personal_data.KINDS),
                        F.sha2(joined("pattern_spans").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), keep_ids=False).drop("ids")


def byte_level_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return byte_pairs.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, that of its edited text, and their likeness.

    ``match_id`` is the smallest id among the documents like this one, itself included.
    """
    docs = read_table(spark, data_dir, "documents")
    # One small row for each text that has copies or others like it.
    matches = written(fingerprints.matching_groups(docs), "matches")
    return fingerprints.fingerprint_edits(docs, matches).select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        F.hex("fingerprint").alias("fingerprint"),
        F.hex("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next",
        F.coalesce("match_id", "doc_id").alias("match_id"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the longest one, and digests.

    The digests are of all runs, one ``start,length,period`` a line, and of the text without the
    runs' repeats. Of equally long runs the first counts, then the one with the smaller period.
    """
    found = periodic_runs.periodic_runs(docs)
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))),
        F.lit("\n"))))
    # The greatest of (length, -start, -period); null without runs.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of the documents."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = suffix_tree_lm.score_texts(read_table(spark, data_dir, "documents"), fifth != 1)
    return scored.select("doc_id", (fifth == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
