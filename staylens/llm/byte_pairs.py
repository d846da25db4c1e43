"""Byte-level BPE in numpy: many words at once, one merge per word and round.

Texts are split by the vocabulary's pattern. Words that a worker has not met become rows of
padded matrices, grouped by length. In each round every row merges its leftmost pair of lowest
rank; finished rows leave the matrix. Very long words are rows of their own, which merge all places
of that pair at once wherever this gives the same ids.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import slices

# The split pattern that belongs to the byte-level vocabularies.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                        r"|\s+(?!\S)|\s+")
# The pattern always starts a new match before a space that a word follows.
WORD_START = re.compile(r" (?=\S)")
NO_PAIR = np.int32(2**31 - 1)
LONG_WORD = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Ranks of mergeable pairs in an open-addressed hash table of numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys, values = np.array(list(found), np.int64), np.array(list(found.values()), np.int32)
        self._bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, NO_PAIR, np.int32)
        slots = self._slots(keys)
        while len(keys):  # one key takes each free slot, the others try the next one
            free = self._keys[slots] == -1
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self._keys[slots[first]], self._ranks[slots[first]] = keys[first], values[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, values = keys[left], values[left]
            slots = (slots[left] + 1) & ((1 << self._bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids, ``NO_PAIR`` where they don't merge; -1 is no id."""
        out = np.full(left.shape, NO_PAIR, np.int32)
        at = np.nonzero((left >= 0) & (right >= 0))
        keys = left[at].astype(np.int64) << 32 | right[at]
        slots, result = self._slots(keys), np.full(len(keys), NO_PAIR, np.int32)
        open_ = np.arange(len(keys))
        while len(open_):
            there = self._keys[slots[open_]]
            hit = there == keys[open_]
            result[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
            slots[open_] = (slots[open_] + 1) & ((1 << self._bits) - 1)
        out[at] = result
        return out


class ByteLevelEncoder:
    """Encodes and decodes texts by ranks, remembering the ids of up to ``capacity`` words."""

    def __init__(self, path: str, capacity: int = 450_000):
        self._ranks = read_ranks(path)
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._bytes = np.array([self._ranks[bytes([b])] for b in range(256)], np.int32)
        self._pairs = PairTable(self._ranks)
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word after all merges, a bucket of similar lengths at a time."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        buckets = defaultdict(list)
        for i, word in enumerate(words):
            whole = self._ranks.get(word)
            if whole is None and len(word) > LONG_WORD:
                out[i] = self._merge_long(word)
            elif whole is None and word:
                buckets[(len(word) - 1).bit_length()].append(i)
            elif word:
                out[i] = np.array([whole], np.int32)
        for rows in buckets.values():
            step = max(1, 4_000_000 // max(len(words[i]) for i in rows))
            for at in range(0, len(rows), step):
                self._merge_rows(words, np.array(rows[at:at + step]), out)
        return out

    def _merge_rows(self, words: list[bytes], rows: np.ndarray, out: list[np.ndarray]) -> None:
        lengths = np.array([len(words[i]) for i in rows])
        ids = np.full((len(rows), lengths.max() + 1), -1, np.int32)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self._bytes[
            np.frombuffer(b"".join([words[i] for i in rows]), np.uint8)]
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = ranks.argmin(1)  # the first of equal ranks
            every = np.arange(len(rows))
            lowest = ranks[every, best]
            done = lowest == NO_PAIR
            if done.any():
                for i, row in zip(rows[done], ids[done]):
                    out[i] = row[row >= 0]
                keep = ~done
                rows, ids, ranks, best, lowest = (
                    x[keep] for x in (rows, ids, ranks, best, lowest))
                if not len(rows):
                    break
                width = int((ids >= 0).sum(1).max()) + 1
                ids, ranks, every = ids[:, :width], ranks[:, :width - 1], np.arange(len(rows))
            columns = np.arange(ids.shape[1])
            shifted = np.minimum(columns + (columns > best[:, None]), ids.shape[1] - 1)
            ids = np.take_along_axis(ids, shifted, 1)
            ids[:, -1] = -1
            ids[every, best] = lowest
            ranks = np.take_along_axis(ranks, np.minimum(shifted[:, :-1], ranks.shape[1] - 1), 1)
            ranks[:, -1] = NO_PAIR
            ranks[every, best] = self._pairs.ranks(lowest, ids[every, best + 1])
            before = np.maximum(best - 1, 0)
            left = np.where(best > 0, ids[every, before], -1)
            ranks[every, before] = np.where(best > 0, self._pairs.ranks(left, lowest),
                                            ranks[every, before])

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one word, merging every place of the lowest-ranked pair in a round.

        One at a time, from the left, the merges would give the same as long as none of them makes
        a pair that must be merged before the next place. Places after such a one wait.
        """
        ids = self._bytes[np.frombuffer(word, np.uint8)]
        ranks = self._pairs.ranks(ids[:-1], ids[1:])
        while len(ranks) and (lowest := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == lowest)
            # Of places that overlap in a chain, every other one is left to merge.
            starts = np.r_[True, np.diff(at) > 1]
            at = at[(at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 0]
            around = np.r_[-1, ids, -1]  # -1 is no id
            left = np.where(np.r_[False, np.diff(at) == 2], lowest, around[at])
            merged = np.full(len(at), lowest)
            urgent = np.minimum(self._pairs.ranks(left, merged),
                                self._pairs.ranks(merged, around[at + 3])) <= lowest
            if urgent.any():
                at = at[:urgent.argmax() + 1]
            ids[at] = lowest
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
            at -= np.arange(len(at))
            changed = np.r_[at[at > 0] - 1, at[at < len(ranks)]]
            ranks[changed] = self._pairs.ranks(ids[changed], ids[changed + 1])
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; null counts as empty."""
        known, extra = self._known, {}
        split = []
        for text in texts:
            first, *rest = WORD_START.split(text or "")
            split.append([first] + [f" {w}" for w in rest])
        missing = list({w for words in split for w in words if w not in known})
        parts = [PATTERN.findall(w) for w in missing]
        pieces = list({p for ps in parts for p in ps})
        ids = dict(zip(pieces, (x.astype("<u4").tobytes() for x in
                                self.merge([p.encode() for p in pieces]))))
        fresh = {w: b"".join([ids[p] for p in ps]) for w, ps in zip(missing, parts)}
        if len(known) + len(fresh) <= self._capacity:
            known.update(fresh)
        else:
            extra = fresh
        if not extra:
            return [b"".join(map(known.__getitem__, words)) for words in split]
        return [b"".join([known[w] if w in known else extra[w] for w in words])
                for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder per worker process and vocabulary file."""
    return ByteLevelEncoder(path)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    Null and empty texts have no ids; repeated rows are encoded each; an empty table gives no
    rows; columns other than ``doc_id`` and ``text`` are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(ranks)
        for batch in slices(batches, text="text", max_bytes=2_000_000):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())],
                                             ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``encoded`` with ``text``: the UTF-8 bytes that their ``ids`` stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(ranks)
        for batch in slices(batches, text="ids"):
            texts = [encoder.decode(i or b"") for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())],
                ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode,
                                                      "doc_id long, ids binary, text binary")
