"""Scores texts with a probabilistic suffix tree over words.

The tree holds contexts of one or more words. A context is kept if it foretells the next word
better than its shorter suffix does; a word is scored by the longest kept context before it. Every
probability is smoothed with that of the next shorter context, down to single words.

Counts grow with the corpus, so no machine holds the tree. Texts are packed into chunks of bounded
size. In every turn each chunk sends sums for its own keys (words, word groups, contexts) to
buckets, which add them up over all chunks, and gets back the totals of just these keys. The
number of buckets grows with the number of chunks, so both stay bounded in size. Turns count
words, then groups of two words, then longer ones, always after contexts that are frequent
enough, and last how much each context gains.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.frames import slices, written
from staylens.llm.words import word_hashes

CHUNK = 6_000_000
LONGEST = 2
SUPPORT = 16
PRIOR = 4.0  # weight of the shorter context; new words stay likely after frequent contexts
END = np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
WORDS, GROUPS, GAINS = 0, 100, 200  # kinds of keys; the context's length is added
SUMS = "chunk long, kind int, bucket int, keys binary, sums binary, different long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def squeezed(values: np.ndarray) -> bytes:
    """The array compressed: the first bytes of all numbers, then the second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def expanded(data: bytes, dtype: type) -> np.ndarray:
    """The array that ``squeezed`` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def pack_chunks(docs: DataFrame, learn: Column) -> DataFrame:
    """Texts as word numbers: chunks of about ``CHUNK`` bytes, longer texts by themselves."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def chunk() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            texts = [(t or "").encode().lower() for t in rows["text"].to_pylist()]
            hashes, counts = word_hashes(texts)
            words, number = np.unique(np.r_[hashes, END], return_inverse=True)
            sizes = counts + 1
            tokens = np.full(sizes.sum(), number[-1], np.int32)
            at_end = np.cumsum(sizes) - 1
            tokens[np.delete(np.arange(len(tokens)), at_end)] = number[:-1]
            learned = rows["learn"].to_numpy(zero_copy_only=False)
            return pa.RecordBatch.from_pydict({
                "doc_ids": [rows["doc_id"].to_pylist()], "sizes": [sizes.tolist()],
                "learned": [learned.tolist()], "n_learned": [int(sizes[learned].sum())],
                "words": [packed_keys(words)],
                "tokens": [squeezed(tokens)]})

        for batch in batches:
            for part in slices([batch], text="text", rows=2000, max_bytes=CHUNK // 8):
                waiting.append(part)
                size += part.column("text").nbytes
                if size >= CHUNK:
                    yield chunk()
                    waiting, size = [], 0
        if waiting:
            yield chunk()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        pack, "doc_ids array<long>, sizes array<long>, learned array<boolean>, n_learned long, "
              "words binary, tokens binary").withColumn("chunk", F.monotonically_increasing_id())


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys, compressed by their differences."""
    return squeezed(np.diff(keys, prepend=keys.dtype.type(0)))


def plain_keys(data: bytes, kind: int) -> np.ndarray:
    """The keys that ``packed_keys`` compressed."""
    dtype = np.uint64 if kind == WORDS else np.uint32
    return np.cumsum(expanded(data, dtype), dtype=dtype)


class Chunk:
    """A chunk's texts as arrays with one place for each word and text end."""

    def __init__(self, row: dict, buckets: int, totals: list[dict]):
        self.id, self.buckets, self.doc_ids = row["chunk"], buckets, row["doc_ids"]
        self.words = plain_keys(row["words"], WORDS)
        self.tokens = expanded(row["tokens"], np.int32)
        self.word = self.words[self.tokens]
        sizes = np.array(row["sizes"])
        self.starts = np.cumsum(sizes) - sizes
        self.learned = np.repeat(np.array(row["learned"]), sizes)
        self.totals: dict[int, list] = {}
        for answer in totals:
            self.totals.setdefault(answer["kind"], []).append(answer)

    def before(self, values: np.ndarray, at_start) -> np.ndarray:
        """The value of the place before each one; ``at_start`` for a text's first word."""
        out = np.r_[values[:1], values[:-1]]
        out[self.starts] = at_start
        return out

    def _codes(self, kind: int, keys: np.ndarray) -> np.ndarray:
        """Words keep their whole hash. Other keys keep their bucket and 32 bits.

        A bucket has a bounded number of keys, so few of them collide, however large the corpus.
        """
        if kind == WORDS:
            return keys
        high = np.uint64(32)
        return (((keys >> high) * np.uint64(self.buckets)) >> high << high) | (keys & np.uint64(2**32 - 1))

    def ask(self, kind: int, keys: np.ndarray, values: np.ndarray) -> Iterator[dict]:
        """Rows that send the sum of ``values`` for every key to the key's bucket."""
        codes, number = np.unique(self._codes(kind, keys), return_inverse=True)
        sums = np.bincount(number, values, len(codes))
        bucket = codes >> np.uint64(32)
        if kind == WORDS:
            bucket = (bucket * np.uint64(self.buckets)) >> np.uint64(32)
        else:
            codes = codes.astype(np.uint32)
        new = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)])
        for begin, end in zip(new, [*new[1:], len(codes)]):
            yield {"chunk": self.id, "kind": kind, "bucket": int(bucket[begin]),
                   "keys": packed_keys(codes[begin:end]), "sums": squeezed(sums[begin:end]),
                   "different": 0}

    def total(self, kind: int, keys: np.ndarray) -> np.ndarray:
        """The corpus's sum for every key; ``keys`` must be those asked for."""
        number = np.unique(self._codes(kind, keys), return_inverse=True)[1]
        answers = sorted(self.totals.get(kind, []), key=lambda a: a["bucket"])
        return np.concatenate([expanded(a["sums"], np.float64) for a in answers] or [[]])[number]


def walk(chunk: Chunk, turn: int, corpus: tuple[int, int]) -> Iterator[dict]:
    """One turn: the sums to ask for next, or every text's scores once all are known.

    ``corpus`` holds the number of learned words and of different ones among them.
    """
    if turn == 0:
        times = np.bincount(chunk.tokens, chunk.learned, len(chunk.words))
        yield from chunk.ask(WORDS, chunk.words, times)
        return
    known = chunk.total(WORDS, chunk.words)
    n_words, n_different = corpus
    base = (known + 0.5)[chunk.tokens] / (n_words + 0.5 * (n_different + 1))
    score = shorter = base
    group, times = chunk.word, known[chunk.tokens]
    at_end = float(known[chunk.words == END][0])
    for length in range(1, LONGEST + 1):
        # A context is the group that ends before a word; a text's first word follows an end.
        context = chunk.before(group, END if length == 1 else 0)
        seen = chunk.before(times, at_end if length == 1 else 0)
        at = np.flatnonzero(seen >= SUPPORT)
        group = _mixed(context * MIX + chunk.word)
        if turn == length:
            yield from chunk.ask(GROUPS + length, group[at], chunk.learned[at])
            return
        times = np.zeros(len(group))
        times[at] = chunk.total(GROUPS + length, group[at])
        prior = PRIOR * seen[at] ** 0.75
        if turn == length + 1:
            # What the context would have gained for each learned word, had it not seen this one.
            without = (np.maximum(times[at] - 1, 0) + prior * shorter[at]) / (seen[at] - 1 + prior)
            gained = np.where(chunk.learned[at], np.log(without / shorter[at]), 0)
            yield from chunk.ask(GAINS + length, context[at], gained)
            if length == LONGEST:
                return
            gains = np.zeros(len(at))
        else:
            gains = chunk.total(GAINS + length, context[at])
        longer = shorter.copy()
        longer[at] = (times[at] + prior * shorter[at]) / (seen[at] + prior)
        score = score.copy()
        score[at[gains > 0]] = longer[at[gains > 0]]
        shorter = longer
    if chunk.doc_ids:
        columns = [np.add.reduceat(v, chunk.starts) for v in (
            np.ones(len(base)), known[chunk.tokens] > 0, np.log10(base), np.log10(score))]
        for doc_id, n, n_known, b, s in zip(chunk.doc_ids, *(c.tolist() for c in columns)):
            yield {"doc_id": doc_id, "n_tokens": int(n), "n_known": int(n_known),
                   "train_tokens": n_words, "base_score": b, "score": s}


def add_up(sums: pa.Table) -> Iterator[dict]:
    """For every chunk the totals of its keys over all chunks of one bucket.

    Totals come in the order of the chunk's own keys, so they travel without them. Groups seen
    once count as not seen. One row more tells how many words are different.
    """
    rows = sums.to_pylist()
    for kind in sorted({row["kind"] for row in rows}):
        own = [row for row in rows if row["kind"] == kind]
        keys = [plain_keys(row["keys"], kind) for row in own]
        different, number = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(number, np.concatenate(
            [expanded(row["sums"], np.float64) for row in own]), len(different))
        if GROUPS <= kind < GAINS:
            totals[totals < 2] = 0
        ends = np.cumsum([len(k) for k in keys])
        for row, places in zip(own, np.split(number, ends[:-1])):
            yield row | {"keys": b"", "sums": squeezed(totals[places])}
        yield own[0] | {"chunk": -1, "keys": b"", "sums": b"", "different": int((totals > 0).sum())}


def _as_table(rows: Iterator[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema)


SUM_FIELDS = pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()),
                        ("keys", pa.binary()), ("sums", pa.binary()), ("different", pa.int64())])
SCORE_FIELDS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                          ("train_tokens", pa.int64()), ("base_score", pa.float64()),
                          ("score", pa.float64())])


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Every text's log10 probability under a suffix tree learned from the rows where ``learn``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of them, those learned),
    ``train_tokens`` (all learned ones), ``base_score`` (from single words only: the sum of
    log10((c + 0.5) / (N + 0.5 (V + 1))) for counts c, N words and V different ones) and ``score``.
    Words are what ASCII white space separates; A to Z count as a to z. Null and empty texts have
    an end only. Repeated rows count and are scored each time; rows where ``learn`` is null are
    scored only. An empty table gives no rows; other columns are left out.
    """
    chunks = written(pack_chunks(docs, learn), "chunks")
    buckets, n_words = chunks.agg(F.count(F.lit(1)), F.sum("n_learned")).first()
    corpus, known = (n_words or 0, 0), None

    def turn_on(turn: int, corpus: tuple[int, int], schema: pa.Schema):
        def step(chunk: pa.Table, totals: pa.Table) -> pa.Table:
            found = [row for one in chunk.to_pylist()
                     for row in walk(Chunk(one, buckets, totals.to_pylist()), turn, corpus)]
            return _as_table(found, schema)
        return step

    for turn in range(LONGEST + 2):
        if known is None:
            first = turn_on(0, corpus, SUM_FIELDS)
            asked = chunks.mapInArrow(lambda batches: (
                out for batch in batches for at in range(batch.num_rows) for out in first(
                    pa.Table.from_batches([batch.slice(at, 1)]), SUM_FIELDS.empty_table())
                .to_batches()), SUMS)
        else:
            asked = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
                turn_on(turn, corpus, SUM_FIELDS), SUMS)
        answered = asked.groupBy("bucket").applyInArrow(
            lambda sums: _as_table(add_up(sums), SUM_FIELDS), SUMS)
        with brief_shuffles(docs.sparkSession):
            found = written(answered, "totals")
        if turn == 0:
            corpus = corpus[0], found.agg(F.sum("different")).first()[0] or 0
        answers = found.filter("chunk >= 0")
        known = answers if known is None else known.unionByName(answers)
    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        turn_on(LONGEST + 2, corpus, SCORE_FIELDS),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double")
