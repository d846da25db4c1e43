"""Token counts of whole texts without encoding the same word over and over.

Counting looks words up in two tiers: a broadcast table with the token counts of frequent words,
then a cache in each worker process that encodes what it has not met. The frequent words are those
of all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import slices
from staylens.llm.token_ids import load_tokenizer, printable_bytes

# A byte-level tokenizer starts a new token before a space that a word follows.
WORD_START = re.compile(r" (?=\S)")
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordLengths:
    """Token counts of words: a given table first, then up to ``capacity`` remembered ones."""

    def __init__(self, path: str, capacity: int = 600_000):
        self.tokenizer = load_tokenizer(path)
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._letters = printable_bytes()
        self._capacity = capacity
        self._known: dict[str, int] = {}

    def add(self, table: dict[str, int]) -> None:
        """Take over the counts of frequent words."""
        self._known.update(table)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if any(s in text for s in self._special):
            return self._encoded(text)
        first, *words = WORD_START.split(text)
        found = list(map(self._known.get, words))
        if None in found:
            found = [self._word(w) if n is None else n for w, n in zip(words, found)]
        return sum(found) + (self._encoded(first) if first else 0)

    def _word(self, word: str) -> int:
        """Tokens of a word with the space before it."""
        n = self._known.get(word)
        if n is None:
            n = self.length(word)
            if len(self._known) < self._capacity:
                self._known[word] = n
        return n

    def length(self, word: str) -> int:
        """Encode a word with the space before it; plain ones go straight to the model."""
        parts = PLAIN.fullmatch(word)
        if parts is None:
            return self._encoded(f" {word}")
        letters = f" {parts[1]}".encode().decode("latin-1").translate(self._letters)
        n = len(self.tokenizer.model.tokenize(letters))
        return n + (len(self.tokenizer.model.tokenize(parts[2])) if parts[2] else 0)

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def word_lengths(path: str) -> WordLengths:
    """One cache per worker process and tokenizer file."""
    return WordLengths(path)


def frequent_words(docs: DataFrame, size: int = 50_000, held: int = 500_000) -> list[str]:
    """The most frequent words of all documents, most frequent first; words met once are left out.

    Tasks count the words of their documents and pass the counts on whenever they hold more than
    ``held`` words, so sums are exact and memory stays small.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                               pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, text="text"):
            for text in batch.column("text").to_pylist():
                counts.update(w for w in WORD_START.split(text or "")[1:]
                              if len(w) < 100 and " " not in w)
            if len(counts) > held:
                yield counted()
                counts.clear()
        yield counted()

    words = (docs.select("text").mapInArrow(summarise, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") > 1))
    return [r["word"] for r in words.orderBy(F.desc("n"), "word").limit(size).collect()]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024,
                 table_size: int = 50_000) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text.

    Counts equal those of the tokenizer's library without added special tokens. Null and empty
    texts have no tokens; repeated rows are counted each; an empty table gives no rows; columns
    other than ``doc_id`` and ``text`` are left out.
    """
    words = frequent_words(docs, table_size)
    lengths = word_lengths(tokenizer)
    # One text and one small number per word; words are shorter than 100 characters.
    table = docs.sparkSession.sparkContext.broadcast(
        (" ".join(words), np.array([lengths.length(w) for w in words], "u2")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_lengths(tokenizer)
        names, numbers = table.value
        counter.add(dict(zip(names.split(" "), numbers.tolist())) if names else {})
        for batch in slices(batches, text="text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(count,
                           "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
