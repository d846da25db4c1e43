"""Packing documents into training sequences of a fixed number of tokens.

Every partition keeps a fixed number of open windows. A piece goes to the window it fits most
tightly. When it fits none, the fullest window is topped up with the piece's first ids and
emitted. The windows still open at the end of the partitions are merged in a second, small
step, so only one sequence per group of partitions is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import slices, written
from staylens.llm.token_ids import END_OF_DOCUMENT, spaced_text_encoder

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                   ("doc_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
PIECES = ("doc_id long, start long, length long, doc_tokens long, ids_crc32 long, "
          "sequence_id long, offset long, ids binary")
END = np.array([END_OF_DOCUMENT], "<u4").tobytes()
MERGED = 1 << 60  # sequence ids from here on belong to merged windows
Piece = tuple[int | None, int, int, bytes]  # doc_id, start, doc_tokens, ids


class OpenWindows:
    """A fixed number of partly filled sequences; ``add`` yields those that become full."""

    def __init__(self, count: int, size: int):
        self.size, self._count = size, count
        self._windows: list[tuple[int, list[Piece]]] = []  # free ids, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece, cutting it only where no open window can take it whole."""
        doc_id, start, doc_tokens, ids = piece
        while ids:
            n = len(ids) // 4
            fits = [i for i, (free, _) in enumerate(self._windows) if free >= n]
            if n >= self.size:
                at = self._open()
            elif fits:
                at = min(fits, key=lambda i: self._windows[i][0])
            elif len(self._windows) < self._count:
                at = self._open()
            else:
                at = min(range(len(self._windows)), key=lambda i: self._windows[i][0])
            free, pieces = self._windows[at]
            taken = min(free, n)
            pieces.append((doc_id, start, doc_tokens, ids[:4 * taken]))
            start, ids = start + taken, ids[4 * taken:]
            if taken == free:
                self._windows.pop(at)
                yield pieces
            else:
                self._windows[at] = (free - taken, pieces)

    def _open(self) -> int:
        self._windows.append((self.size, []))
        return len(self._windows) - 1

    def rest(self) -> list[list[Piece]]:
        """The pieces of the windows that are still open."""
        return [pieces for _, pieces in self._windows]


def _rows(sequences: list[tuple[int | None, list[Piece]]], keep_ids: bool) -> dict[str, list]:
    """Columns of the pieces of some sequences; without a sequence id, pieces keep their ids."""
    out: dict[str, list] = {name: [] for name in PIECE.names}
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            n = len(ids) // 4
            row = (doc_id, start, n, doc_tokens, zlib.crc32(ids), sequence_id, offset,
                   ids if keep_ids or sequence_id is None else None)
            for column, value in zip(out.values(), row):
                column.append(value)
            offset += n
    return out


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, open_windows: int = 32,
                   keep_ids: bool = True, merge_partitions: int = 8) -> DataFrame:
    """Pack every whole text, with an end-of-document id, into sequences of ``size`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``ids_crc32``, ``sequence_id``, ``offset`` in the sequence and,
    with ``keep_ids``, the piece's ``ids`` as little-endian unsigned 32-bit integers. Pieces
    fill a sequence without gaps; every id of a document lies in one piece. A null or empty text
    gives its end id alone, repeated rows are packed each for itself, an empty table gives no
    rows, and columns other than ``doc_id`` and ``text`` are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = spaced_text_encoder(tokenizer), OpenWindows(open_windows, size)
        next_id = TaskContext.get().partitionId() << 32
        for batch in slices(batches, text="text", max_bytes=2_000_000):
            full = []
            texts = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                for pieces in windows.add((doc_id, 0, len(ids) // 4 + 1, ids + END)):
                    full.append((next_id, pieces))
                    next_id += 1
            if full:
                yield pa.RecordBatch.from_pydict(_rows(full, keep_ids), PIECE)
        for pieces in windows.rest():
            rows = _rows([(None, pieces)], True)
            rows["offset"] = [TaskContext.get().partitionId()] * len(pieces)
            yield pa.RecordBatch.from_pydict(rows, PIECE)

    def merge(key: tuple, left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["offset", "doc_id", "start"], kind="stable")
        windows, done = OpenWindows(1, size), []
        for row in left.itertuples():
            doc_id = None if pd.isna(row.doc_id) else int(row.doc_id)
            done += windows.add((doc_id, row.start, row.doc_tokens, row.ids))
        first = MERGED + (int(key[0]) << 32)
        numbered = [(first + i, pieces) for i, pieces in enumerate(done + windows.rest())]
        return pa.Table.from_pydict(_rows(numbered, keep_ids), PIECE).to_pandas(
            types_mapper={pa.int64(): pd.Int64Dtype()}.get)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    placed = written(rows.mapInArrow(pack, PIECES), "packed")
    # Until they are merged, pieces of open windows hold their partition in ``offset``.
    left = placed.filter(F.col("sequence_id").isNull())
    group = F.floor(F.col("offset") / merge_partitions)
    return placed.filter(F.col("sequence_id").isNotNull()).unionByName(
        left.groupBy(group).applyInPandas(merge, PIECES))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids`` and its ``ids`` in order.

    A sequence holds at most as many pieces as ids, so the groups are small.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    return (pieces.groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"),
                    F.unhex(F.array_join("parts.ids", "")).alias("ids")))
