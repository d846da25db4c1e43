"""Token ids in ORC files that keep document order and support skipping.

ORC stores integer columns with run-length and bit-packed encoding, keeps minima and maxima
for every stripe and row group, and here a Bloom filter on ``doc_id`` as well: reading one
document touches one row group of one stripe, and stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.frames import slices
from staylens.llm.token_ids import END_OF_DOCUMENT, spaced_text_encoder

END = np.array([END_OF_DOCUMENT], "<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, stripe_mb: int = 16) -> None:
    """Encode every whole text and write the ids to a new folder of ORC files.

    Files follow each other in ascending ``doc_id`` order (null ids first), and so do the rows
    within a file. A null or empty text yields the end-of-document id alone; repeated ids and
    texts keep all their rows; an empty table yields no rows. Columns other than ``doc_id`` and
    ``text`` are left out. Columns written: ``doc_id``, ``file_start`` (ids before the document
    in its file), ``n_tokens`` and ``ids``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = spaced_text_encoder(tokenizer), 0
        for batch in slices(batches, text="text"):
            ids = [x + END for x in encoder.encode(batch.column("text").to_pylist())]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(start + offsets[:-1], pa.int64()),
                 pa.array(np.diff(offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                ["doc_id", "file_start", "n_tokens", "ids"])
            start += int(offsets[-1])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(encode, "doc_id long, file_start long, n_tokens long, ids array<int>")
     .write.option("orc.stripe.size", stripe_mb << 20).option("orc.create.index", "true")
     .option("orc.row.index.stride", 1000).option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (ids in all documents before it), ``ids``.

    A file's first position comes from the ``n_tokens`` columns of the files before it, so only
    one small row per file is ordered. A filter on ``doc_id`` reaches the files' indexes.
    """
    schema = "doc_id long, file_start long, n_tokens long, ids array<int>"
    rows = spark.read.schema(schema).orc(path).withColumn("file", F.col("_metadata.file_name"))
    per_file = rows.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    before = per_file.select("file", F.expr(
        "sum(file_tokens) over (order by file) - file_tokens").alias("before"))
    return (rows.join(F.broadcast(before), "file")  # one row per file
            .select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "ids"))


def digest_ids(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the crc32 of each document's ids."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=1024):
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            values = np.ascontiguousarray(ids.values.to_numpy(), "<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"),
                 pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return documents.mapInArrow(digest,
                                "doc_id long, start long, n_tokens long, ids_crc32 long")
