"""Small helpers shared by the operators: bounded Arrow slices and written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from staylens.session import new_work_folder


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256,
           text: str | None = None, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so a task's Python memory stays small.

    With ``text``, a slice also ends once that column's values reach ``max_bytes``; a single
    longer value makes a slice of its own.
    """
    for batch in batches:
        if text is None:
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows)
            continue
        lengths = pc.binary_length(batch.column(text)).to_pylist()
        first, size = 0, 0
        for i, n in enumerate(lengths):
            if i > first and (i - first >= rows or size + (n or 0) > max_bytes):
                yield batch.slice(first, i - first)
                first, size = i, 0
            size += n or 0
        if first < len(lengths):
            yield batch.slice(first)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the cluster's checkpoint folder and read it back.

    What follows then survives lost executors without computing ``df`` again, and may use it
    several times.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
