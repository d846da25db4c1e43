"""Stored tables: Parquet by city, with key checks and whole loads published at once.

Every load writes its cities to a new folder, ``<table>/load=<id>/city=<name>/``. It then
publishes a manifest: a small file that lists the folders in use. Readers follow the newest
manifest, so they see a load whole or not at all, and a load stopped midway changes nothing.
A table has one writer at a time; of two that publish at once, the later one fails.

Loads check their keys before anything is written, leave other cities as they are, and report
a city whose batch is empty instead of wiping it. Folders that no manifest in use names stay
until an administrator removes them.
"""

from __future__ import annotations

import csv
import io
import json
import logging
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.functions.versions import colocated

REPLACE_CITY = "replace_city"
REPLACE_ALL = "replace_all"
APPEND = "append"


class DuplicateKeyError(ValueError):
    """A batch holds the same key more than once; nothing was written."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Raise :class:`DuplicateKeyError` naming a few offending keys when ``keys`` repeat.

    Only up to five offending keys ever reach the driver.
    """
    sample = duplicate_keys(df, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise DuplicateKeyError(f"{what}: keys {list(keys)} repeat, e.g. {shown}")


def write_cities(df: DataFrame, path: str, mode: str = REPLACE_CITY,
                 cities: Sequence[str] = (), batch: tuple[str, int] | None = None) -> None:
    """Write ``df`` by city and publish it.

    ``replace_city`` replaces the cities present in ``df`` and those in ``cities``, which may
    have no rows left; ``replace_all`` replaces the whole table; ``append`` adds rows to the
    stored ones. ``batch`` names a stream and its batch number: a batch published before is not
    written again.
    """
    if mode not in (REPLACE_CITY, REPLACE_ALL, APPEND):
        raise ValueError(f"unknown load mode {mode!r}")
    spark = df.sparkSession
    number, current = _manifest(spark, path)
    batches = current["batches"]
    if batch:
        if batches.get(batch[0], -1) >= batch[1]:
            return
        batches = batches | {batch[0]: batch[1]}
    load = f"load=v{uuid.uuid4().hex}"
    df.hint("rebalance", "city").write.partitionBy("city").parquet(f"{path}/{load}")
    added = [f"{load}/{name}" for name in Folders(spark).names(f"{path}/{load}")
             if name.startswith("city=")]
    replaced = {_city(folder) for folder in added} | set(cities)
    kept = [folder for folder in current["folders"]
            if mode == APPEND or mode == REPLACE_CITY and _city(folder) not in replaced]
    content = {"schema": df.schema.jsonValue(), "folders": kept + added, "batches": batches}
    Folders(spark).publish(f"{path}/_manifests/{number + 1:012d}.json", json.dumps(content))


def _city(folder: str) -> str:
    return unquote(folder.rpartition("city=")[2])


def _manifest(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict]:
    """Number and content of the table's newest manifest, or of ``version``; 0 if it has none."""
    folders = Folders(spark)
    numbers = [int(name[:12]) for name in folders.names(f"{path}/_manifests")
               if name[:12].isdigit()]
    if numbers:
        number = version or max(numbers)
        return number, json.loads(folders.text(f"{path}/_manifests/{number:012d}.json"))
    if any(name.startswith("city=") for name in folders.names(path)):
        raise ValueError(f"{path} holds city folders without a manifest; load it into a new table")
    return 0, {"schema": None, "folders": [], "batches": {}}


def load_table(df: DataFrame, path: str, keys: Sequence[str] | None = None,
               mode: str = REPLACE_CITY, cities: Sequence[str] | None = None) -> list[str]:
    """Check keys, then write the batch; return the expected cities that had no rows.

    ``cities`` names the cities the batch is meant to carry. Those without rows are
    returned, and logged, rather than wiped: with ``replace_city`` their stored rows stay as they
    are. Finding them reads only the batch's distinct cities.
    """
    if keys:
        assert_unique_keys(df, keys, what=path)
    empty: list[str] = []
    if cities:
        present = {r["city"] for r in df.select("city").distinct().collect()}
        empty = sorted(set(cities) - present)
        if empty:
            logging.getLogger(__name__).warning("%s: no rows for %s", path, ", ".join(empty))
    write_cities(df, path, mode)
    return empty


def upsert_cities(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                  removed: DataFrame | None = None,
                  cities: Sequence[str] | None = None) -> None:
    """Merge ``batch`` into the stored table at ``path`` on ``keys``.

    A stored row whose key is in the batch is replaced by the batch's row, new keys
    are inserted, keys listed in ``removed`` are deleted, and every other stored row
    stays as it is. Only the cities the batch touches are read and written anew, also where
    no row of a city is left. The batch's keys are checked before anything is written.
    ``cities``, when the caller knows them, lists every city of the batch and of
    ``removed``; otherwise they are found from the data.
    """
    assert_unique_keys(batch, keys, what=f"merge into {path}")
    if cities is None:
        cities = [r["city"] for r in batch.select("city").distinct().collect()]
        if removed is not None:
            cities = sorted(set(cities) | {r["city"] for r in
                                           removed.select("city").distinct().collect()})
    if not cities:
        return
    merged = batch
    if {_city(folder) for folder in _manifest(spark, path)[1]["folders"]} & set(cities):
        stored = read_table(spark, path, batch.schema).filter(F.col("city").isin(cities))
        kept = stored.join(batch.select(*keys), list(keys), "left_anti")
        if removed is not None:
            kept = kept.join(removed.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(batch.select(*stored.columns))
    write_cities(merged, path, REPLACE_CITY, cities)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a load was published at ``path``."""
    return _manifest(spark, path)[0] > 0


def table_version(spark: SparkSession, path: str) -> int:
    """Number of the last load published at ``path``; 0 before the first one."""
    return _manifest(spark, path)[0]


def table_changes(spark: SparkSession, path: str, since: int, by: Sequence[str] = ()) -> DataFrame:
    """What every city of a stored table gained and lost since version ``since`` (0: all is new).

    Returns ``city``, ``rows_before``, ``rows_added``, ``rows_removed`` and ``rows_stored``. Rows
    are compared in all columns and equal ones paired one to one, so a changed row counts as
    removed and added. ``by`` names columns that deal rows over the cluster: those that lie together
    in the files then travel together and compress well.
    """
    now = read_table(spark, path)
    rows = now.withColumn("_change", F.lit(1))
    if since:
        before = read_table(spark, path, version=since)
        rows = rows.unionByName(before.withColumn("_change", F.lit(-1)))
    if by:
        rows = colocated(rows, by)
    kinds = rows.groupBy(*now.columns).agg(F.sum("_change").alias("change"),
                                           F.count_if(F.col("_change") > 0).alias("stored"))
    change, stored = F.col("change"), F.col("stored")
    return kinds.groupBy("city").agg(
        F.sum(stored - change).alias("rows_before"),
        F.sum(F.greatest(change, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-change, F.lit(0))).alias("rows_removed"),
        F.sum(stored).alias("rows_stored"))


def unused_folders(spark: SparkSession, path: str, since: int) -> list[str]:
    """Folders of a stored table that no version from ``since`` on lists, for removal by hand."""
    last = table_version(spark, path)
    used = {folder for number in range(since, last + 1)
            for folder in _manifest(spark, path, number)[1]["folders"]}
    folders = Folders(spark)
    return sorted(f"{path}/{load}/{city}" for load in folders.names(path) if load.startswith("load=")
                  for city in folders.names(f"{path}/{load}")
                  if city.startswith("city=") and f"{load}/{city}" not in used)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               version: int | None = None) -> DataFrame:
    """The rows of a stored table as last published, or of a ``version``; ``city`` comes last."""
    number, current = _manifest(spark, path, version)
    if not number:
        raise FileNotFoundError(f"no stored table at {path}")
    schema = schema or StructType.fromJson(current["schema"])
    if current["folders"]:
        rows = (spark.read.schema(schema).option("basePath", path)
                .parquet(*[f"{path}/{folder}" for folder in current["folders"]]))
    else:
        rows = spark.createDataFrame([], schema)
    return rows.select(*[name for name in schema.fieldNames() if name != "city"], "city")


class Folders:
    """Names and small files on the cluster's shared storage, through Hadoop's ``FileSystem``."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def absolute(self, p: str) -> str:
        """The path as the storage itself names it: absolute, with its scheme."""
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return path.getFileSystem(self._conf).makeQualified(path).toString()

    def exists(self, p: str) -> bool:
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return bool(path.getFileSystem(self._conf).exists(path))

    def names(self, p: str) -> list[str]:
        """Names of the files and folders in a folder; none if it doesn't exist."""
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        storage = path.getFileSystem(self._conf)
        return [f.getPath().getName() for f in storage.listStatus(path)] if storage.exists(path) else []

    def text(self, p: str) -> str:
        """The content of a small file."""
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        file = path.getFileSystem(self._conf).open(path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        finally:
            file.close()

    def column_names(self, p: str) -> list[str]:
        """The first record of a CSV file, plain or compressed; empty if there is none."""
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        stream = path.getFileSystem(self._conf).open(path)
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf).getCodec(path)
        if codec is not None:
            stream = codec.createInputStream(stream)
        lines = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        record = ""
        try:
            while (line := lines.readLine()) is not None:
                record += line + "\n" if record or line else ""
                if record and record.count('"') % 2 == 0:
                    break
        finally:
            lines.close()
        return next(csv.reader(io.StringIO(record.removeprefix("\ufeff"))), [])

    def publish(self, p: str, text: str) -> None:
        """Make a small ASCII file appear whole; fails if there is one of that name."""
        fs = self._jvm.org.apache.hadoop.fs
        target = fs.Path(self.absolute(p))
        draft = fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
        file = draft.getFileSystem(self._conf).create(draft, False)
        file.writeBytes(text)
        file.close()
        no_options = self._gateway.new_array(getattr(fs, "Options$Rename"), 0)
        fs.FileContext.getFileContext(target.toUri(), self._conf).rename(draft, target, no_options)
