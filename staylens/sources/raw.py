"""Raw short-term-rental records: declared schemas and readers.

Raw records come either as three tables with one row per CSV record plus its
``source_path`` (``listing_rows``, ``calendar_rows``, ``review_rows``), or as the CSV
files themselves under ``<root>/<city>/.../<yyyy-MM-dd>/<kind>.csv[.gz]``. Both readers
declare the schema and bind columns by name, so files whose headers list columns in
a different order, or hold extra columns, still line up.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from staylens.sources.store import Folders

LISTING_ROWS = StructType([
    StructField("source_path", StringType()),
    StructField("id", LongType()),
    StructField("listing_url", StringType()),
    StructField("name", StringType()),
    StructField("description", StringType()),
    StructField("host_id", LongType()),
    StructField("neighbourhood_cleansed", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("property_type", StringType()),
    StructField("room_type", StringType()),
    StructField("accommodates", IntegerType()),
    StructField("price", StringType()),
    StructField("amenities", StringType()),
    StructField("review_scores_rating", DoubleType()),
])

CALENDAR_ROWS = StructType([
    StructField("source_path", StringType()),
    StructField("listing_id", LongType()),
    StructField("date", StringType()),
    StructField("available", StringType()),
    StructField("price", StringType()),
    StructField("adjusted_price", StringType()),
    StructField("minimum_nights", IntegerType()),
    StructField("maximum_nights", IntegerType()),
])

REVIEW_ROWS = StructType([
    StructField("source_path", StringType()),
    StructField("listing_id", LongType()),
    StructField("id", LongType()),
    StructField("date", StringType()),
    StructField("reviewer_id", LongType()),
    StructField("reviewer_name", StringType()),
    StructField("comments", StringType()),
])

# Raw table name of each file kind.
TABLES = {"listings": "listing_rows", "calendar": "calendar_rows", "reviews": "review_rows"}
SCHEMAS = {"listings": LISTING_ROWS, "calendar": CALENDAR_ROWS, "reviews": REVIEW_ROWS}


def read_raw(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read one raw table (``listings``, ``calendar`` or ``reviews``) stored as Parquet under ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{TABLES[kind]}.parquet"
    return spark.read.schema(SCHEMAS[kind]).parquet(path)


def city_files(spark: SparkSession, root: str, kind: str) -> dict[str, list[str]]:
    """Every ``<kind>`` CSV file at any depth below ``root``, with the names of its columns.

    The file name picks the kind, so a folder name that happens to contain ``listings`` cannot
    misroute a calendar. Names come from each file's first record; an empty file has none.
    """
    folders = Folders(spark)
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", f"*{kind}*.csv*").load(folders.absolute(root)))
    paths = sorted(unquote(path) for path in found.inputFiles())
    with ThreadPoolExecutor(16) as pool:
        return dict(zip(paths, pool.map(folders.column_names, paths)))


def relative_path(path: str, root: str) -> str:
    """A file's path below ``root``; both are absolute, with or without the ``file`` scheme."""
    plain, base = (re.sub("^file:/*", "/", p) for p in (path, root))
    return plain[len(base.rstrip("/")) + 1:]


def read_records(spark: SparkSession, root: str, kind: str, files: Mapping[str, list[str]],
                 null_tokens: Sequence[str] = ()) -> DataFrame:
    """The records of CSV ``files`` (paths and column names) as raw rows.

    Files with the same header are read together, with exactly its columns, so a file may be of
    any width. Unknown columns are left out; missing ones are null, and so are empty fields.
    """
    schema = SCHEMAS[kind]
    known = set(schema.fieldNames())
    base = re.sub("^file:/*", "/", Folders(spark).absolute(root)).rstrip("/")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, names in files.items():
        if names:
            layouts.setdefault(tuple(names), []).append(path)
    # The storage gives paths with escapes, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    source = F.substring(F.regexp_replace(path, "^file:/*", "/"), len(base) + 2, 2**31 - 1)
    parts = []
    for names, paths in layouts.items():
        # Only free text has line breaks within fields. Files without any can be split.
        free_text = kind != "calendar" or not known.issuperset(names)
        rows = (spark.read.schema(", ".join(f"_c{i} string" for i in range(len(names))))
                .option("header", True).option("escape", '"').option("multiLine", free_text)
                .option("maxColumns", max(len(names), 512)).csv(paths))

        def value(field: StructField) -> Column:
            if field.name == "source_path":
                return source
            if field.name not in names:
                return F.lit(None).cast(field.dataType)
            text = F.col(f"_c{names.index(field.name)}")
            text = F.when(~text.isin(*null_tokens), text) if null_tokens else text
            return text.try_cast(field.dataType)

        parts.append(rows.select(*[value(f).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_city_files(spark: SparkSession, root: str, kind: str,
                    null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read every ``<kind>`` CSV file found at any depth below ``root``, columns bound by name.

    Files may list columns in any order, lack some and hold others. Quoted fields may hold commas,
    doubled quotes and line breaks. Values are read as text and cast to the declared type.
    ``source_path`` is the file's path below ``root``. Text equal to one of ``null_tokens`` (for
    instance ``N/A``) reads as null. A file whose first record names no known column has no header:
    nothing is read then, and a ``ValueError`` names such files.
    """
    files = city_files(spark, root, kind)
    known = set(SCHEMAS[kind].fieldNames())
    headless = [path for path, names in files.items() if names and known.isdisjoint(names)]
    if headless:
        raise ValueError(f"{len(headless)} {kind} files without a header, e.g. {headless[:3]}")
    return read_records(spark, root, kind, files, null_tokens)
