"""Exports: cleaned tables as JSON documents per city, and run tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_json_documents(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one JSON document (``document`` column), null fields kept as null.

    With ``key`` the key column is kept beside the document, for loading into a
    key-value or document store.
    """
    doc = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("document")
    return df.select(F.col(key), doc) if key else df.select(doc)


def write_json_by_city(df: DataFrame, path: str) -> None:
    """JSON Lines, one document per row, one folder per city; null fields are written as null.

    Folders are named ``in_city=<name>``, so that the documents keep their ``city`` field. The
    target folder must not exist yet; an export never removes earlier files.
    """
    (df.withColumn("in_city", F.col("city")).write.partitionBy("in_city")
     .option("ignoreNullFields", False)
     .option("dateFormat", "yyyy-MM-dd")
     .json(path))


def read_json_by_city(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read documents written by :func:`write_json_by_city` with a declared schema."""
    return (spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
            .select(*schema.fieldNames()))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line; dates as yyyy-MM-dd and nulls as empty fields.

    The target folder must not exist yet; an export never removes earlier files.
    """
    (df.write
     .option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .option("escape", '"')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema (columns bound by header)."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("escape", '"')
            .csv(path))
