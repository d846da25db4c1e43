"""Facts taken from a raw file's path: ``<city>/[more folders/]<yyyy-MM-dd>/<kind>.<ext>``.

Plain string functions (no regular expressions) are used, since these run on
every raw row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.values import parse_iso_date


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_of(path: str | Column = "source_path") -> Column:
    """The city is the first folder of the (relative) path."""
    return F.substring_index(_col(path), "/", 1)


def scrape_of(path: str | Column = "source_path") -> Column:
    """The scrape date is the folder holding the file, named ``yyyy-MM-dd``; null otherwise.

    Folders between the city and the date folder (such as ``raw``) are ignored.
    """
    parent = F.substring_index(F.substring_index(_col(path), "/", -2), "/", 1)
    return parse_iso_date(parent)


def kind_of(path: str | Column = "source_path") -> Column:
    """The kind is the file name up to its first dot or hyphen (``listings``, ``calendar``, ...)."""
    name = F.substring_index(_col(path), "/", -1)
    return F.substring_index(F.substring_index(name, ".", 1), "-", 1)
