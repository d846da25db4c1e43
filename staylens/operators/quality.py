"""Checks on the raw files themselves: what arrived, and whether calendars are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.paths import city_of, kind_of, scrape_of
from staylens.functions.values import id_text, parse_iso_date

CALENDAR_DAYS = 365


def file_inventory(*raw_tables: DataFrame) -> DataFrame:
    """One row per raw file: city, scrape date, kind and number of rows (repeats included).

    Only ``source_path`` is read from each table, so the scans are narrow, and the
    count is a partial aggregate before the shuffle.
    """
    paths = None
    for raw in raw_tables:
        p = raw.select("source_path")
        paths = p if paths is None else paths.unionByName(p)
    return (paths.groupBy("source_path").agg(F.count(F.lit(1)).alias("rows"))
            .select("source_path", city_of().alias("city"), scrape_of().alias("scrape_date"),
                    kind_of().alias("kind"), "rows"))


def calendar_coverage(raw_calendar: DataFrame, days: int = CALENDAR_DAYS) -> DataFrame:
    """Per calendar file and listing, report missing, extra and repeated days.

    A file is expected to hold each listing's ``days`` dates starting on its scrape
    date, once each. Rows are counted per day first (partially aggregated on the
    map side, so repeated rows collapse before the shuffle), then per file and
    listing. Listings with exactly the expected days once each are left out.
    """
    rows = (raw_calendar
            .select("source_path", id_text("listing_id").alias("listing_id"),
                    parse_iso_date("date").alias("date"), scrape_of().alias("scrape"))
            .filter(F.col("listing_id").isNotNull() & F.col("date").isNotNull()))
    per_day = (rows.groupBy("source_path", "listing_id", "date", "scrape")
               .agg(F.count(F.lit(1)).alias("n")))
    offset = F.datediff("date", "scrape")
    inside = (offset >= 0) & (offset < days)
    return (per_day.groupBy("source_path", "listing_id")
            .agg(F.count_if(inside).cast("int").alias("present_days"),
                 F.count_if(~inside | F.col("scrape").isNull()).cast("int").alias("outside_days"),
                 F.sum(F.col("n") - 1).alias("repeated_rows"))
            .withColumn("missing_days", (F.lit(days) - F.col("present_days")).cast("int"))
            .filter((F.col("missing_days") != 0) | (F.col("outside_days") != 0)
                    | (F.col("repeated_rows") != 0))
            .select("source_path", "listing_id", "present_days", "missing_days", "outside_days",
                    "repeated_rows"))
