"""Cleaners: raw listing, calendar and review rows to typed tables, plus their rejects.

Every cleaner keeps the raw text exactly (case, blanks, Unicode) and derives
``city`` and ``scrape`` from ``source_path``. A row either passes its kind's validity
test or gets exactly one reason in :func:`reject_rows`; the load never stops on a
bad row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.paths import city_of, scrape_of
from staylens.functions.values import (flag_to_int, id_text, is_money, parse_iso_date,
                                       parse_money)
from staylens.functions.versions import single_version

# Raw columns each cleaner requires to be non-null.
LISTING_REQUIRED = ["id", "name", "listing_url", "property_type", "room_type", "accommodates",
                    "price", "amenities", "review_scores_rating", "neighbourhood_cleansed"]
CALENDAR_REQUIRED = ["listing_id", "date", "available", "price", "adjusted_price",
                     "minimum_nights", "maximum_nights"]
REVIEW_REQUIRED = ["listing_id", "date"]
REVIEW_DETAILED_REQUIRED = ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"]

LISTING_COLUMNS = ["listing_id", "listing_name", "listing_url", "property_type", "room_type",
                   "accommodates", "nightly_price", "amenities", "rating",
                   "neighbourhood_cleansed", "city"]
CALENDAR_COLUMNS = ["calendar_id", "listing_id", "date", "available", "price", "adjusted_price",
                    "minimum_nights", "maximum_nights", "city"]
REVIEW_COLUMNS = ["listing_id", "date", "city"]
REVIEW_DETAILED_COLUMNS = ["review_key", "listing_id", "date", "reviewer_id", "reviewer_name",
                           "comments", "city"]

MISSING_VALUE = "missing_value"
BAD_DATE = "bad_date"
BAD_PRICE = "bad_price"


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def listing_reject_reason() -> Column:
    """Why a raw listing row is refused, or null when it is valid."""
    return (F.when(_any_null(LISTING_REQUIRED), F.lit(MISSING_VALUE))
            .when(~is_money("price"), F.lit(BAD_PRICE)))


def calendar_reject_reason() -> Column:
    """Why a raw calendar row is refused, or null when it is valid."""
    return (F.when(_any_null(CALENDAR_REQUIRED), F.lit(MISSING_VALUE))
            .when(parse_iso_date("date").isNull(), F.lit(BAD_DATE))
            .when(~is_money("price") | ~is_money("adjusted_price"), F.lit(BAD_PRICE)))


def review_reject_reason() -> Column:
    """Why a raw review row is refused, or null when it is valid."""
    return (F.when(_any_null(REVIEW_REQUIRED), F.lit(MISSING_VALUE))
            .when(parse_iso_date("date").isNull(), F.lit(BAD_DATE)))


def clean_rows(df: DataFrame, required: list[str], columns: dict[str, Column]) -> DataFrame:
    """Generic cleaner: drop rows missing any ``required`` column, then shape them.

    ``columns`` maps each output name to the expression computing it, so a caller
    describes a row mapping as data and the work stays in Spark expressions.
    """
    return df.na.drop(how="any", subset=required).select(
        *[expr.alias(name) for name, expr in columns.items()])


def with_origin(raw: DataFrame) -> DataFrame:
    """Add ``city`` and ``scrape`` from ``source_path``."""
    return raw.withColumns({"city": city_of("source_path"), "scrape": scrape_of("source_path")})


def valid_listing_versions(raw: DataFrame) -> DataFrame:
    """Typed listing rows that pass validation, one per listing and scrape.

    Exact repeats within a scrape count once; a listing whose scrape holds
    differing rows is left out for that scrape. Output: the clean listing columns
    plus ``scrape``.
    """
    payload = [c for c in LISTING_COLUMNS if c not in ("listing_id", "city")]
    return single_version(typed_listings(raw), ["city", "listing_id", "scrape"], payload)


def typed_listings(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Valid raw listing rows with typed values, ``city`` and ``scrape``, before any deduplication."""
    return (with_origin(raw).filter(listing_reject_reason().isNull()).select(
        id_text("id").alias("listing_id"),
        F.col("name").alias("listing_name"),
        "listing_url", "property_type", "room_type", "accommodates",
        parse_money("price").alias("nightly_price"),
        "amenities",
        F.col("review_scores_rating").alias("rating"),
        "neighbourhood_cleansed", "city", "scrape", *also))


def clean_listings(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One typed row per city and listing from its latest scrape.

    Rows with a missing required value or an unparsable price are refused, so
    unrated listings vanish. Among valid rows only the listing's latest scrape
    counts; exact repeats count once, and a listing whose latest scrape holds
    differing rows is left out. ``also`` names raw columns that come along from the chosen row.
    """
    payload = [c for c in LISTING_COLUMNS if c not in ("listing_id", "city")]
    return single_version(typed_listings(raw, also), ["city", "listing_id"], payload,
                          order="scrape", also=also).select(*LISTING_COLUMNS, *also)


def typed_calendar(raw: DataFrame) -> DataFrame:
    """Valid raw calendar rows with typed values, ``city`` and ``scrape``, before any deduplication.

    ``listing_id`` stays numeric here.
    """
    return (with_origin(raw).filter(calendar_reject_reason().isNull()).select(
        "city", "scrape",
        F.col("listing_id"),
        parse_iso_date("date").alias("date"),
        flag_to_int("available").alias("available"),
        parse_money("price").alias("price"),
        parse_money("adjusted_price").alias("adjusted_price"),
        "minimum_nights", "maximum_nights"))


def parsed_calendar(raw: DataFrame) -> DataFrame:
    """All raw calendar rows with typed values and a ``valid`` mark, each value parsed once.

    Rows are marked rather than filtered so that the date and both prices are parsed
    a single time per row (see :func:`staylens.functions.versions.latest_facts`).
    """
    typed = with_origin(raw).select(
        "city", "scrape", F.col("listing_id"),
        parse_iso_date("date").alias("date"),
        flag_to_int("available").alias("available"),
        parse_money("price").alias("price"),
        parse_money("adjusted_price").alias("adjusted_price"),
        "minimum_nights", "maximum_nights",
        F.col("available").isNotNull().alias("has_flag"))
    valid = (F.col("listing_id").isNotNull() & F.col("date").isNotNull() & F.col("has_flag")
             & F.col("price").isNotNull() & F.col("adjusted_price").isNotNull()
             & F.col("minimum_nights").isNotNull() & F.col("maximum_nights").isNotNull())
    return typed.withColumn("valid", valid).drop("has_flag")


# Columns by which calendar work is co-located: every later step keyed by a listing
# (per-day choice of scrape, windows over a listing's days, grouping of runs) reuses
# this partitioning. A listing holds at most a few hundred days per scrape, apart from
# copies, so no partition is dominated by one key, whatever the size of its city.
LISTING_KEY = ["city", "listing_id"]


def listing_id_text() -> dict[str, Column]:
    """The numeric listing id of the raw rows as its decimal text."""
    return {"listing_id": id_text("listing_id")}


def calendar_versions(raw: DataFrame, small: bool = False) -> DataFrame:
    """Every calendar day with a valid row, and ``single``: whether its latest scrape agrees on it.

    The days marked ``single`` are those of :func:`clean_calendar`, the others those of
    :func:`calendar_conflicts`. A merge needs both and gets them in one pass. ``small`` tables, such
    as one file's rows, are handled in fewer tasks.
    """
    payload = ["available", "price", "adjusted_price", "minimum_nights", "maximum_nights"]
    # Rows without a listing are never valid and would all meet in one task.
    listed = raw.filter(F.col("listing_id").isNotNull())
    picked = single_version(parsed_calendar(listed), ["city", "listing_id", "date"], payload,
                            order="scrape", colocate=LISTING_KEY, rekey=listing_id_text(),
                            where=F.col("valid"), mark="single", small=small)
    return picked.withColumn(
        "calendar_id", F.concat_ws("-", "listing_id", F.date_format("date", "yyyy-MM-dd"))
    ).select(*CALENDAR_COLUMNS, "single")


def clean_calendar(raw: DataFrame) -> DataFrame:
    """One typed row per city, listing and day from the latest scrape holding that day.

    Rows with a missing required value, an impossible date or an unparsable price
    are refused (a city without adjusted prices therefore gets no rows). Exact
    repeats count once; a day whose latest scrape holds differing rows is left out.
    ``available`` is 1 for ``t``, 0 for ``f`` and null for other text.
    """
    return calendar_versions(raw).filter("single").select(*CALENDAR_COLUMNS)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Listing, date and city of every review with a listing id and a real date.

    Nothing is deduplicated: repeated rows and several reviews of one listing on one
    day each stay, and reviews of unknown listings stay. This is a narrow projection
    and filter, so it needs no shuffle.
    """
    valid = with_origin(raw).filter(review_reject_reason().isNull())
    return clean_rows(valid, REVIEW_REQUIRED, {
        "listing_id": id_text("listing_id"),
        "date": parse_iso_date("date"),
        "city": F.col("city"),
    })


def clean_reviews_detailed(raw: DataFrame) -> DataFrame:
    """One row per review key (``<listing>-<review id>``) with reviewer and comment text.

    Reviews lacking any of listing, id, date, reviewer id, reviewer name or comment,
    or with an impossible date, are dropped. Text is kept byte for byte. Exact
    repeats give one row; a key with differing rows is left out entirely.
    """
    typed = (with_origin(raw)
             .filter(~_any_null(REVIEW_DETAILED_REQUIRED) & parse_iso_date("date").isNotNull())
             .select(
                 F.concat_ws("-", id_text("listing_id"), id_text("id")).alias("review_key"),
                 id_text("listing_id").alias("listing_id"),
                 parse_iso_date("date").alias("date"),
                 id_text("reviewer_id").alias("reviewer_id"),
                 "reviewer_name", "comments", "city"))
    payload = [c for c in REVIEW_DETAILED_COLUMNS if c != "review_key"]
    # Rows are compared by a digest, so comments are shuffled once, or not at all if unused.
    return (typed.withColumn("digest", F.sha2(F.to_json(F.struct(*payload)), 256))
            .groupBy("review_key")
            .agg(F.min("digest").alias("least"), F.max("digest").alias("greatest"),
                 *[F.any_value(c).alias(c) for c in payload])
            .filter(F.col("least") == F.col("greatest")).select(*REVIEW_DETAILED_COLUMNS))


_REASONS = {"listings": listing_reject_reason, "calendar": calendar_reject_reason,
            "reviews": review_reject_reason}


def reject_reason(kind: str) -> Column:
    """Why a raw row of ``kind`` is refused, or null when it is valid."""
    return _REASONS[kind]()


def rejected(raw: DataFrame, kind: str) -> DataFrame:
    """Raw rows of one kind that its cleaner refuses, with the first reason that applies."""
    id_col, raw_date = ("id", F.lit(None).cast("string")) if kind == "listings" \
        else ("listing_id", F.col("date"))
    return (raw.withColumn("reason", _REASONS[kind]()).filter(F.col("reason").isNotNull())
            .select(F.lit(kind).alias("kind"), "source_path", city_of("source_path").alias("city"),
                    F.col(id_col).cast("bigint").alias("listing_id"),
                    raw_date.alias("raw_date"), "reason"))


def reject_rows(listings: DataFrame, calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every raw row a cleaner refuses, with the first reason that applies.

    Reasons, in order: ``missing_value`` (a required column is null; empty text is
    not null), ``bad_date`` (not a real yyyy-MM-dd date), ``bad_price`` (a required
    price is not a number once '$' and ',' are removed). Repeated bad rows each
    appear. Rows dropped only as older scrapes or repeats are not rejects.
    """
    return (rejected(listings, "listings").unionByName(rejected(calendar, "calendar"))
            .unionByName(rejected(reviews, "reviews")))


def calendar_key_check(raw: DataFrame) -> DataFrame:
    """Calendar keys (city, listing, day) held by two or more valid raw rows.

    ``row_count`` counts those rows, exact repeats included; ``scrape_count`` the
    distinct scrapes among them; ``versions`` the distinct rows ignoring the file.
    Identical rows of one scrape are first counted together, partially aggregated on
    the map side (so copies collapse before the shuffle); the reduced rows are then
    co-located by listing. Days with a single row leave before the distinct counts.
    """
    raw_values = ["available", "price", "adjusted_price", "minimum_nights", "maximum_nights"]
    valid = with_origin(raw).filter(calendar_reject_reason().isNull()).select(
        "city", "scrape", "listing_id",
        parse_iso_date("date").alias("day"),
        # The raw values: a version is a distinct row once its file is ignored.
        *raw_values)
    keys = ["city", "listing_id", "day"]
    per_version = (valid.groupBy(*keys, "scrape", *raw_values)
                   .agg(F.count(F.lit(1)).alias("n"))
                   .withColumns(listing_id_text())
                   .repartition(*LISTING_KEY))
    repeated = (per_version.withColumn("row_count", F.sum("n").over(Window.partitionBy(*keys)))
                .filter(F.col("row_count") >= 2))
    return (repeated.groupBy(*keys, "row_count").agg(
        F.count_distinct("scrape").alias("scrape_count"),
        F.count_distinct(*raw_values).alias("versions"))
        .select("city", "listing_id", F.col("day").alias("date"), "row_count", "scrape_count",
                "versions"))


def calendar_conflicts(raw: DataFrame) -> DataFrame:
    """Calendar keys with valid rows that :func:`clean_calendar` still leaves out.

    These are days whose latest scrape holds differing rows. A merge of a scrape's
    cleaned calendar into a stored one removes them, so that merging scrape by scrape
    ends with the same table as cleaning all files at once.
    """
    return calendar_versions(raw).filter("NOT single").select("city", "listing_id", "date")


def listing_conflicts(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Listing keys with valid rows that :func:`clean_listings` still leaves out."""
    keys = ["city", "listing_id"]
    cleaned = clean_listings(raw) if cleaned is None else cleaned
    valid_keys = typed_listings(raw).select(*keys).distinct()
    return valid_keys.join(cleaned.select(*keys), keys, "left_anti")
