"""Runnable jobs: each reads the raw tables under ``data_dir`` and returns a DataFrame.

``data_dir`` holds ``listing_rows``, ``calendar_rows`` and ``review_rows`` as Parquet.
Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults, so it
can be scheduled as is; the defaults of the date-dependent jobs are the reporting
instant and day named below, and production runs pass their own.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.paths import city_of
from staylens.operators import (cleaning, estimates, forecasts, guests, history, neighbours, pricing,
                                quality, reports, runs, stays)
from staylens.plans import ingest
from staylens.session import checkpoint_dir, new_work_folder
from staylens.sources import export, schemas
from staylens.sources.raw import read_raw
from staylens.sources.store import REPLACE_ALL, read_table, write_cities

# Reporting instant (UTC) and first day used by the date-dependent reports when the
# caller gives none.
DEFAULT_AS_OF = "2026-07-01 03:00:00"
DEFAULT_FROM_DATE = "2026-07-01"
DEFAULT_AMENITY = "Pets allowed"

# ---- cleaned tables -------------------------------------------------------------

def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings: one typed row per city and listing from its latest scrape."""
    return cleaning.clean_listings(read_raw(spark, data_dir, "listings"))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned calendar: one typed row per city, listing and day from the latest scrape."""
    return cleaning.clean_calendar(read_raw(spark, data_dir, "calendar"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews: listing, date and city of every valid review, repeats kept."""
    return cleaning.clean_reviews(read_raw(spark, data_dir, "reviews"))


def reviews_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews with reviewer and comment, one row per review key."""
    return cleaning.clean_reviews_detailed(read_raw(spark, data_dir, "reviews"))


def days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day facts of every listing from the raw calendar (see ``calendar_days``)."""
    return runs.calendar_days(read_raw(spark, data_dir, "calendar"))


def reject_rows(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Raw rows refused by the three cleaners, one reason each, stored as ``<store>/rejects``."""
    path = f"{store or new_work_folder(spark, 'rejects')}/rejects"
    rejects = cleaning.reject_rows(read_raw(spark, data_dir, "listings"),
                                   read_raw(spark, data_dir, "calendar"),
                                   read_raw(spark, data_dir, "reviews"))
    write_cities(rejects, path, REPLACE_ALL)
    return read_table(spark, path).select(*rejects.columns)


def calendar_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar keys held by more than one valid raw row."""
    return cleaning.calendar_key_check(read_raw(spark, data_dir, "calendar"))


# ---- runs of free days ----------------------------------------------------------

def free_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive free days with the months they touch."""
    return runs.availability_runs(days(spark, data_dir))


def availability_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Free runs, stored by city and written as JSON documents.

    The table is ``<store>/availability_runs``. The documents go to a new folder each time,
    ``<store>/availability_runs_json/<id>``, with one folder for each city.
    """
    store = store or new_work_folder(spark, "runs")
    write_cities(free_runs(spark, data_dir), f"{store}/availability_runs", REPLACE_ALL)
    stored = read_table(spark, f"{store}/availability_runs").select(*schemas.RUNS.fieldNames())
    export.write_json_by_city(stored, f"{store}/availability_runs_json/{uuid.uuid4().hex[:12]}")
    return stored


def min_stay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs long enough for the minimum stay of their last day."""
    return runs.min_stay_runs(days(spark, data_dir))


def run_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-stay runs with their city's mean day price over the run's dates.

    Runs and the city's daily price totals both come from the per-day facts, and
    each branch keeps different columns, so Spark would compute the facts twice
    (two scans and four shuffles of the calendar). The facts are checkpointed once
    to the shared checkpoint folder instead and both branches read them back.
    """
    checkpoint_dir(spark)
    return pricing.run_market_price(days(spark, data_dir).checkpoint())


def run_own_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-stay runs with their own listing's mean day price."""
    return pricing.run_own_price(days(spark, data_dir))


def bookable_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs cut to the part that can really be booked."""
    return runs.bookable_windows(days(spark, data_dir))


def next_bookable_window(spark: SparkSession, data_dir: str,
                         from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """Per listing, the first bookable window starting on or after ``from_date``."""
    return runs.next_bookable_window(days(spark, data_dir), from_date)


def stay_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest bookable stay for each free check-in day."""
    return runs.stay_options(days(spark, data_dir))


def runs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs split at month ends, labelled with month and season."""
    return runs.runs_by_month(free_runs(spark, data_dir))


def runs_by_month_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last free day per listing and month."""
    return runs.runs_by_month_merged(days(spark, data_dir))


def free_days_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per free day with its run's bounds."""
    return runs.free_days_expanded(free_runs(spark, data_dir))


def longest_free_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: run count, free days and the longest run."""
    return runs.longest_free_run(free_runs(spark, data_dir))


def run_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: runs and listings by run length."""
    return runs.run_length_histogram(free_runs(spark, data_dir))


def seasonal_free_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free days per listing, season and season year."""
    return runs.seasonal_free_days(days(spark, data_dir))


# ---- availability questions -------------------------------------------------------

def available_next_days(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        n: int = 2, tz: str = reports.DEFAULT_TZ) -> DataFrame:
    """Listings free on both of the next two local days, best rated first."""
    days = reports.on_next_days(read_raw(spark, data_dir, "calendar"), as_of, n, tz)
    return reports.available_next_days(cleaning.clean_calendar(days), listings(spark, data_dir),
                                       as_of, n=n, tz=tz)


def available_next_week(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        tz: str = reports.DEFAULT_TZ) -> DataFrame:
    """Listings free on every one of the next seven local days, best rated first."""
    return available_next_days(spark, data_dir, as_of, n=7, tz=tz)


def seasonal_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entire homes' runs in winter and spring months, one array of entries per listing."""
    return reports.seasonal_availability(free_runs(spark, data_dir),
                                         listings(spark, data_dir))


def seasonal_availability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and winter or spring month: entire homes with entries, and entries."""
    return reports.seasonal_availability_counts(reports.seasonal_entries(
        free_runs(spark, data_dir), listings(spark, data_dir)))


def availability_horizon_counts(spark: SparkSession, data_dir: str,
                                from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """Per listing: free days in the next 30, 60, 90 and 365 days."""
    return reports.availability_horizon_counts(calendar(spark, data_dir), from_date)


def lookahead_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days flagged when the next two days are both free."""
    return reports.lookahead_flags(calendar(spark, data_dir))


# ---- calendar reports ---------------------------------------------------------------

def city_occupancy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked, free and unknown listing-days per city and month."""
    return reports.city_occupancy_by_month(calendar(spark, data_dir))


def city_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced listing-days and their total and mean price per city and day."""
    return pricing.city_daily_price(calendar(spark, data_dir))


def weekend_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friday and Saturday night prices against other nights, per city."""
    return pricing.weekend_price_premium(calendar(spark, data_dir))


def minimum_nights_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-days per city and minimum-stay value."""
    return reports.minimum_nights_profile(calendar(spark, data_dir))


def approx_monthly_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median calendar price per city and month."""
    return pricing.approx_monthly_price_median(calendar(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every raw calendar column among rows flagged free."""
    raw = read_raw(spark, data_dir, "calendar")
    return reports.null_profile(raw.filter(F.col("available") == "t"))


def neighbourhood_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-days and free days per neighbourhood and month."""
    return reports.neighbourhood_availability(calendar(spark, data_dir),
                                              listings(spark, data_dir))


def orphan_calendar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with calendar days but no cleaned listing row."""
    return reports.orphan_calendar_listings(calendar(spark, data_dir), listings(spark, data_dir))


def listed_vs_calendar_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised price against the mean calendar price, per listing."""
    return pricing.listed_vs_calendar_price(listings(spark, data_dir), calendar(spark, data_dir))


# ---- listing reports -----------------------------------------------------------------

def neighbourhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, mean price and rating, and share of entire homes per neighbourhood."""
    return reports.neighbourhood_summary(listings(spark, data_dir))


def room_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per city and room type, with shares."""
    return reports.room_type_mix(listings(spark, data_dir))


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per city in 50-dollar price bands."""
    return pricing.price_band_counts(listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated price quartiles and 90th percentile per city."""
    return pricing.approx_price_quantiles(listings(spark, data_dir))


def amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings offering each amenity, per city."""
    return reports.amenity_counts(listings(spark, data_dir))


def listings_with_amenity(spark: SparkSession, data_dir: str,
                          amenity: str = DEFAULT_AMENITY) -> DataFrame:
    """Listings offering ``amenity``, cheapest first."""
    return reports.listings_with_amenity(listings(spark, data_dir), amenity)


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per city."""
    cities = (read_raw(spark, data_dir, "listings").select(city_of().alias("city"))
              .unionByName(read_raw(spark, data_dir, "calendar").select(city_of().alias("city")))
              .unionByName(read_raw(spark, data_dir, "reviews").select(city_of().alias("city")))
              .distinct())
    return reports.city_summary(listings(spark, data_dir), calendar(spark, data_dir),
                                reviews(spark, data_dir), cities)


# ---- review reports ------------------------------------------------------------------

def monthly_review_counts(spark: SparkSession, data_dir: str, month: int = 12) -> DataFrame:
    """Reviews per city and year for one calendar month, December by default."""
    return reports.monthly_review_counts(reviews(spark, data_dir), month)


def review_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per city, year and month."""
    return reports.review_counts_by_month(reviews(spark, data_dir))


def review_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly review counts per city and their change."""
    return reports.review_year_over_year(reviews(spark, data_dir))


def listing_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: review count, first and last date, active years."""
    return reports.listing_review_summary(reviews(spark, data_dir))


def top_reviewed_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most reviewed listings of each city."""
    return reports.top_reviewed_listings(reviews(spark, data_dir), k)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose listing has no cleaned listing row, per city."""
    return reports.orphan_reviews(reviews(spark, data_dir), listings(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, listings, cities, first and last date."""
    return reports.reviewer_activity(reviews_detailed(spark, data_dir))


def repeat_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who reviewed the same listing more than once."""
    return reports.repeat_guests(reviews_detailed(spark, data_dir))


def cancellation_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automated host-cancellation notices per city and year."""
    return reports.cancellation_notices(reviews_detailed(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per city and year."""
    return reports.approx_distinct_reviewers(reviews_detailed(spark, data_dir))


def distinctive_review_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The words that set each city's reviews apart from all others."""
    return guests.distinctive_review_words(reviews_detailed(spark, data_dir), k)


def guest_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of guests from city to city."""
    return guests.guest_travel_flows(reviews_detailed(spark, data_dir))


def guests_also_stayed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The listings that share most guests with each listing."""
    return guests.guests_also_stayed(reviews_detailed(spark, data_dir), k)


# ---- advice for guests and hosts -------------------------------------------------------

def cheapest_stays(spark: SparkSession, data_dir: str, nights: int = 7, guests: int = 2) -> DataFrame:
    """Each listing's cheapest bookable stay per month of arrival."""
    return stays.cheapest_stays(calendar(spark, data_dir), listings(spark, data_dir), nights, guests)


def split_stays(spark: SparkSession, data_dir: str, nights: int = 14, guests: int = 2) -> DataFrame:
    """Each city's cheapest long stay per arrival day, in one home or two."""
    return stays.split_stays(calendar(spark, data_dir), listings(spark, data_dir), nights, guests)


def nearby_price_comparison(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each listing's price beside the mean of its nearest similar listings."""
    places = cleaning.clean_listings(read_raw(spark, data_dir, "listings"), ("latitude", "longitude"))
    return neighbours.nearby_price_comparison(places, k)


def host_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, booked nights, revenue and share of revenue per city and host."""
    owned = cleaning.clean_listings(read_raw(spark, data_dir, "listings"), ("host_id",))
    return pricing.host_market_share(owned, calendar(spark, data_dir))


def amenity_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of otherwise similar listings with and without each amenity."""
    return pricing.amenity_price_effect(listings(spark, data_dir))


def review_based_income(spark: SparkSession, data_dir: str, stays_per_review: int = 2,
                        usual_stay: int = 3) -> DataFrame:
    """Each listing's rented nights and income in the last year, estimated from its reviews."""
    scrapes = (cleaning.with_origin(read_raw(spark, data_dir, "listings"))
               .groupBy("city").agg(F.max("scrape").alias("scrape")))
    return pricing.review_based_income(listings(spark, data_dir), calendar(spark, data_dir),
                                       reviews_detailed(spark, data_dir), scrapes,
                                       stays_per_review, usual_stay)


def review_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Expected reviews per city in the coming months, with the method's error in the last year."""
    return forecasts.review_volume_forecast(reviews(spark, data_dir), horizon)


def price_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A nightly price per listing and calendar month, learned from the city's other listings."""
    return estimates.price_suggestion(listings(spark, data_dir), calendar(spark, data_dir))


def price_band_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each listing's cluster by price and size among up to ``k`` of its city."""
    homes = listings(spark, data_dir)
    path = new_work_folder(spark, "price-points")
    estimates.cluster_points(homes).write.parquet(path)  # read again in every round
    return estimates.price_band_clusters(homes, spark.read.parquet(path), k)


# ---- history across scrapes ----------------------------------------------------------

def listing_versions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Version history of each listing's price, rating and room type, kept by merge.

    Scrapes are applied in rounds (each city's first scrape, then its second, ...);
    every round is merged into the stored history, which is written as a new table
    version under ``store`` so the next round reads stored files, not a growing plan.
    """
    store = store or new_work_folder(spark, "listing-history")
    raw = read_raw(spark, data_dir, "listings")
    batches = history.scrape_batches(raw).persist(StorageLevel.DISK_ONLY)  # cleaned once
    last_round = batches.agg(F.max("round")).first()[0] or 0
    current = spark.createDataFrame([], schemas.LISTING_HISTORY)
    for k in range(1, last_round + 1):
        merged = history.merge_listing_history(current, batches.filter(F.col("round") == k))
        version = f"{store}/listing_history/version={k}"
        merged.write.parquet(version)
        current = spark.read.schema(schemas.LISTING_HISTORY).parquet(version)
    batches.unpersist()
    return current


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose advertised price changed between consecutive scrapes of their city."""
    return history.listing_price_changes(read_raw(spark, data_dir, "listings"))


def bookings_between_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-days that turned booked or free between consecutive scrapes."""
    return history.bookings_between_scrapes(read_raw(spark, data_dir, "calendar"))


# ---- raw file checks -------------------------------------------------------------------

def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw file with its city, scrape date, kind and row count."""
    return quality.file_inventory(*(read_raw(spark, data_dir, k)
                                    for k in ("listings", "calendar", "reviews")))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar files whose listings miss, add or repeat days."""
    return quality.calendar_coverage(read_raw(spark, data_dir, "calendar"))


# ---- loads and exports -------------------------------------------------------------------

def ingest_cities(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Clean all raw tables into three city-partitioned stored tables; per-city summary."""
    return ingest.ingest_cities(spark, data_dir, store)


def export_city_json(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Cleaned listings written as JSON documents per city, read back with the declared schema."""
    path = f"{store or new_work_folder(spark, 'export')}/listings_json"
    export.write_json_by_city(listings(spark, data_dir), path)
    return export.read_json_by_city(spark, path, schemas.LISTINGS).select(*cleaning.LISTING_COLUMNS)


def export_runs_csv(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Minimum-stay runs with market price written as CSV with a header, read back."""
    path = f"{store or new_work_folder(spark, 'export')}/run_market_price_csv"
    export.write_csv(run_market_price(spark, data_dir), path)
    return export.read_csv(spark, path, schemas.RUN_PRICES)
