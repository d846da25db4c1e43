"""Answers to the analysts' questions, over the cleaned tables.

Every report is an aggregation over typed columns; where a report joins, it
aggregates or filters the larger side first so that the join sees at most one
row per key.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.values import local_date, month_start

DETAIL_COLUMNS = ["listing_name", "listing_url", "property_type", "room_type", "accommodates",
                  "nightly_price", "amenities", "rating", "neighbourhood_cleansed"]

# Defaults of the availability questions: the local zone of the reports and the
# room type and months of the winter and spring question.
DEFAULT_TZ = "America/Los_Angeles"
ENTIRE_HOME = "Entire home/apt"
WINTER_SPRING_MONTHS = [12, 1, 2, 3, 4, 5]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def on_next_days(raw_calendar: DataFrame, as_of: str, n: int, tz: str = DEFAULT_TZ) -> DataFrame:
    """Raw calendar rows of the ``n`` local days after ``as_of``, by their date as text.

    Comparing the text itself lets the scan skip row groups and rows before anything is parsed.
    """
    local = datetime.fromisoformat(as_of).replace(tzinfo=UTC).astimezone(ZoneInfo(tz)).date()
    first, last = (str(local + timedelta(days=days)) for days in (1, n))
    return raw_calendar.filter(F.col("date").between(first, last))


def available_next_days(calendar: DataFrame, listings: DataFrame, as_of: str,
                        n: int = 2, tz: str = DEFAULT_TZ) -> DataFrame:
    """Listings free on every one of the ``n`` local days after ``as_of``, best rated first.

    ``as_of`` is a UTC instant. Its local date ``L`` in ``tz`` is found first and
    calendar days are added afterwards, so a clock change never merges or skips a
    day. A listing qualifies when its flags on ``L+1 .. L+n`` sum to exactly ``n``;
    a missing day disqualifies. The date filter is a constant range on a grouping
    key of the calendar's deduplication, so Catalyst pushes it below those
    aggregates to the scan: only the chosen days are shuffled. The calendar is
    aggregated per listing before the join with listings.
    """
    first = F.date_add(local_date(as_of, tz), 1)
    last = F.date_add(local_date(as_of, tz), n)
    free = (calendar.filter(F.col("date").between(first, last))
            .groupBy("city", "listing_id")
            .agg(F.sum("available").alias("free_days"))
            .filter(F.col("free_days") == n))
    details = listings.select("city", "listing_id",
                              F.struct(*DETAIL_COLUMNS).alias("listing_details"))
    return (free.join(details, ["city", "listing_id"], "inner")
            .select("listing_id", "city", F.lit(True).alias("is_available"), "listing_details")
            .orderBy(F.col("listing_details.rating").desc_nulls_last(), "listing_id", "city"))


def seasonal_entries(runs: DataFrame, listings: DataFrame, room_type: str = ENTIRE_HOME,
                     months: list[int] | None = None) -> DataFrame:
    """For one room type, one row for every chosen month that a run touches, with its dates.

    Each element of a run's month list that is among ``months`` gives one entry; repeated months
    give repeated entries; there is no year filter. The room filter is a semi join, since no
    listing column reaches the output.
    """
    months = months or WINTER_SPRING_MONTHS
    homes = listings.filter(F.col("room_type") == room_type).select("city", "listing_id")
    return (runs.join(homes, ["city", "listing_id"], "left_semi")
            .select("listing_id", "city", "start_date", "end_date",
                    F.posexplode("months").alias("pos", "month"))
            .filter(F.col("month").isin(months)))


def seasonal_availability(runs: DataFrame, listings: DataFrame,
                          room_type: str = ENTIRE_HOME,
                          months: list[int] | None = None) -> DataFrame:
    """The :func:`seasonal_entries` of every listing as one array.

    Entries are ordered by run start, then position in the run's month list; rows by listing id
    as text, then city.
    """
    entries = seasonal_entries(runs, listings, room_type, months)
    entry = F.struct(F.col("start_date").alias("s"), F.col("pos").alias("p"),
                     F.struct(F.col("month").cast("int").alias("month"),
                              F.col("start_date").alias("start_date"),
                              F.col("end_date").alias("end_date")).alias("e"))
    return (entries.groupBy("city", "listing_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select("listing_id", "city",
                    F.transform("entries", lambda x: x["e"]).alias("availability"))
            .orderBy("listing_id", "city"))


def seasonal_availability_counts(entries: DataFrame) -> DataFrame:
    """Per city and month: listings with an entry for that month, and the number of entries."""
    return (entries.groupBy("city", F.col("month").cast("int").alias("month"))
            .agg(F.count_distinct("listing_id").alias("listings"),
                 F.count(F.lit(1)).alias("entries")))


def monthly_review_counts(reviews: DataFrame, month: int = 12) -> DataFrame:
    """Reviews per city and year for one calendar month; empty years give no row."""
    return (reviews.filter(F.month("date") == month)
            .groupBy("city", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("review_count"))
            .select("city", "year", F.lit(month).alias("month"), "review_count")
            .orderBy("city", "year"))


def review_counts_by_month(reviews: DataFrame) -> DataFrame:
    """Reviews per city, year and month, over all months."""
    return (reviews.groupBy("city", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("review_count")))


def review_year_over_year(reviews: DataFrame) -> DataFrame:
    """Yearly review counts per city with the previous year's count and the change.

    Every year from a city's first to its last review year appears, with 0 for
    years without reviews. The year spine is generated per city from its own
    first and last year, so it is as small as the answer.
    """
    yearly = (reviews.groupBy("city", F.year("date").alias("year"))
              .agg(F.count(F.lit(1)).alias("review_count")))
    spine = (yearly.groupBy("city")
             .agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
             .select("city", F.explode(F.sequence("lo", "hi")).alias("year")))
    w = Window.partitionBy("city").orderBy("year")
    counts = (spine.join(yearly, ["city", "year"], "left")
              .withColumn("review_count", F.coalesce("review_count", F.lit(0)).cast("bigint")))
    return (counts.withColumn("previous_count", F.lag("review_count").over(w))
            .withColumn("change", F.col("review_count") - F.col("previous_count"))
            .select("city", "year", "review_count", "previous_count", "change"))


def listing_review_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewed listing: review count, first and last review date, and active years."""
    return (reviews.groupBy("city", "listing_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.min("date").alias("first_review"),
                 F.max("date").alias("last_review"),
                 F.count_distinct(F.year("date")).cast("int").alias("active_years"))
            .select("listing_id", "city", "review_count", "first_review", "last_review",
                    "active_years"))


def top_reviewed_listings(reviews: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` most reviewed listings of each city (ties broken by listing id as text).

    Reviews are counted per listing first (partially aggregated on the map side).
    A city may hold a large share of all listings, so the ranking runs in two
    steps: listings are spread over ``buckets`` hash buckets per city and only each
    bucket's top ``k`` survive; the final ranking per city then sees at most
    ``buckets * k`` rows. The city's true top ``k`` always survive the first step,
    since each is among the top ``k`` of its own bucket.
    """
    counts = (reviews.groupBy("city", "listing_id")
              .agg(F.count(F.lit(1)).alias("review_count")))
    order = [F.col("review_count").desc(), F.col("listing_id")]
    bucket = F.pmod(F.xxhash64("listing_id"), F.lit(buckets))
    in_bucket = Window.partitionBy("city", "bucket").orderBy(*order)
    in_city = Window.partitionBy("city").orderBy(*order)
    return (counts.withColumn("bucket", bucket)
            .withColumn("bucket_rank", F.row_number().over(in_bucket))
            .filter(F.col("bucket_rank") <= k)
            .withColumn("rank", F.row_number().over(in_city))
            .filter(F.col("rank") <= k)
            .select("city", F.col("rank").cast("int").alias("rank"), "listing_id",
                    "review_count"))


def orphan_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Per city, reviews whose listing has no cleaned listing row, and their distinct listings.

    Reviews are counted per listing before the anti join, so a listing with a huge
    share of all reviews enters the join as one row.
    """
    known = listings.select("city", "listing_id")
    per_listing = (reviews.groupBy("city", "listing_id")
                   .agg(F.count(F.lit(1)).alias("reviews")))
    return (per_listing.join(known, ["city", "listing_id"], "left_anti")
            .groupBy("city")
            .agg(F.sum("reviews").alias("orphan_reviews"),
                 F.count(F.lit(1)).alias("orphan_listings")))


def reviewer_activity(detailed: DataFrame) -> DataFrame:
    """Per reviewer: reviews written, listings and cities reviewed, first and last date."""
    return (detailed.groupBy("reviewer_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("city", "listing_id").alias("listings"),
                 F.count_distinct("city").alias("cities"),
                 F.min("date").alias("first_review"),
                 F.max("date").alias("last_review")))


def repeat_guests(detailed: DataFrame) -> DataFrame:
    """Reviewers who reviewed the same listing two or more times."""
    return (detailed.groupBy("reviewer_id", "city", "listing_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.min("date").alias("first_review"),
                 F.max("date").alias("last_review"))
            .filter(F.col("reviews") >= 2))


# An automated note left when a host cancels; N is the number of days ahead.
CANCELLATION_NOTICE = (r"^\[system notice\] Stay cancelled by the host [0-9]+ days ahead "
                       r"of check-in\.\z")


def without_cancellation_notices(detailed: DataFrame) -> DataFrame:
    """Reviews that guests wrote, not the automated host-cancellation notices among them."""
    return detailed.filter(~F.trim(F.col("comments")).rlike(CANCELLATION_NOTICE))


def cancellation_notices(detailed: DataFrame) -> DataFrame:
    """Per city and year: reviews, automated host-cancellation notices, and their share."""
    notice = F.trim(F.col("comments")).rlike(CANCELLATION_NOTICE)
    return (detailed.groupBy("city", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(notice).alias("notices"))
            .withColumn("notice_share", F.col("notices") / F.col("reviews")))


def approx_distinct_reviewers(detailed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city and year: exact review count and a HyperLogLog++ estimate of distinct reviewers.

    The sketch is merged across tasks, so memory per group is fixed whatever the
    number of reviewers; ``rsd`` is the relative standard deviation of the estimate.
    """
    return (detailed.groupBy("city", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.approx_count_distinct("reviewer_id", rsd).alias("reviewers")))


def city_occupancy_by_month(calendar: DataFrame) -> DataFrame:
    """Per city and month: booked, free and unknown listing-days, and the booked share."""
    return (calendar.groupBy("city", month_start("date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("available") == 0).alias("booked_days"),
                 F.count_if(F.col("available") == 1).alias("free_days"),
                 F.count_if(F.col("available").isNull()).alias("unknown_days"))
            .withColumn("occupancy",
                        _ratio(F.col("booked_days"), F.col("booked_days") + F.col("free_days"))))


def minimum_nights_profile(calendar: DataFrame) -> DataFrame:
    """Per city and minimum-stay value: listing-days, free days and distinct listings."""
    return (calendar.groupBy("city", "minimum_nights")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("available") == 1).alias("free_days"),
                 F.count_distinct("listing_id").alias("listings")))


def availability_horizon_counts(calendar: DataFrame, from_date: str) -> DataFrame:
    """Per listing: free days in the next 30, 60, 90 and 365 days from ``from_date``."""
    start = F.lit(from_date).cast("date")
    offset = F.datediff("date", start)
    free = F.col("available") == 1

    def within(n: int) -> Column:
        return F.count_if(free & (offset >= 0) & (offset < n)).cast("int")

    return (calendar.groupBy("city", "listing_id")
            .agg(within(30).alias("free_30"), within(60).alias("free_60"),
                 within(90).alias("free_90"), within(365).alias("free_365"))
            .select("listing_id", "city", "free_30", "free_60", "free_90", "free_365"))


def lookahead_flags(calendar: DataFrame) -> DataFrame:
    """Each calendar day flagged when the next two dates both exist and are free.

    Uses ``lead`` over the listing's days and then checks that the rows found are
    really dated ``date + 1`` and ``date + 2``, so gaps in the calendar give false.
    """
    w = Window.partitionBy("city", "listing_id").orderBy("date")
    ok = ((F.lead("date", 1).over(w) == F.date_add("date", 1))
          & (F.lead("date", 2).over(w) == F.date_add("date", 2))
          & (F.lead("available", 1).over(w) == 1)
          & (F.lead("available", 2).over(w) == 1))
    return calendar.withColumn("available_next_days", F.coalesce(ok, F.lit(False)))


def neighbourhood_availability(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Per city, neighbourhood and month: listing-days and free listing-days of listed homes.

    The calendar is first reduced to one row per listing and month, so the join
    with listings moves about a thirtieth of the calendar's rows.
    """
    places = listings.select("city", "listing_id", "neighbourhood_cleansed")
    monthly = (calendar.groupBy("city", "listing_id", month_start("date").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("days"),
                    F.count_if(F.col("available") == 1).alias("free_days")))
    return (monthly.join(places, ["city", "listing_id"], "inner")
            .groupBy("city", "neighbourhood_cleansed", "month_start")
            .agg(F.sum("days").alias("days"), F.sum("free_days").alias("free_days"))
            .withColumn("free_share", F.col("free_days") / F.col("days")))


def orphan_calendar_listings(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings with calendar days but no cleaned listing row, with their day counts."""
    per_listing = (calendar.groupBy("city", "listing_id")
                   .agg(F.count(F.lit(1)).alias("days"),
                        F.count_if(F.col("available") == 1).alias("free_days")))
    return (per_listing.join(listings.select("city", "listing_id"), ["city", "listing_id"],
                             "left_anti")
            .select("listing_id", "city", "days", "free_days"))


def neighbourhood_summary(listings: DataFrame) -> DataFrame:
    """Per city and neighbourhood: listings, mean price, mean rating, share of entire homes."""
    return (listings.groupBy("city", "neighbourhood_cleansed")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("nightly_price").cast("double").alias("average_price"),
                 F.avg("rating").alias("average_rating"),
                 F.avg(F.when(F.col("room_type") == ENTIRE_HOME, 1.0).otherwise(0.0))
                 .alias("entire_home_share")))


def room_type_mix(listings: DataFrame) -> DataFrame:
    """Listings per city and exact room type, with each type's share of the city."""
    counts = listings.groupBy("city", "room_type").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy("city")
    return counts.withColumn("share", F.col("listings") / F.sum("listings").over(w))


# The amenities text is a JSON array of strings.
_AMENITY_LIST = "array<string>"
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRINGS_ONLY = rf"\A\s*\[\s*(?:{_JSON_STRING}\s*(?:,\s*{_JSON_STRING}\s*)*+)?\]\s*\z"


def amenity_list(c: str = "amenities") -> Column:
    """Decoded amenity names, or null when the text is not a JSON array of strings."""
    return F.when(F.col(c).rlike(_STRINGS_ONLY),
                  F.from_json(F.col(c), _AMENITY_LIST, {"mode": "PERMISSIVE"}))


def amenity_counts(listings: DataFrame) -> DataFrame:
    """Per city and amenity: listings naming it (each listing once) and their share of the city."""
    per_city = listings.groupBy("city").agg(F.count(F.lit(1)).alias("city_listings"))
    named = (listings.select("city", "listing_id",
                             F.explode(F.array_distinct(amenity_list())).alias("amenity"))
             .filter(F.col("amenity").isNotNull())
             .groupBy("city", "amenity")
             .agg(F.count(F.lit(1)).alias("listings")))
    return (named.join(per_city, "city")
            .select("city", "amenity", "listings",
                    (F.col("listings") / F.col("city_listings")).alias("share")))


def listings_with_amenity(listings: DataFrame, amenity: str) -> DataFrame:
    """Listings whose amenity list holds exactly ``amenity``, cheapest first."""
    return (listings.filter(F.coalesce(F.array_contains(amenity_list(), amenity), F.lit(False)))
            .select("listing_id", "city", "listing_name", "room_type", "nightly_price")
            .orderBy("nightly_price", "listing_id", "city"))


def city_summary(listings: DataFrame, calendar: DataFrame, reviews: DataFrame,
                 cities: DataFrame) -> DataFrame:
    """One overview row per city: listings, mean price, calendar days, occupancy, reviews.

    ``cities`` lists every city with a raw row of any kind; each table is reduced
    to one row per city before the joins, so the joins are tiny.
    """
    lst = listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("nightly_price").cast("double").alias("average_price"))
    cal = calendar.groupBy("city").agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.count_if(F.col("available") == 1).alias("free_days"),
        F.count_if(F.col("available") == 0).alias("booked_days"))
    rev = reviews.groupBy("city").agg(F.count(F.lit(1)).alias("reviews"))
    zero = F.lit(0).cast("bigint")
    return (cities.join(lst, "city", "left").join(cal, "city", "left").join(rev, "city", "left")
            .select("city",
                    F.coalesce("listings", zero).alias("listings"),
                    "average_price",
                    F.coalesce("calendar_days", zero).alias("calendar_days"),
                    F.coalesce("free_days", zero).alias("free_days"),
                    _ratio(F.col("booked_days"), F.col("booked_days") + F.col("free_days"))
                    .alias("occupancy"),
                    F.coalesce("reviews", zero).alias("reviews")))


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` for a quick look; with ``order`` the same rows every time.

    With an order Spark plans a top-``n`` (each task keeps ``n`` rows, then one merge),
    so a preview never sorts or moves the whole table.
    """
    return (df.orderBy(*order) if order else df).limit(n)


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column of ``df``, with the number of rows considered.

    One pass with one ``count_if`` per column, then an ``unpivot`` to one row per
    column; empty text is not null.
    """
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (counts.unpivot("row_count", df.columns, "column_name", "null_count")
            .select("column_name", "null_count", "row_count"))
