"""Prices attached to runs and price summaries of calendars and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.reports import amenity_list, without_cancellation_notices
from staylens.operators.runs import min_stay_spans

MONEY_TOTAL = "decimal(22,2)"


def city_daily_totals(days: DataFrame) -> DataFrame:
    """Per city and date: the sum and count of day prices over days with a known flag.

    Booked days stay; days whose flag is unknown are left out; days without a price
    add nothing. One row per city and date that has such a day, priced or not.
    """
    return (days.filter(F.col("flag_known"))
            .groupBy("city", "date")
            .agg(F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_TOTAL).alias("day_total"),
                 F.count("price").alias("day_count")))


def run_market_price(days: DataFrame) -> DataFrame:
    """Minimum-stay runs with the mean day price of all listings of their city over the run's dates.

    Rather than matching every run with every calendar row in its range (a range
    join that Spark can only run as a nested loop), the calendar is reduced to a
    sum and count per city and date and turned into running totals with a window
    per city. A run's total is then ``running(end) - running(start) + daily(start)``,
    two equi-joins on ``(city, date)``. The daily table holds one row per city and
    calendar date, so its size does not grow with the number of listings.
    """
    by_city = Window.partitionBy("city").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (city_daily_totals(days)
               .withColumn("total_to", F.sum("day_total").over(by_city))
               .withColumn("count_to", F.sum("day_count").over(by_city)))
    at_end = running.select("city", F.col("date").alias("end_date"), "total_to", "count_to")
    before_start = running.select(
        "city", F.col("date").alias("start_date"),
        (F.col("total_to") - F.col("day_total")).alias("total_before"),
        (F.col("count_to") - F.col("day_count")).alias("count_before"))
    runs = min_stay_spans(days).select(
        "listing_id", "city", "start_date", "end_date",
        F.month("start_date").alias("start_month"),
        F.quarter("start_date").alias("start_quarter"))
    total = F.col("total_to") - F.col("total_before")
    count = F.col("count_to") - F.col("count_before")
    return (runs.join(at_end, ["city", "end_date"], "left")
            .join(before_start, ["city", "start_date"], "left")
            .select("listing_id", "city", "start_date", "end_date", "start_month",
                    "start_quarter",
                    F.when(count > 0, total.cast("double") / count).alias("average_price")))


def run_own_price(days: DataFrame) -> DataFrame:
    """Minimum-stay runs with the mean price of the run's own listing over the run's days."""
    return (min_stay_spans(days)
            .select("listing_id", "city", "start_date", "end_date",
                    F.when(F.col("priced_days") > 0,
                           F.col("price_total").cast("double") / F.col("priced_days"))
                    .alias("average_price")))


def city_daily_price(calendar: DataFrame) -> DataFrame:
    """Per city and day: listing-days, their exact total price and the average price."""
    return (calendar.groupBy("city", "date")
            .agg(F.count(F.lit(1)).alias("listing_days"),
                 F.sum("price").cast(MONEY_TOTAL).alias("total_price"))
            .withColumn("average_price",
                        F.col("total_price").cast("double") / F.col("listing_days")))


def host_market_share(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per city and host: listings, booked nights, their revenue and its share of the city's.

    ``listings`` holds cleaned listings with ``host_id``; those without a host are left out, also
    from city totals. Nights blocked by the host look booked and count.
    """
    booked = (calendar.filter(F.col("available") == 0).groupBy("city", "listing_id")
              .agg(F.count(F.lit(1)).alias("nights"), F.sum("price").alias("earned")))
    hosts = (listings.filter(F.col("host_id").isNotNull()).join(booked, ["city", "listing_id"], "left")
             .groupBy("city", F.col("host_id").cast("string").alias("host_id"))
             .agg(F.count(F.lit(1)).alias("listings"),
                  F.coalesce(F.sum("nights"), F.lit(0)).alias("booked_nights"),
                  F.coalesce(F.sum("earned"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue")))
    # One row for each city, so no city's hosts need to meet.
    cities = hosts.groupBy("city").agg(F.sum("revenue").cast("double").alias("city_revenue"))
    return hosts.join(cities, "city").select(
        "city", "host_id", "listings", "booked_nights", "revenue",
        F.when(F.col("city_revenue") > 0, F.col("revenue").cast("double") / F.col("city_revenue"))
        .alias("revenue_share"))


def weekend_price_premium(calendar: DataFrame) -> DataFrame:
    """Per city: mean price on Friday and Saturday nights, on other nights, and the premium."""
    weekend = F.dayofweek("date").isin(6, 7)
    return (calendar.groupBy("city")
            .agg(F.avg(F.when(weekend, F.col("price"))).cast("double").alias("weekend_price"),
                 F.avg(F.when(~weekend, F.col("price"))).cast("double").alias("weekday_price"))
            .withColumn("premium", F.try_divide("weekend_price", "weekday_price") - 1))


def listed_vs_calendar_price(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each listing's advertised price against the mean of its calendar prices.

    The calendar is aggregated per listing before the join, so the join sees one
    row per listing on each side.
    """
    per_listing = (calendar.groupBy("city", "listing_id")
                   .agg(F.count(F.lit(1)).alias("calendar_days"),
                        F.avg("price").cast("double").alias("calendar_average")))
    return (listings.select("city", "listing_id", "nightly_price")
            .join(per_listing, ["city", "listing_id"], "inner")
            .select("listing_id", "city", "nightly_price", "calendar_days", "calendar_average",
                    F.when(F.col("nightly_price") != 0,
                           F.col("calendar_average") / F.col("nightly_price").cast("double"))
                    .alias("ratio")))


def price_band_counts(listings: DataFrame, width: int = 50) -> DataFrame:
    """Listings per city in nightly price bands ``width`` dollars wide."""
    band = (F.floor(F.col("nightly_price") / width) * width).cast("int")
    return (listings.groupBy("city", band.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("listings")))


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of nightly price per city, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so no
    city's prices are ever gathered in one place; with the default accuracy the
    rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("nightly_price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (listings.groupBy("city")
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
            .select("city", "listings",
                    *[F.col("q")[i].cast("decimal(12,2)").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def approx_monthly_price_median(calendar: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median calendar price per city and month, from a mergeable sketch (rank error ``n / accuracy``)."""
    return (calendar.groupBy("city", F.trunc("date", "MM").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.percentile_approx("price", 0.5, accuracy).cast("decimal(12,2)")
                 .alias("median_price")))


def amenity_price_effect(listings: DataFrame) -> DataFrame:
    """What listings with an amenity cost beside similar ones without it, per city and amenity.

    Similar listings share city, room type and number of guests. Only listings with a similar one
    that lacks the amenity are compared; ``price_without`` is the mean of what those cost. Listings
    whose amenities can't be read are left out.

    Prices without an amenity are a group's total less the prices with it, so listings are never
    paired.
    """
    alike = ["city", "room_type", "accommodates"]
    read = (listings.select(*alike, "nightly_price", amenity_list().alias("names"))
            .filter(F.col("names").isNotNull()))
    groups = read.groupBy(*alike).agg(F.count(F.lit(1)).alias("group_listings"),
                                      F.sum("nightly_price").alias("group_prices"))
    holding = (read.select(*alike, "nightly_price", F.explode(F.array_distinct("names")).alias("amenity"))
               .filter(F.col("amenity").isNotNull())
               .groupBy(*alike, "amenity").agg(F.count(F.lit(1)).alias("n"),
                                               F.sum("nightly_price").alias("prices")))
    lacking = F.col("group_listings") - F.col("n")
    mean_without = (F.col("group_prices") - F.col("prices")).cast("double") / lacking
    return (holding.join(groups, alike).filter(lacking > 0)
            .groupBy("city", "amenity")
            .agg(F.sum("n").alias("listings"),
                 (F.sum("prices").cast("double") / F.sum("n")).alias("price_with"),
                 (F.sum(F.col("n") * mean_without) / F.sum("n")).alias("price_without"))
            .withColumn("price_ratio", F.when(F.col("price_without") != 0,
                                              F.col("price_with") / F.col("price_without"))))


def review_based_income(listings: DataFrame, calendar: DataFrame, reviews: DataFrame,
                        scrapes: DataFrame, stays_per_review: int = 2,
                        usual_stay: int = 3) -> DataFrame:
    """Rented nights and income of each listing in the year before its city's latest scrape.

    Calendars show nights that hosts block as booked, so stays are estimated from reviews: each
    stands for ``stays_per_review`` stays of ``usual_stay`` nights, or of the listing's smallest
    minimum stay if that is longer. ``scrapes`` holds each ``city`` with its latest ``scrape``.
    """
    key = ["city", "listing_id"]
    last_year = (F.col("date") >= F.date_sub("scrape", 365)) & (F.col("date") < F.col("scrape"))
    counts = (without_cancellation_notices(reviews).join(scrapes, "city").filter(last_year)
              .groupBy(*key).agg(F.count(F.lit(1)).alias("reviews")))
    shortest = calendar.groupBy(*key).agg(F.min("minimum_nights").alias("shortest_stay"))
    rented = F.col("reviews") * stays_per_review * F.col("stay_nights")
    return (listings.select(*key, "nightly_price").join(counts, key, "left").join(shortest, key, "left")
            .select(*key, "nightly_price", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    F.greatest(F.lit(usual_stay), "shortest_stay").alias("stay_nights"))
            .withColumn("rented_nights", F.least(rented, F.lit(365).cast("bigint")))
            .select(*key, "reviews", "stay_nights", "rented_nights",
                    (F.col("rented_nights") * F.col("nightly_price")).cast(MONEY_TOTAL).alias("income")))
