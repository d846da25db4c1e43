"""Change over time: listing versions across scrapes, price changes, and calendar flips.

A city scraped more than once gives several snapshots of the same listing or
day. These operators compare snapshots with window functions over a key's
scrapes, so the data is never joined with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.paths import city_of, scrape_of
from staylens.functions.versions import single_version
from staylens.operators.cleaning import LISTING_KEY, typed_calendar, valid_listing_versions

TRACKED = ["nightly_price", "rating", "room_type"]
HISTORY_COLUMNS = ["listing_id", "city", "valid_from", "valid_to", *TRACKED, "is_current"]


def city_scrapes(raw: DataFrame) -> DataFrame:
    """Each city's scrape dates with the previous one (``prev_scrape``, null for the first).

    The result has one row per city and scrape, so it is tiny whatever the data size.
    """
    scrapes = (raw.select(city_of().alias("city"), scrape_of().alias("scrape"))
               .filter(F.col("scrape").isNotNull()).distinct())
    return scrapes.withColumn(
        "prev_scrape", F.lag("scrape").over(Window.partitionBy("city").orderBy("scrape")))


def _changed(cols: list[str]) -> F.Column:
    w = Window.partitionBy("city", "listing_id").orderBy("scrape")
    same = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    return F.coalesce(~same, F.lit(True))


def listing_history(raw_listings: DataFrame) -> DataFrame:
    """All versions of every listing, computed in one pass over its valid scrapes.

    Consecutive scrapes with equal tracked values (price, rating, room type) form one
    version; ``valid_to`` is the next version's first scrape, null for the current.
    """
    snaps = valid_listing_versions(raw_listings).select("city", "listing_id", "scrape", *TRACKED)
    marked = snaps.withColumn("starts", _changed(TRACKED).cast("int"))
    w = Window.partitionBy("city", "listing_id").orderBy("scrape")
    versions = (marked.withColumn("version", F.sum("starts").over(w))
                .groupBy("city", "listing_id", "version")
                .agg(F.min("scrape").alias("valid_from"),
                     *[F.max_by(c, "scrape").alias(c) for c in TRACKED]))
    wv = Window.partitionBy("city", "listing_id").orderBy("valid_from")
    return (versions.withColumn("valid_to", F.lead("valid_from").over(wv))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*HISTORY_COLUMNS))


def merge_listing_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one scrape's listings into a version history (slowly changing dimension).

    ``batch`` holds at most one row per city and listing, with ``scrape`` and the
    tracked columns. A listing whose tracked values changed gets its current version
    closed at the batch's scrape and a new current version; an unchanged listing
    keeps its version; a new listing gets its first version; listings absent from
    the batch keep their open version. Only current versions are compared, and
    closed versions pass through untouched.
    """
    closed = history.filter(~F.col("is_current"))
    current = history.filter(F.col("is_current")).alias("h")
    incoming = batch.select("city", "listing_id", "scrape", *TRACKED).alias("b")
    joined = current.join(incoming, ["city", "listing_id"], "full_outer")
    same = None
    for c in TRACKED:
        eq = F.col(f"h.{c}").eqNullSafe(F.col(f"b.{c}"))
        same = eq if same is None else same & eq
    has_h = F.col("h.valid_from").isNotNull()
    has_b = F.col("b.scrape").isNotNull()
    keep = joined.filter(has_h & (~has_b | same)).select(
        "listing_id", "city", "h.valid_from", "h.valid_to", *[f"h.{c}" for c in TRACKED],
        "h.is_current")
    close = joined.filter(has_h & has_b & ~same).select(
        "listing_id", "city", "h.valid_from", F.col("b.scrape").alias("valid_to"),
        *[f"h.{c}" for c in TRACKED], F.lit(False).alias("is_current"))
    opened = joined.filter(has_b & (~has_h | ~same)).select(
        "listing_id", "city", F.col("b.scrape").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), *[f"b.{c}" for c in TRACKED],
        F.lit(True).alias("is_current"))
    return (closed.select(*HISTORY_COLUMNS).unionByName(keep).unionByName(close)
            .unionByName(opened))


def scrape_batches(raw_listings: DataFrame) -> DataFrame:
    """Valid listing snapshots with ``round``, the scrape's position among its city's scrapes."""
    snaps = valid_listing_versions(raw_listings).select("city", "listing_id", "scrape", *TRACKED)
    rounds = (city_scrapes(raw_listings)
              .withColumn("round", F.row_number().over(
                  Window.partitionBy("city").orderBy("scrape")))
              .select("city", "scrape", "round"))
    return snaps.join(F.broadcast(rounds), ["city", "scrape"])


def listing_price_changes(raw_listings: DataFrame) -> DataFrame:
    """Listings whose price differs between two consecutive scrapes of their city."""
    snaps = valid_listing_versions(raw_listings).select("city", "listing_id", "scrape",
                                                        "nightly_price")
    w = Window.partitionBy("city", "listing_id").orderBy("scrape")
    steps = (snaps.withColumn("old_scrape", F.lag("scrape").over(w))
             .withColumn("old_price", F.lag("nightly_price").over(w)))
    pairs = city_scrapes(raw_listings).select(
        "city", F.col("scrape").alias("new_scrape"), F.col("prev_scrape").alias("old_scrape"))
    return (steps.withColumnRenamed("scrape", "new_scrape")
            .withColumnRenamed("nightly_price", "new_price")
            .join(F.broadcast(pairs), ["city", "new_scrape", "old_scrape"])
            .filter(F.col("new_price") != F.col("old_price"))
            .select("listing_id", "city", "old_scrape", "new_scrape", "old_price", "new_price",
                    (F.col("new_price") - F.col("old_price")).cast("decimal(13,2)")
                    .alias("change")))


def bookings_between_scrapes(raw_calendar: DataFrame) -> DataFrame:
    """Listing-days that flipped between free and booked from one scrape of a city to the next.

    Each scrape's valid rows are reduced to one version per day (a day with
    differing rows is skipped for that scrape). A window over a day's scrapes finds
    the previous snapshot, which counts only when it comes from the city's previous
    scrape. Rows are shuffled once, by listing, and reduced sorted, so memory stays small.
    """
    snaps = single_version(typed_calendar(raw_calendar), ["city", "listing_id", "date", "scrape"],
                           ["available", "price", "adjusted_price", "minimum_nights",
                            "maximum_nights"], colocate=LISTING_KEY)
    w = Window.partitionBy("city", "listing_id", "date").orderBy("scrape")
    steps = (snaps.withColumn("old_scrape", F.lag("scrape").over(w))
             .withColumn("old_available", F.lag("available").over(w)))
    pairs = city_scrapes(raw_calendar).select(
        "city", F.col("scrape").alias("new_scrape"), F.col("prev_scrape").alias("old_scrape"))
    return (steps.withColumnRenamed("scrape", "new_scrape")
            .join(F.broadcast(pairs), ["city", "new_scrape", "old_scrape"])
            .groupBy("city", "new_scrape", F.trunc("date", "MM").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("compared_days"),
                 F.count_if((F.col("old_available") == 1) & (F.col("available") == 0))
                 .alias("newly_booked"),
                 F.count_if((F.col("old_available") == 0) & (F.col("available") == 1))
                 .alias("newly_free")))
