"""Runs of consecutive free days ("gaps and islands") and everything cut from them.

All run jobs start from :func:`calendar_days`, one row per city, listing and day
from the raw calendar (a null price does not split a run). Raw rows are
hash-partitioned by city and listing once; the choice of scrape per day, the window
over a listing's days and the grouping of runs all reuse that partitioning, so finding
runs costs one shuffle of the calendar.

A run is found without any loop: over a listing's free days ordered by date,
``date - row_number`` is constant exactly while the days are consecutive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.values import (month_start, months_touched, parse_iso_date,
                                       parse_money, season_of_month)
from staylens.functions.versions import latest_facts
from staylens.operators.cleaning import LISTING_KEY, listing_id_text, with_origin

LISTING = ["city", "listing_id"]
RUN_COLUMNS = ["listing_id", "city", "start_date", "end_date", "months"]


def calendar_days(raw: DataFrame, keep_scrape: bool = False) -> DataFrame:
    """One row per city, listing and day, from the latest scrape holding that day.

    Only a non-null listing id and a real ``yyyy-MM-dd`` date are required. Among
    the rows of the latest scrape: ``free`` is true when any has the flag ``t``;
    ``flag_known`` when any flag is non-null; ``minimum_nights``, ``maximum_nights``
    and ``price`` are the largest non-null values. With ``keep_scrape`` the day's
    latest scrape is kept as ``scrape``, for merging file by file. Output is partitioned by listing.
    """
    days = (with_origin(raw)
            .filter(F.col("listing_id").isNotNull())
            .select("city", "scrape", "listing_id",
                    parse_iso_date("date").alias("date"),
                    F.col("available"),
                    F.col("minimum_nights"), F.col("maximum_nights"),
                    parse_money("price").alias("price")))
    real = F.col("date").isNotNull()

    def only(c: str):
        return F.when(real, F.col(c))

    facts = {
        "free": F.bool_or(real & F.coalesce(F.col("available") == "t", F.lit(False))),
        "flag_known": F.bool_or(real & F.col("available").isNotNull()),
        "minimum_nights": F.max(only("minimum_nights")),
        "maximum_nights": F.max(only("maximum_nights")),
        "price": F.max(only("price")),
    }
    if keep_scrape:
        facts["latest_scrape"] = F.max("scrape")
    out = latest_facts(days, ["city", "listing_id", "date"], "scrape", facts,
                       colocate=LISTING_KEY, rekey=listing_id_text(), where=real,
                       small=keep_scrape)  # one file's rows
    return out.withColumnRenamed("latest_scrape", "scrape") if keep_scrape else out


def free_days_with_run(days: DataFrame) -> DataFrame:
    """Free days, each tagged with ``run_key``, a value shared by exactly the days of its run."""
    w = Window.partitionBy(*LISTING).orderBy("date")
    return (days.filter(F.col("free"))
            .withColumn("run_key", F.date_sub(F.col("date"), F.row_number().over(w))))


def run_spans(days: DataFrame) -> DataFrame:
    """One row per run.

    Columns: ``start_date``, ``end_date``, the last day's ``last_minimum_nights``, and
    ``price_total`` and ``priced_days`` over the run's days with a price.
    """
    return (free_days_with_run(days)
            .groupBy(*LISTING, "run_key")
            .agg(F.min("date").alias("start_date"),
                 F.max("date").alias("end_date"),
                 F.max_by("minimum_nights", "date").alias("last_minimum_nights"),
                 F.sum("price").alias("price_total"),
                 F.count("price").alias("priced_days"))
            .drop("run_key"))


def availability_runs(days: DataFrame) -> DataFrame:
    """Every maximal run of consecutive free days, with the months it touches.

    A booked, unknown or missing day ends a run; one-day runs count; minimum stay is
    ignored. ``months`` lists every calendar month from the start's to the end's.
    """
    return (run_spans(days)
            .withColumn("months", months_touched("start_date", "end_date"))
            .select(*RUN_COLUMNS))


def min_stay_spans(days: DataFrame) -> DataFrame:
    """:func:`run_spans` kept when long enough for the minimum stay of their last day.

    A run stays when it spans at least two days and ``end - start`` (nights, not
    days) is at least the last day's ``minimum_nights``; a null minimum drops it.
    """
    return (run_spans(days)
            .filter((F.col("end_date") > F.col("start_date"))
                    & (F.datediff("end_date", "start_date") >= F.col("last_minimum_nights"))))


def min_stay_runs(days: DataFrame) -> DataFrame:
    """Runs long enough for the minimum stay of their last day, with start month and quarter."""
    return (min_stay_spans(days)
            .select("listing_id", "city", "start_date", "end_date",
                    F.month("start_date").alias("start_month"),
                    F.quarter("start_date").alias("start_quarter")))


def _run_days(days: DataFrame) -> DataFrame:
    """Free days with their run's end (``run_end``) and start (``run_start``)."""
    run = Window.partitionBy(*LISTING, "run_key")
    return (free_days_with_run(days)
            .withColumn("run_start", F.min("date").over(run))
            .withColumn("run_end", F.max("date").over(run)))


def check_in_days(days: DataFrame) -> DataFrame:
    """Free days a guest can check in on: the rest of the run covers the day's minimum stay.

    ``room`` is the number of nights left in the run from that day, end included.
    A null ``minimum_nights`` is never a valid check-in.
    """
    return (_run_days(days)
            .withColumn("room", F.datediff("run_end", "date") + 1)
            .filter(F.col("minimum_nights").isNotNull()
                    & (F.col("room") >= F.col("minimum_nights"))))


def bookable_windows(days: DataFrame) -> DataFrame:
    """Each run cut to the part that can really be booked.

    The window starts at the run's first valid check-in and ends where the run
    ends; runs without a valid check-in are dropped.
    """
    return (check_in_days(days)
            .groupBy(*LISTING, "run_end")
            .agg(F.min("date").alias("start_date"))
            .withColumnRenamed("run_end", "end_date")
            .withColumn("months", months_touched("start_date", "end_date"))
            .select(*RUN_COLUMNS))


def next_bookable_window(days: DataFrame, from_date: str) -> DataFrame:
    """Per listing, the first valid check-in on or after ``from_date`` and the end of its run."""
    return (check_in_days(days)
            .filter(F.col("date") >= F.lit(from_date).cast("date"))
            .groupBy(*LISTING)
            .agg(F.min_by("run_end", "date").alias("end_date"), F.min("date").alias("start_date"))
            .select("listing_id", "city", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).alias("nights")))


def stay_options(days: DataFrame) -> DataFrame:
    """Per check-in day, the shortest and longest stay a guest can book.

    ``min_stay`` is the day's minimum; ``max_stay`` the nights left in the run,
    capped by the day's maximum when it has one.
    """
    return (check_in_days(days)
            .select("listing_id", "city", "date",
                    F.col("minimum_nights").alias("min_stay"),
                    F.when(F.col("maximum_nights").isNull(), F.col("room"))
                    .otherwise(F.least("room", "maximum_nights")).alias("max_stay")))


def free_days_expanded(runs: DataFrame) -> DataFrame:
    """One row per free day of every run, tagged with the run's start and end and its position.

    The days are generated from each run's bounds (``posexplode`` of a date
    sequence), a narrow step after the runs are found, so no second pass over the
    calendar is needed.
    """
    return (runs.select("listing_id", "city", F.col("start_date").alias("run_start"),
                        F.col("end_date").alias("run_end"),
                        F.posexplode(F.sequence("start_date", "end_date")).alias("pos", "date"))
            .select("listing_id", "city", "date", "run_start", "run_end",
                    (F.col("pos") + 1).cast("int").alias("day_in_run")))


def runs_by_month(runs: DataFrame) -> DataFrame:
    """Each run split at month ends; every piece labelled with its month and season.

    The run's months are generated as a sequence of month starts and exploded, and
    each piece is clipped to the run with ``greatest`` and ``least``.
    """
    months = F.sequence(month_start("start_date"), month_start("end_date"),
                        F.expr("INTERVAL 1 MONTH"))
    return (runs.select("listing_id", "city", "start_date", "end_date",
                        F.explode(months).alias("month_start"))
            .select("listing_id", "city", "month_start",
                    F.month("month_start").alias("month"),
                    season_of_month(F.month("month_start")).alias("season"),
                    F.greatest("start_date", "month_start").alias("start_date"),
                    F.least("end_date", F.last_day("month_start")).alias("end_date")))


def runs_by_month_merged(days: DataFrame) -> DataFrame:
    """First and last free day of each listing in every month it has free days.

    Booked days between them are ignored, so gaps between runs are hidden.
    """
    return (days.filter(F.col("free"))
            .groupBy(*LISTING, month_start("date").alias("month_start"))
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
            .select("listing_id", "city", "month_start",
                    F.month("month_start").alias("month"),
                    season_of_month(F.month("month_start")).alias("season"),
                    "start_date", "end_date"))


def longest_free_run(runs: DataFrame) -> DataFrame:
    """Per listing: number of runs, free days in them, and the longest run (earliest on ties)."""
    length = F.datediff("end_date", "start_date") + 1
    return (runs.withColumn("length", length)
            .groupBy(*LISTING)
            .agg(F.count(F.lit(1)).alias("run_count"),
                 F.sum("length").cast("bigint").alias("free_days"),
                 F.max("length").alias("longest_days"),
                 # Longest first, then earliest start: the max of (length, -start day number).
                 F.max(F.struct(F.col("length"), -F.unix_date("start_date")))
                 .alias("best"))
            .select("listing_id", "city", "run_count", "free_days", "longest_days",
                    F.date_from_unix_date(-F.col("best.col2")).alias("longest_start")))


def run_length_histogram(runs: DataFrame) -> DataFrame:
    """Per city and run length in days: how many runs, and how many listings have one."""
    return (runs.withColumn("length_days", F.datediff("end_date", "start_date") + 1)
            .groupBy("city", "length_days")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_distinct("listing_id").alias("listings")))


def seasonal_free_days(days: DataFrame) -> DataFrame:
    """Free days per listing, season and season year (December counts toward next winter)."""
    m = F.month("date")
    return (days.filter(F.col("free"))
            .groupBy(*LISTING,
                     (F.year("date") + F.when(m == 12, 1).otherwise(0)).alias("season_year"),
                     season_of_month(m).alias("season"))
            .agg(F.count(F.lit(1)).alias("free_days"))
            .select("listing_id", "city", "season_year", "season", "free_days"))
