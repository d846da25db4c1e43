"""A hand-built set of raw rows with known answers (two cities, one scrape each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.raw import CALENDAR_ROWS, LISTING_ROWS, REVIEW_ROWS

PORTLAND = "portland/2023-11-01"
SALEM = "salem/raw/2023-11-01"

# city folder, id, room type, rating
LISTINGS = [
    (PORTLAND, 1, "Entire home/apt", 4.9),
    (PORTLAND, 2, "Private room", 4.5),
    (PORTLAND, 3, "Entire home/apt", None),
    (PORTLAND, 4, "Entire home/apt", 4.0),
    (PORTLAND, 5, "Private room", 4.2),
    (SALEM, 10, "Entire home/apt", 4.95),
]

# city folder, listing, date, flag, price, minimum nights
CALENDAR = [
    (PORTLAND, 1, "2023-11-29", "t", "$100.00", 2),
    (PORTLAND, 1, "2023-11-30", "t", "$100.00", 2),
    (PORTLAND, 1, "2023-12-01", "t", "$130.00", 2),
    (PORTLAND, 1, "2023-12-02", "f", "$130.00", 2),
    (PORTLAND, 1, "2023-12-03", "t", "$100.00", 2),
    (PORTLAND, 2, "2023-12-04", "t", "$50.00", 2),
    (PORTLAND, 2, "2023-12-05", "t", "$50.00", 2),
    (PORTLAND, 3, "2023-11-30", "t", "$80.00", 1),
    (PORTLAND, 3, "2023-12-01", "t", "$80.00", 1),
    (PORTLAND, 4, "2023-11-30", "f", "$60.00", 3),
    (PORTLAND, 4, "2023-12-01", "t", "$60.00", 3),
    (PORTLAND, 4, "2024-05-31", "t", "$60.00", 3),
    (PORTLAND, 4, "2024-06-01", "t", "$60.00", 3),
    (PORTLAND, 5, "2024-01-30", "t", "$70.00", 7),
    (PORTLAND, 5, "2024-01-31", "t", "$70.00", 2),
    (PORTLAND, 5, "2024-02-01", "t", "$70.00", 2),
    (SALEM, 10, "2023-11-30", "t", "$1,200.00", 1),
    (SALEM, 10, "2023-12-01", "t", "$1,200.00", 5),
]

# city folder, listing, date
REVIEWS = [
    (PORTLAND, 1, "2021-12-05"),
    (PORTLAND, 1, "2021-12-05"),
    (PORTLAND, 1, "2022-11-30"),
    (PORTLAND, 1, None),
    (PORTLAND, 3, "2022-12-31"),
    (SALEM, 10, "2022-12-01"),
]


def raw_listings(spark: SparkSession) -> DataFrame:
    rows = [(f"{c}/listings.csv.gz", i, f"https://example.test/rooms/{i}", f"Home {i}",
             "made-up description", 100 + i, "Central", 45.5, -122.6, "Entire rental unit",
             room, 2, "$100.00", '["Wifi"]', rating)
            for c, i, room, rating in LISTINGS]
    return spark.createDataFrame(rows, LISTING_ROWS)


def raw_calendar(spark: SparkSession) -> DataFrame:
    rows = [(f"{c}/calendar.csv.gz", i, d, a, p, p, m, 1125) for c, i, d, a, p, m in CALENDAR]
    return spark.createDataFrame(rows, CALENDAR_ROWS)


def raw_reviews(spark: SparkSession) -> DataFrame:
    rows = [(f"{c}/reviews.csv.gz", i, n, d, 7, "Ann", "Nice stay")
            for n, (c, i, d) in enumerate(REVIEWS)]
    return spark.createDataFrame(rows, REVIEW_ROWS)
