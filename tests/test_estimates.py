"""Forecasts, suggested prices and clusters: held-out accuracy, and small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import estimates, forecasts
from staylens.plans import jobs

HOMES = ("city string, listing_id string, room_type string, accommodates int, "
         "neighbourhood_cleansed string, nightly_price double")
NIGHTS = "city string, listing_id string, date date, price double"


def test_forecast_beats_the_seasonal_average_on_the_last_year(spark, data_root):
    rows = jobs.review_volume_forecast(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 12 * len({r["city"] for r in rows}) > 0
    assert all(r["expected_reviews"] >= 0 for r in rows)
    judged = {r["city"]: (r["model_error"], r["seasonal_error"]) for r in rows
              if r["model_error"] is not None}
    assert sum(m for m, _ in judged.values()) < 0.8 * sum(s for _, s in judged.values())


def test_forecast_follows_growth_and_season():
    months = np.arange(96)
    counts = 50 * 1.01 ** months * (1 + 0.5 * np.sin(months * math.pi / 6))
    guess = forecasts.smoothed_forecast(counts[:84], 0, 12)
    assert np.abs(guess / counts[84:] - 1).mean() < 0.1


def test_forecast_of_short_and_broken_histories(spark):
    # Made-up cities: one with a gap, one with a single month.
    dates = [("gap", dt.date(2025, 1, 5)), ("gap", dt.date(2025, 11, 5)), ("gap", dt.date(2025, 12, 1)),
             ("new", dt.date(2025, 12, 1))]
    reviews = spark.createDataFrame(dates, "city string, date date")
    rows = forecasts.review_volume_forecast(reviews, 2).orderBy("month").collect()
    assert [(r["city"], r["month"]) for r in rows] == [("gap", dt.date(2025, 12, 1)),
                                                       ("gap", dt.date(2026, 1, 1))]
    assert rows[0]["model_error"] is None and 0 < rows[0]["expected_reviews"] < 1
    assert forecasts.review_volume_forecast(reviews.limit(0)).count() == 0


def test_suggestions_beat_the_neighbourhood_mean_on_held_out_listings(spark, data_root):
    homes = jobs.listings(spark, f"{data_root}/sf0.1").cache()
    held = F.crc32(F.col("listing_id").cast("binary")) % 5 == 0
    known = homes.withColumn("nightly_price", F.when(~held, F.col("nightly_price")))
    no_nights = spark.createDataFrame([], NIGHTS)
    price = F.log(F.col("nightly_price").cast("double"))
    area = (homes.filter(~held & (F.col("nightly_price") > 0))
            .groupBy("city", "neighbourhood_cleansed").agg(F.avg(price).alias("area_mean")))
    suggested = estimates.price_suggestion(known, no_nights).filter("month = 1").drop("nightly_price")
    error, area_error = (homes.filter(held & (F.col("nightly_price") > 0))
                         .join(area, ["city", "neighbourhood_cleansed"])
                         .join(suggested, ["city", "listing_id"])
                         .select(F.avg(F.abs(price - F.log("suggested_price"))),
                                 F.avg(F.abs(price - F.col("area_mean")))).first())
    homes.unpersist()
    assert error < 0.95 * area_error


def test_own_price_is_not_its_own_suggestion(spark):
    homes = spark.createDataFrame([("c", "a", "Home", 2, None, 100.0), ("c", "b", "Home", 2, None, 100.0),
                                   ("c", "dear", "Home", 2, None, 900.0), ("c", "free", "Home", 2, "n", 0.0),
                                   ("d", "only", "Home", 2, "n", 50.0)], HOMES)
    nights = [("c", "a", dt.date(2026, month, 1), 200.0 if month == 7 else 100.0) for month in (6, 7, 8)]
    rows = estimates.price_suggestion(homes, spark.createDataFrame(nights, NIGHTS)).collect()
    found = {(r["listing_id"], r["month"]): r["suggested_price"] for r in rows}
    assert len(rows) == len(found) == 4 * 12
    assert found["dear", 1] == 100
    assert found["free", 7] > found["free", 1] > found["free", 6] > 0


def test_suggestions_equal_sums_over_all_other_listings(spark):
    rng = random.Random(4)  # made-up homes in two neighbourhoods, some without a price
    rows = [("c", str(i), rng.choice(["Home", "Room"]), rng.choice([1, 2]), rng.choice(["n", None]),
             rng.choice([None, 50.0, 80.0, 300.0])) for i in range(25)]
    found = {r["listing_id"]: r["suggested_price"] for r in estimates.price_suggestion(
        spark.createDataFrame(rows, HOMES), spark.createDataFrame([], NIGHTS)).collect()}
    for row in rows:
        others = [(r[2:4], r[4], math.log(r[5])) for r in rows if r is not row and r[5]]
        mean = sum(p for *_, p in others) / len(others)

        def beyond_city(kind):
            same = [p - mean for k, _, p in others if k == kind]
            return sum(same) / (len(same) + 4)

        near = [p - mean - beyond_city(k) for k, area, p in others if area == row[4]]
        want = math.exp(mean + beyond_city(row[2:4]) + sum(near) / (len(near) + 4))
        assert found[row[1]] == pytest.approx(want, abs=0.01)


def _cost(points, centres):
    refined = estimates.refined_centres(points, centres)
    return refined.select("city", "centres"), {r["city"]: r["cost"] for r in refined.collect()}


def test_clusters_settle_at_ever_lower_cost(spark):
    rng = random.Random(3)  # made-up prices of three kinds of homes, and a city with two homes
    rows = [("c", f"{kind}{i}", "Home", size, None, round(price * rng.uniform(0.9, 1.1), 2))
            for kind, size, price in (("s", 1, 30), ("m", 4, 120), ("l", 10, 600)) for i in range(30)]
    rows += [("two", "x", "Home", 2, None, 10.0), ("two", "y", "Home", 2, None, 10.0),
             ("c", "unknown", "Home", 2, None, None)]
    homes = spark.createDataFrame(rows, HOMES)
    points = estimates.cluster_points(homes).cache()
    centres, costs = estimates.first_centres(points, 3), []
    for _ in range(5):
        centres, cost = _cost(points, centres)
        costs.append(cost["c"])
    assert costs == sorted(costs, reverse=True) and costs[0] > costs[-1]
    found = estimates.price_band_clusters(homes, points, 3).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, estimates.price_band_clusters(
        homes.repartition(7), points.repartition(5), 3).collect()))
    clusters = {r["listing_id"]: r["cluster"] for r in found}
    assert len(found) == len(rows) - 1
    assert all(clusters[i] == "sml".index(i[0]) + 1 for i in clusters if i[0] in "sml")
    assert clusters["x"] == clusters["y"] == 1
    points.unpersist()


def test_every_listing_lies_in_its_nearest_cluster(spark, data_root):
    rows = jobs.price_band_clusters(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == jobs.listings(spark, f"{data_root}/sf0.01").count()
    centres = {}
    for r in rows:
        centres.setdefault(r["city"], {})[r["cluster"]] = (r["typical_price"], r["typical_guests"])

    def distance(row, centre):
        return math.hypot(*(math.log1p(float(a)) - math.log1p(b) for a, b in
                            zip((row["nightly_price"], row["accommodates"]), centre)))

    for r in rows:
        own = centres[r["city"]]
        assert distance(r, own[r["cluster"]]) <= min(distance(r, c) for c in own.values()) + 0.01


@pytest.mark.parametrize("name", ["price_suggestion", "price_band_clusters", "review_volume_forecast"])
def test_odd_tables(spark, data_root, name):
    getattr(jobs, name)(spark, f"{data_root}/odd").collect()
