"""Advice for guests and hosts on small made-up tables, beside the comparison with reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from staylens.operators import guests, neighbours, stays


def _km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    half = (math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_nearest_listings_in_crowded_and_empty_places(spark):
    # Made-up places: a crowd at one spot, a crowd within metres, lonely ones and the date line.
    rng = random.Random(1)
    spots = [(10.0, 20.0)] * 60 + [(10 + rng.random() / 1e4, 20.001) for _ in range(60)]
    spots += [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(20)]
    spots += [(0.0, 179.999), (0.0, -179.999), (90.0, 0.0), (-90.0, 5.0)]
    rows = [("c", "Home", 2, str(i), float(i), *spot) for i, spot in enumerate(spots)]
    rows += [("c", "Home", 3, "alone", 5.0, 10.0, 20.0), ("c", "Home", 2, "lost", 5.0, None, 20.0)]
    places = spark.createDataFrame(rows, "city string, room_type string, accommodates int, "
                                         "listing_id string, nightly_price double, latitude double, "
                                         "longitude double")
    found = {r["listing_id"]: r for r in neighbours.nearby_price_comparison(places).collect()}
    assert len(found) == len(spots)
    for i, spot in enumerate(spots):
        nearest = sorted((round(_km(spot, other), 9), str(j)) for j, other in enumerate(spots)
                         if j != i)[:10]
        row = found[str(i)]
        assert row["neighbours"] == 10
        assert row["reach_km"] == pytest.approx(nearest[-1][0], abs=1e-6)
        assert row["neighbour_price"] == pytest.approx(sum(int(j) for _, j in nearest) / 10)


def test_few_pairs_are_ranked_in_a_crowded_city(spark):
    rng = random.Random(2)
    rows = [("c", "Home", 2, str(i), 1.0, 10 + rng.random() / 10, 20 + rng.random() / 10)
            for i in range(3000)]
    places = spark.createDataFrame(rows, "city string, room_type string, accommodates int, "
                                         "listing_id string, nightly_price double, latitude double, "
                                         "longitude double")
    assert 10 * len(rows) <= neighbours.pairs_within_reach(places, 10).count() < 100 * len(rows)


def _calendar(spark, rows):
    """``rows``: listing, day of March, price, minimum stay; all free."""
    return spark.createDataFrame(
        [("c", i, dt.date(2026, 3, day), 1, price, least, 30) for i, day, price, least in rows],
        "city string, listing_id string, date date, available int, price int, minimum_nights int, "
        "maximum_nights int").withColumn("price", _money("price"))


def _money(name):
    from pyspark.sql import functions as F
    return F.col(name).cast("decimal(12,2)")


def test_a_gap_in_the_calendar_ends_a_stay(spark):
    listings = spark.createDataFrame([("c", "a", 2), ("c", "small", 1)],
                                     "city string, listing_id string, accommodates int")
    days = [("a", d, 10 - d, 1) for d in (1, 2, 3, 5, 6)] + [("small", d, 1, 1) for d in range(1, 9)]
    stay, = stays.cheapest_stays(_calendar(spark, days), listings, nights=2).collect()
    assert (stay["check_in"].day, stay["check_out"].day, stay["total_price"]) == (5, 7, 9)


def test_two_halves_of_a_plan_are_different_homes(spark):
    # The same home is cheapest for both halves, but takes no stay of four nights.
    listings = spark.createDataFrame([("c", i, 2) for i in "ab"],
                                     "city string, listing_id string, accommodates int")
    calendar = _calendar(spark, [("a", d, 10, 1) for d in range(1, 5)]
                         + [("b", d, 12, 1) for d in range(1, 5)]).selectExpr(
                             "* except (maximum_nights)", "2 as maximum_nights")
    plan, = stays.split_stays(calendar, listings, nights=4).collect()
    assert (plan["homes"], plan["first_listing"], plan["second_listing"]) == (2, "a", "b")
    assert (plan["move_date"].day, plan["total_price"]) == (3, 44)


def test_stays_are_found_once_for_both_halves_of_a_plan(spark):
    listings = spark.createDataFrame([("c", "a", 2)], "city string, listing_id string, accommodates int")
    found = stays.split_stays(_calendar(spark, [("a", 1, 10, 1)]), listings)
    assert found._jdf.queryExecution().executedPlan().toString().count("LeftSemi") == 1


def test_words_count_once_per_review_whatever_their_case_and_markup(spark):
    reviews = spark.createDataFrame(
        [("x", "Lovely<br/>LOVELY garden"), ("x", "garden2garden"), ("y", "Café, lovely"), ("y", "")],
        "city string, comments string")
    found = {(r["city"], r["word"]): tuple(r)[1:] for r in
             guests.distinctive_review_words(reviews).collect()}
    assert found == {("x", "garden"): (1, "garden", 2, 1.0, 0.0),
                     ("x", "lovely"): (2, "lovely", 1, 0.5, 0.5),
                     ("y", "café"): (1, "café", 1, 0.5, 0.0),
                     ("y", "lovely"): (2, "lovely", 1, 0.5, 0.5)}


@pytest.mark.parametrize("busy_stays", [1, 6, 1000])
def test_busy_guests_count_like_all_others(spark, busy_stays):
    # Made-up stays: one guest was nearly everywhere, some were in many places, most in a few.
    rng = random.Random(3)
    homes = [(rng.choice("xy"), str(i)) for i in range(60)]
    stays = {("everywhere", home) for home in homes[5:]}
    for guest in range(40):
        stays |= {(str(guest), home) for home in rng.sample(homes, 12 if guest < 4 else rng.randint(1, 4))}
    rows = [(guest, *home, "Nice") for guest, home in sorted(stays)] * 2
    found = guests.guests_also_stayed(spark.createDataFrame(
        rows, "reviewer_id string, city string, listing_id string, comments string"), 3, busy_stays)
    seen = defaultdict(set)
    for guest, home in stays:
        seen[home].add(guest)
    expected = []
    for home, own in seen.items():
        ranked = sorted((-len(own & other), -len(own & other) / len(own | other), *name)
                        for name, other in seen.items() if name != home and own & other)
        expected += [(*home, i, *row[2:], -row[0], -row[1]) for i, row in enumerate(ranked[:3], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
