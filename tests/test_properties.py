"""Laws of the run operators on seeded random calendars (made-up listings)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from staylens.operators import runs
from staylens.sources.raw import CALENDAR_ROWS


def _random_calendar(spark, seed: int):
    rnd = random.Random(seed)
    rows = []
    for listing in range(1, 9):
        city = rnd.choice(["alpha", "beta"])
        day = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        for _ in range(rnd.randint(5, 120)):
            day += dt.timedelta(days=rnd.choice([1, 1, 1, 1, 2, 3]))
            flag = rnd.choice(["t", "t", "f", "x", None])
            rows.append((f"{city}/2026-01-01/calendar.csv.gz", listing, day.isoformat(), flag,
                         "$50.00", "$50.00", rnd.choice([1, 2, 3, None]), 1125))
            if rnd.random() < 0.05:
                rows.append(rows[-1])
    return spark.createDataFrame(rows, CALENDAR_ROWS)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_partition_the_free_days(spark, seed):
    days = runs.calendar_days(_random_calendar(spark, seed))
    free = {(r["city"], r["listing_id"], r["date"]) for r in days.filter("free").collect()}
    found = runs.availability_runs(days).collect()
    covered = []
    by_listing = {}
    for r in found:
        n = (r["end_date"] - r["start_date"]).days + 1
        covered += [(r["city"], r["listing_id"], r["start_date"] + dt.timedelta(days=i))
                    for i in range(n)]
        by_listing.setdefault((r["city"], r["listing_id"]), []).append(
            (r["start_date"], r["end_date"]))
    assert sorted(covered) == sorted(free)
    for spans in by_listing.values():
        spans.sort()
        for (_, end), (start, _) in zip(spans, spans[1:]):
            assert (start - end).days >= 2, "runs must not touch or overlap"


@pytest.mark.parametrize("seed", [4, 5])
def test_min_stay_runs_are_runs(spark, seed):
    days = runs.calendar_days(_random_calendar(spark, seed))
    all_runs = {(r["city"], r["listing_id"], r["start_date"], r["end_date"])
                for r in runs.availability_runs(days).collect()}
    kept = {(r["city"], r["listing_id"], r["start_date"], r["end_date"])
            for r in runs.min_stay_runs(days).collect()}
    assert kept <= all_runs


@pytest.mark.parametrize("seed", [6, 7])
def test_month_pieces_cover_their_run(spark, seed):
    found = runs.availability_runs(runs.calendar_days(_random_calendar(spark, seed)))
    pieces = runs.runs_by_month(found).collect()
    total = sum((p["end_date"] - p["start_date"]).days + 1 for p in pieces)
    expected = sum((r["end_date"] - r["start_date"]).days + 1 for r in found.collect())
    assert total == expected


def test_repartitioning_changes_nothing(spark):
    raw = _random_calendar(spark, 8)
    a = sorted(map(tuple, runs.availability_runs(runs.calendar_days(raw)).collect()))
    b = sorted(map(tuple, runs.availability_runs(
        runs.calendar_days(raw.repartition(7))).collect()))
    assert a == b
