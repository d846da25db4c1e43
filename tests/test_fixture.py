"""Known answers on the hand-built rows, including row order where a job defines it."""

from __future__ import annotations

import datetime as dt

import pytest

import fixture
from staylens.operators import cleaning, pricing, reports, runs

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def days(spark):
    return runs.calendar_days(fixture.raw_calendar(spark))


@pytest.fixture(scope="module")
def calendar(spark):
    return cleaning.clean_calendar(fixture.raw_calendar(spark))


@pytest.fixture(scope="module")
def listings(spark):
    return cleaning.clean_listings(fixture.raw_listings(spark))


def _set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_availability_runs(days):
    got = _set(runs.availability_runs(days), "listing_id", "start_date", "end_date")
    assert got == sorted([
        ("1", D("2023-11-29"), D("2023-12-01")), ("1", D("2023-12-03"), D("2023-12-03")),
        ("2", D("2023-12-04"), D("2023-12-05")), ("3", D("2023-11-30"), D("2023-12-01")),
        ("4", D("2023-12-01"), D("2023-12-01")), ("4", D("2024-05-31"), D("2024-06-01")),
        ("5", D("2024-01-30"), D("2024-02-01")), ("10", D("2023-11-30"), D("2023-12-01"))])


def test_run_months_cross_month_end(days):
    months = {r["listing_id"] + r["start_date"].isoformat(): r["months"]
              for r in runs.availability_runs(days).collect()}
    assert months["12023-11-29"] == [11, 12]
    assert months["42024-05-31"] == [5, 6]


def test_min_stay_runs(days):
    got = _set(runs.min_stay_runs(days), "listing_id", "start_date", "end_date", "start_month",
               "start_quarter")
    assert got == sorted([("1", D("2023-11-29"), D("2023-12-01"), 11, 4),
                          ("3", D("2023-11-30"), D("2023-12-01"), 11, 4),
                          ("5", D("2024-01-30"), D("2024-02-01"), 1, 1)])


def test_run_market_price(days):
    got = {r["listing_id"]: round(r["average_price"], 4)
           for r in pricing.run_market_price(days).collect()}
    assert got == {"1": 87.1429, "3": 85.0, "5": 70.0}


def test_available_next_days_order(calendar, listings):
    rows = reports.available_next_days(calendar, listings, "2023-11-30 03:00:00").collect()
    assert [(r["listing_id"], r["listing_details"]["rating"]) for r in rows] == [
        ("10", 4.95), ("1", 4.9)]
    assert all(r["is_available"] is True for r in rows)


def test_seasonal_availability(days, listings):
    rows = reports.seasonal_availability(runs.availability_runs(days), listings).collect()
    flat = [(r["listing_id"], e["month"], e["start_date"], e["end_date"])
            for r in rows for e in r["availability"]]
    assert flat == [
        ("1", 12, D("2023-11-29"), D("2023-12-01")), ("1", 12, D("2023-12-03"), D("2023-12-03")),
        ("10", 12, D("2023-11-30"), D("2023-12-01")), ("4", 12, D("2023-12-01"), D("2023-12-01")),
        ("4", 5, D("2024-05-31"), D("2024-06-01"))]


def test_monthly_review_counts_order(spark):
    rows = reports.monthly_review_counts(cleaning.clean_reviews(fixture.raw_reviews(spark)))
    assert [tuple(r) for r in rows.collect()] == [
        ("portland", 2021, 12, 2), ("portland", 2022, 12, 1), ("salem", 2022, 12, 1)]


def test_bookable_windows(days):
    got = _set(runs.bookable_windows(days), "listing_id", "start_date", "end_date")
    assert got == sorted([("1", D("2023-11-29"), D("2023-12-01")),
                          ("2", D("2023-12-04"), D("2023-12-05")),
                          ("3", D("2023-11-30"), D("2023-12-01")),
                          ("5", D("2024-01-31"), D("2024-02-01")),
                          ("10", D("2023-11-30"), D("2023-12-01"))])


def test_runs_by_month_listing_four(days):
    pieces = runs.runs_by_month(runs.availability_runs(days)).filter("listing_id = '4'")
    assert _set(pieces, "start_date", "end_date", "season") == [
        (D("2023-12-01"), D("2023-12-01"), "Winter"), (D("2024-05-31"), D("2024-05-31"), "Spring"),
        (D("2024-06-01"), D("2024-06-01"), "Summer")]


def test_lookahead_flags(calendar):
    flagged = reports.lookahead_flags(calendar).filter("available_next_days")
    assert _set(flagged, "listing_id", "date") == [("1", D("2023-11-29")), ("5", D("2024-01-30"))]


def test_unrated_listing_is_dropped(listings):
    assert "3" not in {r["listing_id"] for r in listings.collect()}


def test_thousands_separator_parsed(listings, calendar):
    salem = calendar.filter("city = 'salem'").collect()
    assert {float(r["price"]) for r in salem} == {1200.0}
