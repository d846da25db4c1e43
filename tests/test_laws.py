"""Relations that must hold between the jobs' answers, on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.plans import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def _keys(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_next_week_is_within_next_days(spark, data_dir):
    week = _keys(jobs.available_next_week(spark, data_dir), "city", "listing_id")
    days = _keys(jobs.available_next_days(spark, data_dir), "city", "listing_id")
    assert week <= days


def test_horizon_counts_grow(spark, data_dir):
    for r in jobs.availability_horizon_counts(spark, data_dir).collect():
        assert r["free_30"] <= r["free_60"] <= r["free_90"] <= r["free_365"]


def test_histogram_adds_up_to_the_runs(spark, data_dir):
    runs = (jobs.availability_runs(spark, data_dir).groupBy("city").count()
            .collect())
    hist = (jobs.run_length_histogram(spark, data_dir).groupBy("city")
            .agg(F.sum("runs").alias("n")).collect())
    assert {r["city"]: r["count"] for r in runs} == {r["city"]: r["n"] for r in hist}


def test_december_counts_agree(spark, data_dir):
    by_month = jobs.review_counts_by_month(spark, data_dir).filter("month = 12")
    assert _keys(by_month, "city", "year", "review_count") == \
        _keys(jobs.monthly_review_counts(spark, data_dir), "city", "year", "review_count")


def test_min_stay_runs_and_windows_lie_inside_runs(spark, data_dir):
    runs = {(r["city"], r["listing_id"], r["end_date"]): r["start_date"]
            for r in jobs.availability_runs(spark, data_dir).collect()}
    for r in jobs.min_stay_runs(spark, data_dir).collect():
        assert runs[(r["city"], r["listing_id"], r["end_date"])] == r["start_date"]
    for r in jobs.bookable_windows(spark, data_dir).collect():
        assert runs[(r["city"], r["listing_id"], r["end_date"])] <= r["start_date"]


def test_room_type_shares_sum_to_one(spark, data_dir):
    sums = (jobs.room_type_mix(spark, data_dir).groupBy("city")
            .agg(F.sum("share").alias("s")).collect())
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_expanded_days_are_the_free_days(spark, data_dir):
    expanded = jobs.free_days_expanded(spark, data_dir)
    free = jobs.days(spark, data_dir).filter("free")
    assert _keys(expanded, "city", "listing_id", "date") == _keys(free, "city", "listing_id", "date")
    assert expanded.count() == free.count()
