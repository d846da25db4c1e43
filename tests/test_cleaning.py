"""Cleaner rules on small rows built here (made-up listings and days)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.operators import cleaning
from staylens.sources.raw import CALENDAR_ROWS

D = dt.date.fromisoformat
OLD, NEW = "rome/2026-03-01/calendar.csv.gz", "rome/raw/2026-06-01/calendar.csv.gz"


def _calendar(spark, rows):
    return spark.createDataFrame(
        [(p, i, d, a, pr, pr, 2, 30) for p, i, d, a, pr in rows], CALENDAR_ROWS)


def test_latest_scrape_wins_and_conflicts_leave_the_day_out(spark):
    raw = _calendar(spark, [
        (OLD, 1, "2026-07-01", "t", "$10.00"),
        (NEW, 1, "2026-07-01", "f", "$12.00"),   # newer scrape replaces the old day
        (OLD, 1, "2026-07-02", "t", "$10.00"),   # only in the old scrape: kept
        (NEW, 2, "2026-07-01", "t", "$10.00"),
        (NEW, 2, "2026-07-01", "t", "$10.00"),   # exact repeat counts once
        (NEW, 3, "2026-07-01", "t", "$10.00"),
        (NEW, 3, "2026-07-01", "f", "$10.00"),   # differing rows in the latest scrape
        (NEW, 4, "2026-07-01", "x", "$10.00"),   # unknown flag: kept, available null
        (NEW, 5, "2026-07-01", "t", "ask"),      # bad price: rejected
    ])
    got = sorted((r["listing_id"], r["date"], r["available"], float(r["price"]))
                 for r in cleaning.clean_calendar(raw).collect())
    assert got == [("1", D("2026-07-01"), 0, 12.0), ("1", D("2026-07-02"), 1, 10.0),
                   ("2", D("2026-07-01"), 1, 10.0), ("4", D("2026-07-01"), None, 10.0)]
    conflicts = [(r["listing_id"], r["date"]) for r in cleaning.calendar_conflicts(raw).collect()]
    assert conflicts == [("3", D("2026-07-01"))]
    versions = cleaning.calendar_versions(raw).collect()
    assert sorted((r["listing_id"], r["single"]) for r in versions) == [
        ("1", True), ("1", True), ("2", True), ("3", False), ("4", True)]


def test_calendar_rows_that_compress_well_stay_in_many_partitions(spark):
    raw = _calendar(spark, [(NEW, i, "2026-07-01", "t", "$10.00") for i in range(200)])
    parts = cleaning.clean_calendar(raw).select(F.spark_partition_id()).distinct().count()
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_key_check_counts_rows_scrapes_and_versions(spark):
    raw = _calendar(spark, [
        (OLD, 1, "2026-07-01", "t", "$10.00"),
        (NEW, 1, "2026-07-01", "f", "$12.00"),
        (NEW, 2, "2026-07-01", "t", "$10.00"),
        (NEW, 2, "2026-07-01", "t", "$10.00"),
        (OLD, 3, "2026-07-01", "t", "$10.00"),
    ])
    got = sorted(tuple(r) for r in cleaning.calendar_key_check(raw).collect())
    assert got == [("rome", "1", D("2026-07-01"), 2, 2, 2), ("rome", "2", D("2026-07-01"), 2, 1, 1)]


def test_reject_reasons_in_order(spark):
    raw = _calendar(spark, [
        (OLD, None, "2026-07-01", "t", "$10.00"),
        (OLD, 1, "2026-02-30", "t", "ask"),
        (OLD, 1, "2026-07-01", "t", "ask"),
        (OLD, 1, "", "t", "$10.00"),
    ])
    got = [r["reason"] for r in cleaning.rejected(raw, "calendar").collect()]
    assert got == ["missing_value", "bad_date", "bad_price", "bad_date"]


def test_generic_cleaner(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("c", None)], "k string, v int")
    out = cleaning.clean_rows(df, ["k"], {"key": F.upper("k"), "value": F.col("v")})
    assert sorted(tuple(r) for r in out.collect()) == [("A", 1), ("C", None)]


def test_preview_is_a_top_n(spark):
    from staylens.operators.reports import preview
    df = spark.range(1000).withColumnRenamed("id", "v")
    got = preview(df, 3, order=["v"])
    assert [r["v"] for r in got.collect()] == [0, 1, 2]
    assert "TakeOrderedAndProject" in got._jdf.queryExecution().executedPlan().toString()
