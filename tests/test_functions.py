"""Column expressions on small made-up values, edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.functions.paths import city_of, kind_of, scrape_of
from staylens.functions.values import (local_date, months_touched, parse_iso_date, parse_money,
                                       season_of_month)
from staylens.operators import reports

D = dt.date.fromisoformat


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_months_touched_examples(spark):
    assert _one(spark, months_touched(F.lit(D("2023-10-15")), F.lit(D("2024-03-21")))) == \
        [10, 11, 12, 1, 2, 3]
    assert _one(spark, months_touched(F.lit(D("2024-01-31")), F.lit(D("2024-02-01")))) == [1, 2]
    thirteen = _one(spark, months_touched(F.lit(D("2023-03-23")), F.lit(D("2024-03-21"))))
    assert len(thirteen) == 13 and thirteen.count(3) == 2


def test_local_date_converts_before_adding_days(spark):
    assert _one(spark, local_date("2023-11-04 07:30:00", "America/Los_Angeles")) == D("2023-11-04")
    assert _one(spark, local_date("2023-03-11 07:30:00", "America/Los_Angeles")) == D("2023-03-10")
    assert _one(spark, local_date("2023-11-30 03:00:00", "America/Los_Angeles")) == D("2023-11-29")


def test_parse_money(spark):
    df = spark.createDataFrame([("$1,250.00",), ("ask",), (None,), ("$80.00",), ("",)], "p string")
    got = [r["v"] for r in df.select(parse_money("p").alias("v")).collect()]
    assert [None if v is None else float(v) for v in got] == [1250.0, None, None, 80.0, None]


def test_parse_iso_date_is_strict(spark):
    texts = ["2026-02-30", "2026-13-01", "03/15/2026", "", "2026-3-05", " 2026-03-05",
             "2026-03-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r["v"] for r in df.select(parse_iso_date("d").alias("v")).collect()]
    assert got == [None] * 6 + [D("2026-03-05"), None]


def test_path_facts(spark):
    df = spark.createDataFrame([("cedar_hollow/raw/2026-03-13/calendar.csv.gz",),
                                ("bellwick/2026-06-11/listings.csv.gz",)], "source_path string")
    got = df.select(city_of(), scrape_of(), kind_of()).collect()
    assert [tuple(r) for r in got] == [("cedar_hollow", D("2026-03-13"), "calendar"),
                                       ("bellwick", D("2026-06-11"), "listings")]


def test_seasons(spark):
    got = [_one(spark, season_of_month(F.lit(m))) for m in range(1, 13)]
    assert got == ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer",
                   "Fall", "Fall", "Fall", "Winter"]


def test_amenities_are_arrays_of_strings_only(spark):
    texts = {'["Wifi", "TV 40\\""]': ["Wifi", 'TV 40"'], "[]": [], '["a", 5]': None,
             "['a']": None, '["a"] junk': None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "amenities string").select(
        "amenities", reports.amenity_list().alias("names")).collect()
    assert {r["amenities"]: r["names"] for r in rows} == texts
