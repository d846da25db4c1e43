"""Every job against its independently written DuckDB SQL, on the smallest tables and on
the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from staylens.plans import jobs
from staylens.plans.reference_sql import all_sql

JOBS = {
    "clean_listings": jobs.listings,
    "clean_calendar": jobs.calendar,
    "clean_reviews": jobs.reviews,
    "clean_reviews_detailed": jobs.reviews_detailed,
}

SQL = all_sql()


def _job(name):
    return JOBS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = _job(name)(spark, data_dir).collect()
    want = duckdb_rows(data_dir, SQL[name])
    problem = diff(got, want)
    assert not problem, problem


@pytest.mark.parametrize("name", ["available_next_days", "export_runs_csv", "listing_versions"])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = _job(name)(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    problem = diff(got, duckdb_rows(data_dir, SQL[name]))
    assert not problem, problem
