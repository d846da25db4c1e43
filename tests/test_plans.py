"""Physical-plan checks: shuffles, join strategies and no Python evaluation."""

from __future__ import annotations

import pytest

from staylens.operators.cleaning import reject_rows
from staylens.plans import jobs
from staylens.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plain(spark):
    """The same session with adaptive execution off, so the plan shown is the plan run."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_runs_take_two_shuffles_after_map_side_collapse(plain, data_root):
    plan = _plan(jobs.free_runs(plain, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "partial_" in plan.split("Exchange hashpartitioning")[0], plan


def test_clean_calendar_takes_two_shuffles(plain, data_root):
    plan = _plan(jobs.calendar(plain, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_lookahead_reuses_listing_partitioning(plain, data_root):
    plan = _plan(jobs.lookahead_flags(plain, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_bookings_reduce_sorted_rows_after_one_shuffle(plain, data_root):
    plan = _plan(jobs.bookings_between_scrapes(plain, f"{data_root}/sf0.001"))
    reduced = plan.split("Window [lag(")[1].split("Exchange hashpartitioning(city")[0]
    assert "SortAggregate" in reduced and "HashAggregate" not in reduced, plan


def test_market_price_has_no_nested_loop(plain, data_root):
    plan = _plan(jobs.run_market_price(plain, f"{data_root}/sf0.001"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan


@pytest.mark.parametrize("name", ["free_runs", "run_market_price", "seasonal_availability",
                                  "available_next_days", "amenity_counts", "city_summary",
                                  "listing_price_changes"])
def test_no_python_evaluation(plain, data_root, name):
    plan = _plan(getattr(jobs, name)(plain, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan, plan


def test_rejects_need_no_shuffle_and_no_python(plain, data_root):
    raw = [read_raw(plain, f"{data_root}/sf0.001", kind) for kind in ("listings", "calendar", "reviews")]
    plan = _plan(reject_rows(*raw))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "Exchange" not in plan, plan


def test_scan_reads_only_needed_columns(plain, data_root):
    plan = _plan(jobs.monthly_review_counts(plain, f"{data_root}/sf0.001"))
    assert "comments" not in plan and "reviewer_name" not in plan, plan


def test_comments_are_not_shuffled_where_unused(plain, data_root):
    plan = _plan(jobs.repeat_guests(plain, f"{data_root}/sf0.001"))
    assert "any_value(comments" not in plan and "max(comments" not in plan
