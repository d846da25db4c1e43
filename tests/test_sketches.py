"""The approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from staylens.plans import jobs


def _rank_ok(values: list, chosen, target: int, slack: float) -> bool:
    """True when some rank of ``chosen`` among sorted ``values`` (1-based) is within ``slack`` of ``target``."""
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == chosen]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_reviewers_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r["city"], r["year"]): (r["reviews"], r["reviewers"])
           for r in jobs.approx_distinct_reviewers(spark, data_dir).collect()}
    exact = (jobs.reviews_detailed(spark, data_dir)
             .groupBy("city", F.year("date").alias("year"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("reviewer_id").alias("d")))
    for r in exact.collect():
        reviews, reviewers = got[(r["city"], r["year"])]
        assert reviews == r["n"]
        assert abs(reviewers - r["d"]) <= 0.05 * r["d"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    prices = {}
    for r in jobs.listings(spark, data_dir).select("city", "nightly_price").collect():
        prices.setdefault(r["city"], []).append(r["nightly_price"])
    for r in jobs.approx_price_quantiles(spark, data_dir).collect():
        values = prices[r["city"]]
        n = len(values)
        assert r["listings"] == n
        assert r["p25"] <= r["p50"] <= r["p75"] <= r["p90"]
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            assert _rank_ok(values, r[col], math.ceil(q * n), 0.01 * n + 1e-9), (r["city"], col)


def test_monthly_median_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    prices = {}
    for r in (jobs.calendar(spark, data_dir)
              .select("city", F.trunc("date", "MM").alias("m"), "price").collect()):
        prices.setdefault((r["city"], r["m"]), []).append(r["price"])
    for r in jobs.approx_monthly_price_median(spark, data_dir).collect():
        values = prices[(r["city"], r["month_start"])]
        n = len(values)
        assert r["days"] == n
        assert _rank_ok(values, r["median_price"], math.ceil(n / 2), 0.01 * n + 1e-9)
