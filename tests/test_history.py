"""The listing history kept by merging scrape after scrape equals the history computed at once."""

from __future__ import annotations

import tempfile

from compare import diff
from staylens.operators import history
from staylens.plans import jobs
from staylens.sources.raw import read_raw


def test_merged_history_equals_window_history(spark, data_root):
    data_dir = f"{data_root}/odd"
    store = tempfile.mkdtemp(prefix="staylens-history-", dir="/tmp")
    merged = jobs.listing_versions(spark, data_dir, store=store).collect()
    at_once = history.listing_history(read_raw(spark, data_dir, "listings")).collect()
    problem = diff(merged, at_once)
    assert not problem, problem


def test_history_has_one_current_version_per_listing(spark, data_root):
    rows = history.listing_history(read_raw(spark, f"{data_root}/odd", "listings")).collect()
    current = {}
    for r in rows:
        if r["is_current"]:
            key = (r["city"], r["listing_id"])
            assert key not in current
            current[key] = r
            assert r["valid_to"] is None
        else:
            assert r["valid_to"] > r["valid_from"]
