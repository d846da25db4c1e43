"""Stored tables, loads, merges, exports and CSV reading, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from staylens.operators import cleaning
from staylens.sources import export, store
from staylens.sources.raw import read_city_files


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="staylens-test-", dir="/tmp")


def _listings(spark, rows):
    return spark.createDataFrame(rows, "listing_id string, price int, city string")


def _rows(spark, path):
    return sorted(tuple(r) for r in store.read_table(spark, path)
                  .select("city", "listing_id", "price").collect())


def test_replace_city_leaves_other_cities(spark, folder):
    path = f"{folder}/t"
    store.load_table(_listings(spark, [("1", 10, "a"), ("2", 20, "b")]), path, ["city", "listing_id"])
    empty = store.load_table(_listings(spark, [("3", 30, "a")]), path, ["city", "listing_id"],
                             cities=["a", "c"])
    assert empty == ["c"]
    assert _rows(spark, path) == [("a", "3", 30), ("b", "2", 20)]
    store.load_table(_listings(spark, [("3", 30, "a")]), path, ["city", "listing_id"])
    assert _rows(spark, path) == [("a", "3", 30), ("b", "2", 20)]


def test_duplicate_keys_stop_the_load(spark, folder):
    path = f"{folder}/t"
    with pytest.raises(store.DuplicateKeyError):
        store.load_table(_listings(spark, [("1", 10, "a"), ("1", 11, "a")]), path,
                         ["city", "listing_id"])
    assert not os.path.exists(path)


def test_append_keeps_stored_rows(spark, folder):
    path = f"{folder}/t"
    store.load_table(_listings(spark, [("1", 10, "a")]), path)
    store.load_table(_listings(spark, [("1", 10, "a"), ("2", 5, "b")]), path, mode=store.APPEND)
    assert _rows(spark, path) == [("a", "1", 10), ("a", "1", 10), ("b", "2", 5)]


def test_upsert_replaces_inserts_and_keeps(spark, folder):
    path = f"{folder}/t"
    store.load_table(_listings(spark, [("1", 10, "a"), ("2", 20, "a"), ("9", 90, "b")]), path)
    batch = _listings(spark, [("2", 21, "a"), ("3", 30, "a")])
    store.upsert_cities(spark, batch, path, ["city", "listing_id"])
    store.upsert_cities(spark, batch, path, ["city", "listing_id"])
    assert _rows(spark, path) == [("a", "1", 10), ("a", "2", 21), ("a", "3", 30), ("b", "9", 90)]


def test_csv_files_read_by_header_name(spark, folder):
    # Made-up listing files: one quoted field holds a comma, doubled quotes and a newline.
    os.makedirs(f"{folder}/raw/portland/2026-03-01")
    with open(f"{folder}/raw/portland/2026-03-01/listings.csv", "w") as f:
        f.write("id,name,listing_url,property_type,room_type,accommodates,price,amenities,"
                "review_scores_rating,neighbourhood_cleansed,extra\n")
        f.write('900000000000000001,"Loft, ""big""\nview",https://example.test/rooms/1,Loft,'
                'Entire home/apt,2,"$1,250.00","[""Wifi""]",4.5,Centre,zzz\n')
        f.write(',"No id",https://example.test/rooms/2,Loft,Entire home/apt,2,$80.00,[],4.0,'
                'Centre,zzz\n')
    raw = read_city_files(spark, f"{folder}/raw", "listings")
    rows = raw.collect()
    assert len(rows) == 2
    assert rows[0]["source_path"] == "portland/2026-03-01/listings.csv"
    clean = cleaning.clean_listings(raw).collect()
    assert [(r["listing_id"], r["listing_name"], float(r["nightly_price"])) for r in clean] == [
        ("900000000000000001", 'Loft, "big"\nview', 1250.0)]
    rejects = cleaning.rejected(raw, "listings").collect()
    assert [r["reason"] for r in rejects] == ["missing_value"]


def test_csv_files_with_different_header_orders(spark, folder):
    # Made-up calendar files for two cities whose headers list columns in different orders.
    os.makedirs(f"{folder}/raw/a/2026-03-01")
    os.makedirs(f"{folder}/raw/b/raw/2026-03-02")
    with open(f"{folder}/raw/a/2026-03-01/calendar.csv", "w") as f:
        f.write("listing_id,date,available,price,adjusted_price,minimum_nights,maximum_nights\n")
        f.write("1,2026-03-01,t,$10.00,$10.00,2,30\n")
    with open(f"{folder}/raw/b/raw/2026-03-02/calendar.csv", "w") as f:
        f.write("date,price,listing_id,maximum_nights,minimum_nights,available,adjusted_price\n")
        f.write("2026-03-02,$20.00,2,40,3,f,$21.00\n")
    raw = read_city_files(spark, f"{folder}/raw", "calendar")
    got = sorted((r["source_path"], r["listing_id"], r["date"], r["available"], r["price"],
                  r["adjusted_price"], r["minimum_nights"], r["maximum_nights"])
                 for r in raw.collect())
    assert got == [("a/2026-03-01/calendar.csv", 1, "2026-03-01", "t", "$10.00", "$10.00", 2, 30),
                   ("b/raw/2026-03-02/calendar.csv", 2, "2026-03-02", "f", "$20.00", "$21.00", 3,
                    40)]


def test_json_documents_keep_nulls(spark):
    df = spark.createDataFrame([("1", None, 2.5)], "k string, t string, x double")
    docs = export.as_json_documents(df, key="k").collect()
    assert [(r["k"], r["document"]) for r in docs] == [("1", '{"k":"1","t":null,"x":2.5}')]


def test_null_tokens(spark, folder):
    os.makedirs(f"{folder}/raw/y/2026-03-01")
    with open(f"{folder}/raw/y/2026-03-01/reviews.csv", "w") as f:
        f.write("listing_id,id,date,reviewer_id,reviewer_name,comments\n")
        f.write("5,1,N/A,9,Bo,ok\n")
    raw = read_city_files(spark, f"{folder}/raw", "reviews", null_tokens=("N/A",))
    assert [r["date"] for r in raw.collect()] == [None]


def test_wide_csv_file_beside_a_larger_narrow_one(spark, folder, monkeypatch):
    # Made-up calendar files; the root is given relative to the working folder.
    for city, text in {
            "a": "listing_id,date,available\n" + "1,2026-03-01,t\n" * 500,
            "b": "listing_id,date,available,price,adjusted_price,minimum_nights,maximum_nights\n"
                 "2,2026-03-02,f,$20.00,$21.00,3,40\n"}.items():
        os.makedirs(f"{folder}/raw/{city}/2026-03-01")
        with open(f"{folder}/raw/{city}/2026-03-01/calendar.csv", "w") as f:
            f.write(text)
    root = os.path.relpath(f"{folder}/raw")
    row = read_city_files(spark, root, "calendar").filter("listing_id = 2").first()
    assert row["source_path"] == "b/2026-03-01/calendar.csv"
    assert (row["adjusted_price"], row["minimum_nights"], row["maximum_nights"]) == ("$21.00", 3, 40)


def test_a_stopped_merge_changes_nothing_and_can_be_repeated(spark, folder, monkeypatch):
    path, keys = f"{folder}/t", ["city", "listing_id"]
    store.load_table(_listings(spark, [("1", 10, "a"), ("9", 90, "b")]), path, keys)
    batch = _listings(spark, [("1", 11, "a"), ("2", 20, "a")])

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(store.Folders, "publish", stop)
        with pytest.raises(InterruptedError):
            store.upsert_cities(spark, batch, path, keys)
    assert _rows(spark, path) == [("a", "1", 10), ("b", "9", 90)]
    store.upsert_cities(spark, batch, path, keys)
    assert _rows(spark, path) == [("a", "1", 11), ("a", "2", 20), ("b", "9", 90)]


def test_a_merge_can_remove_the_last_rows(spark, folder):
    path, keys = f"{folder}/t", ["city", "listing_id"]
    store.load_table(_listings(spark, [("1", 10, "a b/c"), ("9", 90, "b")]), path, keys)
    nothing = _listings(spark, [])
    store.upsert_cities(spark, nothing, path, keys, removed=_listings(spark, [("1", 0, "a b/c")]))
    assert _rows(spark, path) == [("b", "9", 90)]
    store.upsert_cities(spark, nothing, path, keys, removed=_listings(spark, [("9", 0, "b")]))
    assert _rows(spark, path) == []


def test_only_one_of_two_writers_publishes(spark, folder):
    files = store.Folders(spark)
    files.publish(f"{folder}/one", "first")
    with pytest.raises(Exception, match="exist"):
        files.publish(f"{folder}/one", "second")
    assert files.text(f"{folder}/one") == "first"


def test_command_line_options():
    from staylens.__main__ import job_options
    from staylens.plans import jobs
    options = job_options(jobs.available_next_days, ["n=3"])
    today = dt.datetime.now(dt.timezone.utc)
    asked = dt.datetime.fromisoformat(options["as_of"] + "+00:00")
    assert options["n"] == 3 and abs(today - asked) < dt.timedelta(minutes=5)
    assert job_options(jobs.calendar, []) == {}
    with pytest.raises(ValueError, match="no parameter"):
        job_options(jobs.calendar, ["as_of=2026-01-01"])


def _write(folder, path, text):
    os.makedirs(os.path.dirname(f"{folder}/raw/{path}"), exist_ok=True)
    with open(f"{folder}/raw/{path}", "w", newline="") as f:
        f.write(text)


def test_csv_files_of_any_width(spark, folder):
    # Made-up files: reviews with two columns, a calendar with 40, one of them with line breaks.
    _write(folder, "são paulo/2026-03-01/reviews.csv", "listing_id,date\n5,2026-02-01\n6,2026-02-02\n")
    _write(folder, "a+b/2026-03-01/reviews-01-000.csv", '"date","listing_id"\n2026-02-03,"7"\n')
    extra = [f"x{i}" for i in range(33)]
    names = extra + ["maximum_nights", "minimum_nights", "adjusted_price", "price", "available",
                     "date", "listing_id"]
    values = ['"a\nb, ""c"""'] + [""] * 32 + ["30", "2", '"$1,021.00"', '""', "t", "2026-03-01", "5"]
    _write(folder, "a/2026-03-01/calendar.csv", ",".join(names) + "\n" + ",".join(values) + "\n")
    reviews = read_city_files(spark, f"{folder}/raw", "reviews").collect()
    assert sorted((r["source_path"], r["listing_id"], r["date"], r["comments"]) for r in reviews) == [
        ("a+b/2026-03-01/reviews-01-000.csv", 7, "2026-02-03", None),
        ("são paulo/2026-03-01/reviews.csv", 5, "2026-02-01", None),
        ("são paulo/2026-03-01/reviews.csv", 6, "2026-02-02", None)]
    row, = read_city_files(spark, f"{folder}/raw", "calendar").collect()
    assert tuple(row)[1:] == (5, "2026-03-01", "t", None, "$1,021.00", 2, 30)


def test_csv_files_without_a_header_stop_the_load(spark, folder):
    _write(folder, "a/2026-03-01/reviews.csv", "5,2026-02-01\n")
    with pytest.raises(ValueError, match="without a header"):
        read_city_files(spark, f"{folder}/raw", "reviews")


def test_changes_between_versions(spark, folder):
    path = f"{folder}/t"
    store.load_table(_listings(spark, [("1", 10, "a"), ("1", 10, "a"), ("2", 20, "b")]), path)
    store.load_table(_listings(spark, [("1", 10, "a"), ("3", 30, "a")]), path)
    changes = store.table_changes(spark, path, 1).collect()
    assert sorted(tuple(r) for r in changes) == [("a", 2, 1, 1, 2), ("b", 1, 0, 0, 1)]
    assert sorted(tuple(r) for r in store.table_changes(spark, path, 0).collect()) == [
        ("a", 0, 2, 0, 2), ("b", 0, 1, 0, 1)]
    unused = store.unused_folders(spark, path, 2)
    assert [name.rpartition("/")[2] for name in unused] == ["city=a"]
    assert store.unused_folders(spark, path, 1) == []


def test_changes_are_found_where_a_listings_rows_meet(spark, tmp_path):
    path = str(tmp_path / "days")
    for last in (4, 6):
        rows = [("rome", str(i % 2), i) for i in range(last - 4, last)]
        store.write_cities(spark.createDataFrame(rows, "city string, listing_id string, day int"), path)
    changes = store.table_changes(spark, path, 1, ["city", "listing_id"])
    assert [tuple(r) for r in changes.collect()] == [("rome", 4, 2, 2, 4)]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(city" in plan and "hashpartitioning(listing_id" not in plan
    assert "REPARTITION_BY_NUM" in plan
