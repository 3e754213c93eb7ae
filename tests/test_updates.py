"""Merge laws of the re-scrape feed."""

import datetime as dt

from nightrate.operators import updates
from nightrate.plans.update_jobs import merge_into_store

# Listings and re-scrapes below are made up for the test.
LISTINGS = [(1, "$10.00", 1, 10, 5, "t"), (2, "$20.00", 2, 20, 6, "f"), (3, "$30.00", 3, 30, 7, None)]


def _feed(spark, rows):
    return spark.createDataFrame(
        rows, "listing_id long, scraped_at timestamp, change_type string, price string, "
              "availability_30 long, availability_365 long, number_of_reviews long, host_is_superhost string")


def _listings(spark):
    return spark.createDataFrame(LISTINGS, "id long, price string, availability_30 long, availability_365 long, "
                                         "number_of_reviews long, host_is_superhost string")


def _merged(spark, *feeds):
    changes = None
    for feed in feeds:
        changes = updates.merge_changes(changes, _feed(spark, feed))
    return changes


def _rows(spark, changes):
    return sorted((tuple(r) for r in updates.published(_listings(spark), changes).collect()), key=lambda r: r[0])


T1, T2, T3 = dt.datetime(2025, 7, 1), dt.datetime(2025, 8, 1), dt.datetime(2025, 9, 1)
A = [(1, T1, "update", "$11.00", 4, 40, 8, "f"), (1, T1, "update", "$11.00", 4, 40, 8, "f"),
     (2, T3, "delete", None, None, None, None, None), (9, T1, "update", "$1.00", 1, 1, 1, "t")]
B = [(1, T2, "update", None, 5, 50, 9, None), (2, T2, "update", "$22.00", 2, 22, 6, "t"),
     (3, T1, "delete", None, None, None, None, None), (3, T2, "update", "$33.00", 3, 33, 7, "t")]


def test_merge_applies_latest_change(spark):
    changes = _merged(spark, A + B)
    got = {r[0]: r for r in _rows(spark, changes)}
    assert set(got) == {1, 3}
    assert got[1][1:] == (None, 5, 50, 9, None, T2)
    assert got[3][1] == "$33.00"
    assert [r.listing_id for r in updates.unknown_changes(_listings(spark), changes).collect()] == [9]


def test_merge_is_idempotent_and_order_free(spark):
    once = _rows(spark, _merged(spark, A + B))
    assert once == _rows(spark, _merged(spark, A + B, A + B)) == _rows(spark, _merged(spark, A, B)) == _rows(spark, _merged(spark, B, A))


def test_new_and_corrected_listings_show_after_earlier_merges(spark, scratch_dir):
    merge = lambda listings, feed: {r.id: r for r in merge_into_store(spark, listings, _feed(spark, feed), "changes", scratch_dir).collect()}
    assert set(merge(_listings(spark), A)) == {1, 3}
    later = spark.createDataFrame([(3, "$31.00", 3, 30, 7, None), (4, "$40.00", 4, 40, 1, "t"), (9, "$9.00", 9, 9, 9, "f")], _listings(spark).schema)
    got = merge(later, A[:1])
    assert {i: r.price for i, r in got.items()} == {3: "$31.00", 4: "$40.00", 9: "$1.00"}


def test_latest_counts_distinct_times(spark):
    got = {r.listing_id: r for r in updates.latest_updates(_feed(spark, A + B)).collect()}
    assert got[1].n_updates == 2 and got[1].scraped_at == T2
    assert got[3].change_type == "update"
