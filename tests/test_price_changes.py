"""Reported price changes equal those over the whole table, whatever the order and the restarts."""

import datetime as dt
import random

import pytest

from nightrate.sources.tables import read_stream, read_table
from nightrate.streaming import features, prices

UPDATES = "listing_id long, scraped_at timestamp, change_type string, price string"


@pytest.mark.parametrize("merge_every", [50, 2])
def test_late_rows_and_restarts_change_nothing(spark, scratch_dir, monkeypatch, merge_every):
    monkeypatch.setattr(features, "MERGE_EVERY", merge_every)
    rnd, day = random.Random(5), lambda k: dt.datetime(2025, 7, 1) + dt.timedelta(days=k)
    # Made-up prices: the first listing is an example by hand, the third isn't in listings, the fourth has no price there.
    listings = [(1, "$80.00"), (2, "$50.00"), (4, "N/A")]
    rows = [(1, day(k), "update", p) for k, p in enumerate(["$80.00", None, "$95.00", "$95.00", "$80.00"])] + [(1, day(9), "delete", "$1.00")]
    rows += [(i, day(k), "update", rnd.choice(["$50.00", "$60.00", "€70", "$250.00", "", None])) for i in (2, 3, 4) for k in range(20)]
    wanted = set()
    for i in (1, 2, 3, 4):
        known = {1: 80.0, 2: 50.0}.get(i)
        for _, at, kind, text in sorted((r for r in rows if r[0] == i), key=lambda r: r[1]):
            new = float(text.strip("$€")) if text and kind == "update" else None
            if new is not None:
                if known not in (None, new):
                    wanted.add((i, at, known, new))
                known = new
    spark.createDataFrame(listings, "id long, price string").write.parquet(f"{scratch_dir}/listings.parquet")
    rows += rows[:8]
    rnd.shuffle(rows)
    for k in range(0, len(rows), 25):  # files arrive one after the other; the stream stops between them
        spark.createDataFrame(rows[k:k + 25], UPDATES).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/listing_updates.parquet")
        prices.start_price_changes(read_stream(spark, scratch_dir, "listing_updates"), read_table(spark, scratch_dir, "listings"),
                                   f"{scratch_dir}/table", f"{scratch_dir}/progress").awaitTermination()
    got = [tuple(r) for r in prices.price_changes_table(spark, f"{scratch_dir}/table").collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    assert sorted(r[1:] for r in got if r[0] == 1) == [(day(2), 80.0, 95.0), (day(4), 95.0, 80.0)]
