"""Free nights, price seasons and features as of a date, against plain versions of each."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from conftest import sf_dir

from nightrate.operators.calendar import free_stretches
from nightrate.operators.reviews import review_features, review_features_on
from nightrate.operators.seasons import best_cut, price_seasons
from nightrate.plans.history_jobs import price_history_training_set_job
from nightrate.sources.tables import read_table

START = dt.date(2025, 6, 15)
DAY = dt.timedelta(days=1)
CALENDAR = "listing_id long, date date, available string, price string, minimum_nights long"


def test_free_stretches_equal_a_day_by_day_scan(spark):
    rnd = random.Random(3)
    rows = [(i, START + DAY * rnd.randrange(60), rnd.choice(["t", "t", "f", None]), None, rnd.choice([1, 2, 3, 7])) for i in (1, 2, 3) for _ in range(70)]
    rows += [(9, START + DAY * (k % 200), "t", None, 1) for k in range(3000)]  # one listing with most of the rows
    free = defaultdict(dict)
    for i, day, available, _, minimum in rows:
        if available == "t":
            free[i][day] = min(minimum, free[i].get(day, 99))
    wanted = set()
    for i, nights in free.items():
        for first in (d for d in nights if d - DAY not in nights):
            last = first
            while last + DAY in nights:
                last += DAY
            stay = [first + DAY * k for k in range((last - first).days + 1)]
            wanted.add((i, first, last, len(stay), any(nights[d] <= (last - d).days + 1 for d in stay)))
    got = free_stretches(spark.createDataFrame(rows, CALENDAR).repartition(9)).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted and {r.bookable for r in got} == {True, False}


def brute_cut(values, strength, min_days):
    n, spread = len(values), np.abs(values - np.median(values)).mean()
    best = None
    for k in range(1, max(1, n // min_days) + 1):
        for cuts in itertools.combinations(range(1, n), k - 1):
            ends = [*cuts, n]
            parts = [values[a:b] for a, b in zip([0, *cuts], ends)]
            if k > 1 and min(map(len, parts)) < min_days:
                continue
            cost = sum(np.abs(p - np.median(p)).sum() for p in parts) + k * strength * spread * np.log(n)
            if best is None or cost < best[0] * (1 - 1e-9):  # in order of preference, so only less cost wins
                best = cost, ends
    return best[1]


def test_cuts_equal_trying_all():
    rng = np.random.default_rng(6)
    lengths = []
    for _ in range(250):
        n, least = int(rng.integers(1, 14)), int(rng.integers(1, 4))
        values = rng.choice([50.0, 80.0, 80.5, 120.0], n) if rng.random() < 0.5 else np.repeat(rng.choice([60.0, 90.0, 150.0], 4), 4)[:n]
        strength = float(rng.choice([0.1, 0.5, 1.0]))
        ends = best_cut(values, strength, least)
        assert ends == brute_cut(values, strength, least), (values, strength, least)
        lengths.append(len(ends))
    assert max(lengths) > 2


def test_price_seasons(spark):
    prices = {1: [100] * 10 + [150] * 10, 2: [90] * 12 + [400] + [90] * 12, 3: [70] * 3}
    rows = [(i, START + 2 * DAY * k, "f", f"${p}.00", 1) for i, series in prices.items() for k, p in enumerate(series)]
    rows += [(1, START, "t", "$9,000.00", 1), (1, START, "t", "$100.00", 1), (1, START + DAY, "t", None, 1), (4, START, "t", "N/A", 1)]
    got = sorted(price_seasons(spark.createDataFrame(rows, CALENDAR).repartition(5)).collect())
    day = lambda k: START + 2 * DAY * k
    assert [tuple(r) for r in got] == [(1, 1, day(0), day(9), 10, 100.0), (1, 2, day(10), day(19), 10, 150.0),
                                       (2, 1, day(0), day(24), 25, 90.0), (3, 1, day(0), day(2), 3, 70.0)]


def test_features_as_of_a_day_equal_those_of_earlier_reviews(spark):
    data = sf_dir("sf0.001")
    reviews, lexicon = read_table(spark, data, "reviews"), read_table(spark, data, "sentiment_lexicon")
    days = ["2015-01-01", "2023-03-05", "2025-12-31"]
    asked = reviews.select("listing_id").distinct().selectExpr("listing_id", f"explode(array({','.join(f'date{d!r}' for d in days)})) as day")
    got = {(r.listing_id, str(r.day)): r for r in review_features_on(asked, reviews, lexicon).collect()}
    for day in days:
        earlier = review_features(reviews.where(f"try_to_date(date, 'yyyy-MM-dd') <= '{day}'"), lexicon, day).collect()
        assert len(earlier) == sum(r.review_count > 0 for (_, d), r in got.items() if d == day)
        for r in earlier:
            own = got[r.listing_id, day]
            assert (own.review_count, own.days_since_last_review) == (r.review_count, r.days_since_last_review)
            assert own.avg_review_length == pytest.approx(r.avg_review_length) and own.avg_sentiment == pytest.approx(r.avg_sentiment, abs=1e-12)


def test_training_set(spark, scratch_dir):
    # Made-up listings, re-scrapes and reviews.
    tables = {
        "listings": ([(1, "$80.00", dt.date(2025, 6, 11), 3), (2, "$900.00", dt.date(2025, 6, 11), 4)], "id long, price string, last_scraped date, availability_30 long"),
        "listing_updates": ([(1, dt.datetime(2025, 8, 2, 5), "update", "$90.00"), (1, dt.datetime(2025, 8, 2, 5), "update", "$90.00"), (1, dt.datetime(2025, 9, 1), "delete", None),
                             (2, dt.datetime(2025, 7, 1), "update", "$150.00"), (7, dt.datetime(2025, 7, 1), "update", "$50.00")],
                            "listing_id long, scraped_at timestamp, change_type string, price string"),
        "reviews": ([(1, 1, "2025-06-01", "good"), (1, 1, "2025-06-01", "good"), (2, 1, "2025-08-01", "dreadful stay"), (3, 1, "soon", "x"), (4, 2, "2025-07-02", "late")],
                    "id long, listing_id long, date string, comments string"),
        "sentiment_lexicon": ([("good", 0.5, 1.0, "word")], "word string, polarity double, intensity double, kind string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = sorted((r.listing_id, r.source, str(r.observed_at), r.price, r.availability_30, r.review_count, r.avg_review_length, r.days_since_last_review, r.avg_sentiment)
                 for r in price_history_training_set_job(spark, scratch_dir).selectExpr("* except (observed_at)", "date_format(observed_at, 'yyyy-MM-dd HH') as observed_at").collect())
    assert got == [(1, "listing", "2025-06-11 00", 80.0, 3, 1, 4.0, 10, 0.5), (1, "update", "2025-08-02 05", 90.0, None, 2, 8.5, 1, 0.25),
                   (2, "update", "2025-07-01 00", 150.0, None, 0, 0.0, 365, 0.0)]
