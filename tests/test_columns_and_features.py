"""Hand-computed cases for the column functions and per-listing features."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from nightrate.functions.columns import (clean_text, flag_to_int, haversine_km, parse_date,
                                         parse_money, assign_split)
from nightrate.operators import calendar, evaluation, matrix, reviews
from nightrate.operators.sentiment import score_reviews
from nightrate.plans import feature_jobs


def test_parse_money(spark):
    rows = [("$199.99",), ("€85.00",), ("$1,250.00",), (None,), ("",), ("N/A",), ("free",),
            ("  $12.50 ",), ("nan",), ("1e3",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(parse_money("p")).collect()]
    assert got == [199.99, 85.0, 1250.0, None, None, None, None, 12.5, None, 1000.0]


def test_flags_and_dates(spark):
    df = spark.createDataFrame([("t", "2025-06-01"), ("f", "2025-13-01"), (None, None), ("x", "June")],
                               "a string, d string")
    got = df.select(flag_to_int("a"), parse_date("d").cast("string")).collect()
    assert [tuple(r) for r in got] == [(1, "2025-06-01"), (0, None), (None, None), (None, None)]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert math.isclose(got[0], 111.194927, abs_tol=1e-6)
    assert math.isclose(got[1], 20015.086796, abs_tol=1e-6)
    assert got[2] is None


def test_clean_text(spark):
    df = spark.createDataFrame([("Baño 2!",), (None,), ("A  b\nC,d",)], "t string")
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got == ["baño ", "", "a  b\ncd"]
    twice = [r[0] for r in df.select(clean_text(clean_text("t"))).collect()]
    assert twice == got


def test_split_matches_python_md5(spark):
    import hashlib
    ids = [1, 2, 11452, 560017581114920237, 987654321]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r[0] for r in df.select(assign_split("id")).collect()]
    want = ["test" if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) < 0.2 * 2 ** 32 else "train"
            for i in ids]
    assert got == want


def test_calendar_features_hand_cases(spark):
    rows = [(1, "$100.00", "t"), (1, "$120.00", "f"), (1, "$1,100.00", "t"), (1, None, "x"),
            (2, "$80.00", "f"), (3, None, None)]
    cal = spark.createDataFrame(rows, "listing_id long, price string, available string") \
        .withColumn("date", F.lit("2025-07-01").cast("date"))
    got = {r.listing_id: r for r in calendar.calendar_features(cal).collect()}
    assert math.isclose(got[1].mean_price, 440) and got[1].median_price == 120
    assert math.isclose(got[1].price_std_dev, 571.664237, abs_tol=1e-6)
    assert math.isclose(got[1].avg_availability, 2 / 3)
    assert (got[2].mean_price, got[2].median_price, got[2].price_std_dev, got[2].avg_availability) == (80, 80, 0, 0)
    assert (got[3].mean_price, got[3].median_price, got[3].price_std_dev, got[3].avg_availability) == (0, 0, 0, 0)


LEXICON = [("good", 0.7, 1.0, "word"), ("bad", -0.7, 1.0, "word"), ("very", 0.0, 1.3, "intensifier"),
           ("super", 0.0, 1.5, "intensifier"), ("not", 0.0, 1.0, "negator"), ("great", 0.8, 1.0, "word")]


def brute_force_sentiment(text, lexicon):
    """Direct Python statement of the scoring rule, for comparison."""
    kinds = {w: (k, p, i) for w, p, i, k in lexicon}
    toks = [t.lower() for t in re.findall(r"[^\W_]+", text or "")]
    scores = []
    for i, t in enumerate(toks):
        if kinds.get(t, ("",))[0] != "word":
            continue
        prev = toks[i - 1] if i >= 1 else None
        boosted = prev is not None and kinds.get(prev, ("",))[0] == "intensifier"
        s = kinds[t][1] * (kinds[prev][2] if boosted else 1.0)
        s = max(-1.0, min(1.0, s))
        before_idx = i - 2 if boosted else i - 1
        before = toks[before_idx] if before_idx >= 0 else None
        if before is not None and kinds.get(before, ("",))[0] == "negator":
            s *= -0.5
        scores.append(s)
    return sum(scores) / len(scores) if scores else 0.0


@pytest.mark.parametrize("strategy", ["map", "join"])
def test_sentiment_matches_brute_force(spark, strategy):
    # Made-up comments for the test, with odd spacing, case, tags and emoji.
    texts = ["good", "not good", "Not very GOOD!!", "very bad, super great", "", "   ", None,
             "good<br/>bad 😀 not", "not not good", "super", "goodness good_bad", "VERY very good"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, comments string")
    lex = spark.createDataFrame(LEXICON, "word string, polarity double, intensity double, kind string")
    got = {r.id: r.sentiment for r in score_reviews(df, lex, strategy=strategy).collect()}
    for i, t in enumerate(texts):
        assert math.isclose(got[i], brute_force_sentiment(t, LEXICON), abs_tol=1e-12), t


def test_sentiment_of_long_comments_with_a_larger_lexicon(spark):
    lexicon = LEXICON + [(f"word{k}", k / 10 - 1, 1.0, "word") for k in range(20)]
    rnd = random.Random(5)
    # Made-up comments for the test: random words, some of them not in the lexicon.
    texts = [" ".join(rnd.choice(["the", "Flat", *(w for w, *_ in lexicon[:6])] * 3 + [f"word{rnd.randrange(40)}"]) for _ in range(60)) for _ in range(50)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, comments string")
    lex = spark.createDataFrame(lexicon, "word string, polarity double, intensity double, kind string")
    got = {r.id: r.sentiment for r in score_reviews(df, lex, strategy="map").collect()}
    assert all(math.isclose(got[i], brute_force_sentiment(t, lexicon), abs_tol=1e-12) for i, t in enumerate(texts))


def test_review_features_hand_case(spark):
    rows = [(1, 10, "2025-06-01", "good"), (2, 10, "2025-06-21", None), (3, 10, "2025-01-01", "not good"),
            (3, 10, "2025-01-01", "not good"), (4, 20, "2023-07-01", None), (5, 30, None, "baño 😀")]
    rv = spark.createDataFrame(rows, "id long, listing_id long, date string, comments string")
    lex = spark.createDataFrame(LEXICON, "word string, polarity double, intensity double, kind string")
    got = {r.listing_id: r for r in reviews.review_features(rv, lex, "2025-07-01").collect()}
    r = got[10]
    assert (r.review_count, r.avg_review_length, r.days_since_last_review) == (3, 6.0, 10)
    assert math.isclose(r.avg_sentiment, 0.116667, abs_tol=1e-6)
    assert (got[20].review_count, got[20].avg_review_length, got[20].days_since_last_review,
            got[20].avg_sentiment) == (1, 0.0, 731, 0.0)
    assert (got[30].avg_review_length, got[30].days_since_last_review) == (6.0, 365)


def test_metrics_hand_case(spark):
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (4.0, 6.0)], "label double, prediction double") \
        .withColumn("split", F.lit("test"))
    m = evaluation.metrics(pairs, ["split"]).first()
    assert (m.n, m.mae) == (4, 1.0)
    assert math.isclose(m.rmse, 1.224745, abs_tol=1e-6) and math.isclose(m.r2, -0.2)
    c = evaluation.calibration_line(pairs, ["split"]).first()
    assert math.isclose(c.slope, 1.2) and abs(c.intercept) < 1e-12 and (c.lo, c.hi) == (1.0, 6.0)
    s = evaluation.residual_stats(pairs, ["split"]).first()
    assert math.isclose(s.residual_mean, 0.5) and math.isclose(s.residual_std, 1.118034, abs_tol=1e-6)


def test_histogram_counts_sum_to_n(spark):
    import random
    rnd = random.Random(7)
    rows = [(0.0, rnd.gauss(0, 10)) for _ in range(500)] + [(0.0, 100.0)]
    pairs = spark.createDataFrame(rows, "label double, prediction double")
    h = evaluation.error_histogram(pairs).orderBy("bin").collect()
    assert sum(r["count"] for r in h) == 501
    assert [r["bin"] for r in h] == list(range(1, len(h) + 1))
    k = evaluation.error_kde(pairs).orderBy("point").collect()
    assert len(k) == 200 and all(r.density >= 0 for r in k)


def test_histogram_zero_range(spark):
    pairs = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    h = evaluation.error_histogram(pairs).collect()
    assert [(r["bin"], r["count"]) for r in h] == [(1, 2)]
    assert evaluation.error_kde(pairs).count() == 0


def test_saved_levels_ignore_unseen_categories(spark):
    from nightrate.operators.listings import ListingStats, indicators_column
    from nightrate.operators.matrix import MatrixPrep
    stats = ListingStats(first_levels={"room_type": "Entire home", "property_type": "Loft",
                                       "neighbourhood_cleansed": "a", "neighbourhood_group": None})
    names = ["neighbourhood_cleansed_b", "room_type_Private room", "room_type_Shared room"]
    prep = MatrixPrep(["beds"], names, {"beds": 1.0}, {"beds": 2.0}, {"beds": 0.0})
    rows = [(1, 3.0, "Shared room", "Loft", "b", "x"), (2, None, "Castle room", "Loft", "zz", None),
            (3, 1.0, None, None, None, None), (4, 1.0, "Entire home", "Loft", "a", "x")]
    df = spark.createDataFrame(rows, "id long, beds double, room_type string, property_type string, "
                                     "neighbourhood_cleansed string, neighbourhood_group string")
    df = df.withColumn("indicators", indicators_column(stats))
    got = {r.id: list(r.features.toArray()) for r in prep.transform(df, keep=("id",)).collect()}
    assert got == {1: [1.0, 1.0, 0.0, 1.0], 2: [0.0] * 4, 3: [0.0] * 4, 4: [0.0] * 4}
    long = prep.long_form(df.selectExpr("*", "'train' split", "1D price")).where("value = 1").collect()
    assert {(r.id, r.feature) for r in long} == {(1, "beds"), (1, names[0]), (1, names[2])}


def test_one_hot_rows_are_the_indicators(spark, scratch_dir):
    data = sf_dir("sf0.001")
    rows = feature_jobs.one_hot_encoding_job(spark, data, scratch_dir)
    features = feature_jobs.listing_features_job(spark, data, scratch_dir).select("id", "indicators").collect()
    names = {name for r in features for name in r.indicators}
    assert rows.count() == len(features) * len(names)
    assert {(r.id, r.feature) for r in rows.where("value").collect()} == {(r.id, n) for r in features for n in r.indicators}


def test_kde_matches_direct_formula(spark):
    import numpy as np
    rnd = random.Random(5)
    e = [rnd.gauss(3, 4) for _ in range(60)]
    pairs = spark.createDataFrame([(0.0, v) for v in e], "label double, prediction double")
    curve = sorted(evaluation.error_kde(pairs).collect(), key=lambda r: r.point)
    hist = evaluation.error_histogram(pairs).collect()
    arr = np.array(e)
    n, s = len(arr), arr.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(arr.min(), arr.max(), 200)
    dens = np.exp(-((xs[:, None] - arr[None, :]) ** 2) / (2 * h * h)).sum(1) / (n * h * math.sqrt(2 * math.pi))
    width = (arr.max() - arr.min()) / len(hist)
    assert [r.point for r in curve] == list(range(1, 201))
    assert np.allclose([r.x for r in curve], xs, rtol=0, atol=1e-9)
    assert np.allclose([r.density for r in curve], dens, rtol=1e-9)
    assert np.allclose([r.count_density for r in curve], dens * n * width, rtol=1e-9)


def test_baseline_has_a_row_for_an_empty_split(spark):
    pairs = spark.createDataFrame([("train", 1.0, 2.0), ("train", 2.0, 2.0)], "split string, label double, prediction double")
    got = {r.split: r for r in feature_jobs.baseline_metrics(pairs).collect()}
    assert (got["train"].n, got["all"].n, got["test"].n) == (2, 2, 0) and got["test"].r2 is None and got["test"].mae is None


def test_gaps_of_the_scaled_matrix_get_the_median(spark):
    rows = [(1, 2.0, None), (2, None, None), (3, 4.0, None), (4, 12.0, None), (5, None, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    prep = matrix.fit_matrix_prep(df, ["a", "b"], [], "all")
    spread = (sum((x - 6) ** 2 for x in (2, 4, 12)) / 3) ** 0.5
    got = {r.id: (r.a, r.b) for r in df.select("id", prep.filled("a").alias("a"), prep.filled("b").alias("b")).collect()}
    for i, value in {1: 2, 2: 4, 3: 4, 4: 12, 5: 4}.items():
        assert math.isclose(got[i][0], (value - 6) / spread) and got[i][1] is None
