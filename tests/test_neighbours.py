"""Nearest listings against a comparison of all pairs."""

import random

import numpy as np
import pytest

from nightrate.operators.neighbours import nearest_listings


def brute(rows, k):
    ids = np.array([r[0] for r in rows])
    lat, lon = np.radians([[r[2] for r in rows], [r[3] for r in rows]])
    wanted = {}
    for i, row in enumerate(rows):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        far = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(a, 1)))
        others = [j for j, other in enumerate(rows) if j != i and other[1] == row[1]]
        for rank, j in enumerate(sorted(others, key=lambda j: (round(far[j], 6), ids[j]))[:k], 1):
            wanted[row[0], rank] = (int(ids[j]), far[j])
    return wanted


@pytest.mark.parametrize("k", [1, 10])
def test_nearest_listings_equal_all_pairs(spark, k):
    rnd = random.Random(4)
    # Made-up places: a dense town, one shared address, both sides of the 180th meridian, a pole and lone spots.
    places = ([(40 + rnd.gauss(0, 0.02), -3 + rnd.gauss(0, 0.02)) for _ in range(150)] + [(40.1, -3.1)] * 40
              + [(rnd.uniform(-1, 1), rnd.choice((-180, 179.5)) + rnd.random() / 2) for _ in range(40)]
              + [(89.9, float(lon)) for lon in range(-180, 180, 30)] + [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(40)])
    rows = [(i, "shared" if i % 60 == 7 else "home" if i % 4 else "room", lat, lon, float(i))
            for i, (lat, lon) in enumerate(places)] + [(9000, "only one", 1.0, 1.0, 5.0)]
    odd = [(9001, "home", None, 3.0, 1.0), (9002, None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows + odd, "id long, room_type string, latitude double, longitude double, price_value double")
    got = {(r.id, r.rank): r for r in nearest_listings(df, k).collect()}
    wanted = brute(rows, k)
    assert got.keys() == wanted.keys()
    for key, (other, far) in wanted.items():
        assert got[key].comparable_id == other and abs(got[key].distance_km - far) < 1e-6
        assert got[key].comparable_price == other
