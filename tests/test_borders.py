"""Borders of hand-drawn shapes."""

import json

import pytest

from nightrate.operators.borders import neighbourhood_borders

DEGREE = 111.194927  # km along a meridian


def square(x, y, size=2.0):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def borders(spark, shapes):
    rows = [(k, name, "Polygon", json.dumps(rings)) for k, (name, rings) in enumerate(shapes)]
    return {(r.neighbourhood_a, r.neighbourhood_b): r.border_km
            for r in neighbourhood_borders(spark.createDataFrame(rows, "feature_idx long, neighbourhood string, geom_type string, coordinates string")).collect()}


def test_lengths_of_hand_drawn_borders(spark):
    got = borders(spark, [
        ("A", [square(0, 0)]), ("B", [square(2, 1)]),
        ("corner", [square(-2, -2)]),                                        # meets A in one point
        ("hole", [square(10, 10, 9), square(12, 12)]), ("island", [square(12, 12)[::-1]]),
        ("near", [[[4 + 5e-10, 1], [6, 1], [6, 3], [4 + 5e-10, 3]]]),        # left open, and off B by less than counts
        ("apart", [square(6 + 1e-6, 1)]),
        ("Á", [[[0, 2], [0.3, 2, 7], [1, 2], [2, 2], [2, 2], [1, 5]]]),      # more vertices, a height and a repeated point
        ("slope 1", [[[20, 0], [23, 3], [20, 3]]]), ("slope 2", [[[21, 1], [22, 2], [22, 0]]])])
    assert got.keys() == {("A", "B"), ("hole", "island"), ("B", "near"), ("A", "Á"), ("slope 1", "slope 2")}
    assert got["A", "B"] == pytest.approx(DEGREE, rel=1e-8) and got["B", "near"] == pytest.approx(2 * DEGREE, rel=1e-8)
    assert 4 * 2 * DEGREE * 0.96 < got["hole", "island"] < 4 * 2 * DEGREE and got["slope 1", "slope 2"] == pytest.approx(2**0.5 * DEGREE, rel=1e-3)


def test_directions_and_more_vertices_change_nothing(spark):
    plain = borders(spark, [("A", [square(40, 50)]), ("B", [square(42, 50)]), ("C", [square(40, 52)])])
    cut = [[40, 50], [41, 50], [42, 50], [42, 50.1], [42, 51.7], [42, 52], [41.999, 52], [40.5, 52], [40, 52]]
    assert borders(spark, [("A", [cut, cut[::-1]]), ("B", [square(42, 50)[::-1]]), ("C", [square(40, 52)])]) == pytest.approx(plain, rel=1e-9)
    assert len(plain) == 2


def test_no_shapes(spark):
    assert borders(spark, [("A", []), (None, [square(0, 0)])]) == {}
