"""Geometry features on hand-made shapes."""

import json
import math

from nightrate.operators import spatial

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
HOLE = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]


def shapes(spark, rows):
    return spark.createDataFrame(rows, "feature_idx long, neighbourhood string, geom_type string, coordinates string")


def test_polygon_and_multipolygon_with_hole(spark):
    df = shapes(spark, [
        (0, "poly", "Polygon", json.dumps([SQUARE, HOLE])),
        (1, "multi", "MultiPolygon", json.dumps([[SQUARE, HOLE]])),
        (2, "point", "Point", json.dumps([1, 1])),
        (3, None, "Polygon", json.dumps([SQUARE])),
    ])
    got = {r.neighbourhood: r for r in spatial.neighbourhood_geometry(df).collect()}
    assert set(got) == {"poly", "multi"}
    assert math.isclose(got["poly"].area_km2, 197136) and math.isclose(got["poly"].centroid_lat, 2)
    assert math.isclose(got["multi"].area_km2, 209457)
    assert math.isclose(got["multi"].centroid_lat, 1.970588, abs_tol=1e-6)
    true = {r.neighbourhood: r for r in spatial.true_geometry(df).collect()}
    assert math.isclose(true["poly"].centroid_lon, 2.033333, abs_tol=1e-6)
    assert math.isclose(true["poly"].area_km2, 15 * 111 * 111 * math.cos(math.radians(2.0333333333)),
                        rel_tol=1e-9)


def test_ring_direction_open_rings_and_heights(spark):
    clockwise_open = [[0, 0], [0, 4, 7.5], [4, 4], [4, 0]]
    df = shapes(spark, [(0, "a", "Polygon", json.dumps([SQUARE])),
                        (1, "b", "Polygon", json.dumps([clockwise_open]))])
    got = {r.neighbourhood: r for r in spatial.neighbourhood_geometry(df).collect()}
    assert math.isclose(got["a"].area_km2, got["b"].area_km2)
    assert math.isclose(got["b"].centroid_lon, 2)
    rings = {r.neighbourhood: r for r in spatial.polygon_rings(spatial.usable_features(df)).collect()}
    assert rings["b"].n_vertices == 4 and rings["b"].ring[-1] == [0.0, 0.0]


def test_later_feature_wins(spark):
    small = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    df = shapes(spark, [(0, "x", "Polygon", json.dumps([SQUARE])), (5, "x", "Polygon", json.dumps([small]))])
    got = spatial.neighbourhood_geometry(df).collect()
    assert len(got) == 1 and math.isclose(got[0].area_km2, 111 * 111)


def test_area_fill_and_density_use_listing_rows(spark):
    from nightrate.operators import listings
    from nightrate.sources.tables import typed
    unit = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    wide = [[0, 0], [2, 0], [2, 1], [0, 1], [0, 0]]
    geo = shapes(spark, [(0, "a", "Polygon", json.dumps([unit])), (1, "b", "Polygon", json.dumps([wide]))])
    # Made-up listings: two in a, one in b, one in a name without geometry, one unnamed.
    rows = [(1, "$50.00", "a", 0.5, 0.5), (2, "$60.00", "a", 0.5, 0.5), (3, "$70.00", "b", 0.5, 1.0),
            (4, "$80.00", "c", 0.0, 0.0), (5, "$90.00", None, 0.0, 0.0), (6, "$500.00", "b", 0.0, 0.0)]
    lst = typed(spark.createDataFrame(rows, "id long, price string, neighbourhood_cleansed string, "
                                            "latitude double, longitude double"), "listings")
    feats, stats = listings.listing_features(lst, None, geo)
    got = {r.id: r for r in feats.collect()}
    km2 = 111.0 * 111.0
    assert set(got) == {1, 2, 3, 4, 5}
    assert math.isclose(stats.area_median, km2)
    assert math.isclose(got[3].neighborhood_area_km2, 2 * km2) and math.isclose(got[4].neighborhood_area_km2, km2)
    assert math.isclose(got[1].neighborhood_density, 2 / km2)
    assert math.isclose(got[4].neighborhood_density, 1 / km2)
    assert math.isclose(got[5].neighborhood_density, 1.5 / km2)
    assert got[4].distance_to_neighborhood_center_km == 0.0 and got[1].distance_to_neighborhood_center_km < 1e-6
