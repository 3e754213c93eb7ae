"""Round trips through the raw file formats."""

import json

from nightrate.plans.ingest_jobs import checked_dimension, geometry_table, validate_listings
from nightrate.plans.raw_jobs import read_districts
from nightrate.sources.files import read_csv_table, read_geojson_shapes
from nightrate.sources.tables import typed

# Made-up listing rows for the test: quoted commas, doubled quotes, a newline,
# N/A, an id above 2^53, and columns in another order plus an extra one.
CSV = '''extra,price,id,name,description,bedrooms,host_is_superhost
x,"$1,250.00",9007199254740993,"Flat, ""nice""","two
lines",N/A,t
y,$85.00,2,Plain,,2,f
z,free,3,Bad price,,1,
'''


def test_csv_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/listings.csv"
    with open(path, "w") as f:
        f.write(CSV)
    df = read_csv_table(spark, path, "listings")
    rows = {r.id: r for r in df.collect()}
    big = rows[9007199254740993]
    assert big.name == 'Flat, "nice"' and big.description == "two\nlines"
    assert big.bedrooms is None and big.price == "$1,250.00"
    valid, rejected = validate_listings(df)
    assert sorted(r.id for r in valid.collect()) == [2, 9007199254740993]
    assert [(r.id, r.reason) for r in rejected.collect()] == [(3, "unparseable price")]


def test_geojson_round_trip(spark, scratch_dir):
    square = [[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"neighbourhood": "A"},
         "geometry": {"type": "Polygon", "coordinates": [square]}},
        {"type": "Feature", "properties": {"neighbourhood": "B"},
         "geometry": {"type": "Point", "coordinates": [1, 1]}},
        {"type": "Feature", "properties": {"neighbourhood": "A"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[square], [square, square]]}},
    ]}
    path = f"{scratch_dir}/shapes.geojson"
    with open(path, "w") as f:
        json.dump(doc, f)
    shapes = read_geojson_shapes(spark, path)
    assert [r.feature_idx for r in shapes.collect()] == [0, 1, 2]
    geo = geometry_table(shapes).collect()
    assert len(geo) == 1 and geo[0].feature_idx == 2 and geo[0].n_rings == 3


def test_duplicate_dimension_names_fail(spark):
    import pytest
    dim = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "z")],
                                "neighbourhood string, neighbourhood_group string")
    with pytest.raises(ValueError, match="'a'"):
        checked_dimension(dim)
    ok = checked_dimension(dim.where("neighbourhood <> 'a' or neighbourhood is null"))
    assert ok.count() == 1


def test_missing_required_column_is_named(spark):
    import pytest
    with pytest.raises(ValueError, match="listings has no column price"):
        typed(spark.range(3), "listings")


def test_csv_keeps_empty_text_apart_from_null(spark, scratch_dir):
    with open(f"{scratch_dir}/reviews.csv", "w") as f:
        f.write('id,listing_id,comments\n1,1,\n2,1,""\n')
    rows = read_csv_table(spark, f"{scratch_dir}/reviews.csv", "reviews").collect()
    assert {r.id: r.comments for r in rows} == {1: None, 2: ""}


def test_unusable_district_files(spark, scratch_dir):
    with open(f"{scratch_dir}/names.csv", "w") as f:
        f.write("neighbourhood\na\n")
    assert read_districts(spark, f"{scratch_dir}/names.csv") is None
    assert read_districts(spark, f"{scratch_dir}/absent.csv") is None
