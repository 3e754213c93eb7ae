"""Approximate medians stay within the stated rank error."""

import duckdb

from conftest import sf_dir
from nightrate.plans import feature_jobs

PRICE = ("CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA','N/A','n/a','NaN','nan','None','NULL','null') "
         "OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         "THEN NULL ELSE CAST(pt AS DOUBLE) END")
STRIP = "regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\\s+|\\s+$', '', 'g')"


def _within(con, values_sql, v):
    n, below, upto = con.execute(
        f"SELECT count(*), count(*) FILTER (WHERE x < ?), count(*) FILTER (WHERE x <= ?) FROM ({values_sql})",
        [v, v]).fetchone()
    # Some position p with below <= p < upto must be within 0.01 n of n / 2.
    return below - 0.01 * n <= n / 2 and n / 2 <= upto + 0.01 * n


def test_calendar_median_price_approx(spark):
    data = sf_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW c AS SELECT listing_id, {PRICE} AS x FROM "
                f"(SELECT *, {STRIP} AS pt FROM read_parquet('{data}/calendar_days.parquet'))")
    rows = feature_jobs.calendar_median_price_approx_job(spark, data).collect()
    assert rows
    for r in rows:
        assert _within(con, f"SELECT x FROM c WHERE listing_id = {r.listing_id} AND x IS NOT NULL",
                       r.approx_median_price), r.listing_id
        assert r.n_prices == con.execute(
            f"SELECT count(x) FROM c WHERE listing_id = {r.listing_id}").fetchone()[0]


def test_approx_median_fill(spark):
    data = sf_dir("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW k AS SELECT * FROM (SELECT *, {PRICE} AS pv FROM "
                f"(SELECT *, {STRIP} AS pt FROM read_parquet('{data}/listings.parquet'))) WHERE pv < 200")
    for r in feature_jobs.approx_median_fill_job(spark, data).collect():
        if r.approx_median is None:
            continue
        assert _within(con, f"SELECT CAST({r.column_name} AS DOUBLE) AS x FROM k "
                            f"WHERE {r.column_name} IS NOT NULL", r.approx_median), r.column_name
