-- Names per source and how many of the kept listings' names each source holds.
WITH k AS (SELECT DISTINCT neighbourhood_cleansed AS name
           FROM (SELECT neighbourhood_cleansed, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value
                 FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM listings))
           WHERE price_value < 200 AND neighbourhood_cleansed IS NOT NULL),
d AS (SELECT DISTINCT neighbourhood AS name FROM neighbourhoods WHERE neighbourhood IS NOT NULL),
g AS (SELECT DISTINCT neighbourhood AS name FROM neighbourhood_shapes
      WHERE geom_type IN ('Polygon', 'MultiPolygon') AND neighbourhood IS NOT NULL)
SELECT 'listings' AS source, (SELECT count(*) FROM k) AS n_names, (SELECT count(*) FROM k) AS n_listing_names_covered,
       CAST(NULL AS BIGINT) AS n_groups
UNION ALL
SELECT 'dimension', (SELECT count(*) FROM d), (SELECT count(*) FROM k JOIN d USING (name)),
       (SELECT count(DISTINCT neighbourhood_group) FROM neighbourhoods WHERE neighbourhood IS NOT NULL)
UNION ALL
SELECT 'geometries', (SELECT count(*) FROM g), (SELECT count(*) FROM k JOIN g USING (name)), NULL
