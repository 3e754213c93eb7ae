-- Per district: kept listings, mean and median price, mean calendar availability.
WITH k AS (SELECT * FROM (SELECT *, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM listings))
           WHERE price_value < 200),
a AS (SELECT listing_id, coalesce(avg(CASE available WHEN 't' THEN 1.0 WHEN 'f' THEN 0.0 END), 0) AS avg_availability
      FROM calendar_days GROUP BY listing_id)
SELECT n.neighbourhood_group, count(*) AS n_listings, avg(k.price_value) AS mean_price,
       median(k.price_value) AS median_price, avg(a.avg_availability) AS mean_availability
FROM k LEFT JOIN neighbourhoods n ON k.neighbourhood_cleansed = n.neighbourhood
LEFT JOIN a ON k.id = a.listing_id
GROUP BY n.neighbourhood_group
