-- Kept listings with their calendar features; zeros without calendar rows.
WITH v AS (SELECT listing_id, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value,
                  CASE available WHEN 't' THEN 1.0 WHEN 'f' THEN 0.0 END AS flag
           FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM calendar_days)),
f AS (SELECT listing_id, avg(price_value) AS mean_price, median(price_value) AS median_price,
             stddev_samp(price_value) AS price_std_dev, avg(flag) AS avg_availability
      FROM v GROUP BY listing_id),
k AS (SELECT id FROM (SELECT id, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM listings))
      WHERE price_value < 200)
SELECT k.id, coalesce(mean_price, 0) AS mean_price, coalesce(median_price, 0) AS median_price,
       coalesce(price_std_dev, 0) AS price_std_dev, coalesce(avg_availability, 0) AS avg_availability
FROM k LEFT JOIN f ON k.id = f.listing_id
