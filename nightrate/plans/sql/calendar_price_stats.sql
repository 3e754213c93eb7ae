-- Mean, exact median and sample deviation of parsed calendar prices per listing.
WITH v AS (SELECT listing_id, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM calendar_days))
SELECT listing_id, avg(price_value) AS mean_price, median(price_value) AS median_price,
       stddev_samp(price_value) AS price_std_dev
FROM v GROUP BY listing_id
